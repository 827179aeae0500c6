"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system, including mounts."""
    fs, _ = _resolve_path(spark, path)
    return fs.getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted, non-hidden entry names, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory tree."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def set_modification_time(spark: SparkSession, path: str, milliseconds: int) -> None:
    """Set a file's modification time, in epoch milliseconds."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.setTimes(hadoop_path, milliseconds, -1)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


class TempFolder:
    """A newly created directory with a unique name. No other directories are ever deleted.

    As a context manager, it returns its path on entry and is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_part(self, path: str) -> None:
        """Delete a file or subdirectory inside this directory."""
        _, found, relative_path = path.partition(f"/{self.name}/")
        if not found or ".." in relative_path.split("/"):
            raise ValueError(f"{path} is not inside {self.path}")
        self._system.delete(self._location.suffix(f"/{relative_path}"), True)


@contextmanager
def atomic_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to ``target`` if the block succeeds.

    Readers never see partial output. Like Spark's streaming checkpoints, this requires a file
    system with atomic renames.
    """
    with TempFolder(spark, posixpath.dirname(target) or ".", "_staging") as staging_dir:
        yield f"{staging_dir}/content"
        rename(spark, f"{staging_dir}/content", target)
