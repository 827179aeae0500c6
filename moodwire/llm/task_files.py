"""Binary files that tasks write and read in a shared folder, mounted or on a remote store."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(use_mmap=True), os.path.abspath(
            re.sub("^file:/+", "/", path)
        )
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def is_mounted(path: str) -> bool:
    """Tell whether files there can be mapped into memory."""
    return isinstance(_resolve_filesystem(path)[0], fs.LocalFileSystem)


@contextmanager
def creating(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears whole or not at all, so that a task can safely be repeated."""
    system, place = _resolve_filesystem(path)
    folder, name = posixpath.split(place)
    system.create_dir(folder)
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as stream:
        yield stream
    system.move(draft, place)


def read_buffer(path: str) -> pa.Buffer:
    """Map a file into memory, or read it if its store is not mounted."""
    system, place = _resolve_filesystem(path)
    with system.open_input_file(place) as stream:
        return stream.read_buffer()
