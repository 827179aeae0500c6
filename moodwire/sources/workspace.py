"""Working storage in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results live there rather than on executors, so losing an executor loses nothing.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from moodwire.session import is_local_mode
from moodwire.sources import files

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result", DataFrame, None)

# Staging directories created during the innermost call decorated with ``freeing_stages``.
_staging_folders: ContextVar[list[files.TempFolder]] = ContextVar("stages")


@cache
def _local_temp_root() -> str:
    return tempfile.mkdtemp(prefix="moodwire-")


def shared_root(spark: SparkSession) -> str:
    """Return the scratch root. A checkpoint directory must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_root()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in shared storage."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def freeing_stages(func: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a function to delete the tables it materializes, except those its result reads."""

    @wraps(func)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created_dirs, referenced = [], set()
        token = _staging_folders.set(created_dirs)
        try:
            result = func(*args, **kwargs)
            if created_dirs and result is not None:
                referenced = {
                    part
                    for path in result.inputFiles()
                    for part in path.split("/")[:-1]
                }
            return result
        finally:
            _staging_folders.reset(token)
            for staging_dir in created_dirs:
                if staging_dir.name in referenced:
                    _staging_folders.get([]).append(staging_dir)
                else:
                    staging_dir.remove()

    return wrapper


def _new_staging_folder(spark: SparkSession) -> files.TempFolder:
    staging_dir = files.TempFolder(spark, shared_root(spark), "stage")
    _staging_folders.get([]).append(staging_dir)
    return staging_dir


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    return _write_and_scan(df, f"{_new_staging_folder(df.sparkSession).path}/rows")


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, float]:
    """Materialize a DataFrame and compute an aggregate metric over it, treating null as 0."""
    materialized_df = materialize(df)
    return materialized_df, compute_metric(materialized_df, metric)


def compute_metric(df: DataFrame, metric: Column) -> float:
    """Compute an aggregate metric over a DataFrame, returning 0 if the result is null."""
    return df.agg(metric).collect()[0][0] or 0


class Generations:
    """Materializes the result of each iteration and deletes the previous one.

    The final result is retained unless this is used as a context manager.
    """

    def __init__(self) -> None:
        self._current: files.TempFolder | None = None

    def __enter__(self) -> "Generations":
        return self

    def __exit__(self, *_: object) -> None:
        if self._current:
            self._current.remove()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize the next iteration's result, which may depend on the current one."""
        staging_dir = _new_staging_folder(df.sparkSession)
        materialized_df = _write_and_scan(df, f"{staging_dir.path}/rows")
        if self._current:
            self._current.remove()
        self._current = staging_dir
        return materialized_df


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a ``with`` block, then delete its files."""
    spark = df.sparkSession
    with files.TempFolder(spark, shared_root(spark), "stage") as staging_dir:
        yield _write_and_scan(df, f"{staging_dir}/rows")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_scan(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
