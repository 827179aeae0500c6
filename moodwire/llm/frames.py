"""DataFrame helpers shared by the corpus operators."""

import io
import math
import zipfile
from collections.abc import Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    floor,
    lit,
    shiftright,
    split,
)

from moodwire.limits import HOT_KEY_ROWS
from moodwire.operators.joins import MAX_HOT_KEYS, MAX_SALT_BUCKETS, Salting
from moodwire.session import session_settings
from moodwire.sources import files
from moodwire.sources.workspace import new_folder

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit their Arrow batch size.

    Evaluation is lazy, so the limit stays set on the session. An existing value is not overridden.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, "8m")
    if spark.sparkContext in _prepared_contexts or not PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    path = f"{new_folder(spark, PACKAGE_DIR.name)}.zip"
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def make_temporary_aliases(
    df: DataFrame, replaced: Sequence[str] = ()
) -> tuple[list[Column], list[Column]]:
    """Return one projection that gives columns temporary names and one that restores them.

    In between, an operator can add its own columns without name collisions. Columns listed in
    ``replaced`` are excluded.
    """
    columns = [
        (i, name) for i, name in enumerate(df.columns) if name.lower() not in replaced
    ]
    aliased = [
        col(f"`{name.replace('`', '``')}`").alias(f"input_{i}") for i, name in columns
    ]
    return aliased, [col(f"input_{i}").alias(name) for i, name in columns]


def long_array(values: Sequence[int]) -> Column:
    """Build a constant BIGINT array from a single literal, regardless of its length."""
    return split(lit(",".join(map(str, values))), ",").cast("ARRAY<BIGINT>")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, discarding the remainder."""
    return call_function("div", dividend, divisor)


def hash_range_index(hash_value: Column, n_ranges: Column | int) -> Column:
    """Return the range index of a 64-bit hash among ``n_ranges`` equal-width, ascending ranges."""
    return floor((shiftright(hash_value, 32) / float(1 << 32) + 0.5) * n_ranges)


def plan_salting_from_counts(
    counts: DataFrame, join_key: str, count_column: str
) -> Salting:
    """Plan the salting of a join on ``join_key`` from precomputed row counts per key."""
    threshold = HOT_KEY_ROWS.of(counts.sparkSession)
    hot_key_counts = counts.filter(col(count_column) > threshold).select(
        join_key, count_column
    )
    hot_keys = hot_key_counts.orderBy(desc(count_column)).take(MAX_HOT_KEYS)
    if not hot_keys:
        return Salting(join_key)
    salt_buckets = min(
        MAX_SALT_BUCKETS, 2 * math.ceil(hot_keys[0][count_column] / threshold)
    )
    return Salting(join_key, tuple(row[join_key] for row in hot_keys), salt_buckets)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each query's shuffle files are deleted as soon as it finishes."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    return session_settings(spark, {config_key: "true"})
