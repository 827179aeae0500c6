"""Readers for Parquet tables, each stored as a file or directory named ``<name>.parquet``."""

import posixpath
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, spark_partition_id
from pyspark.sql.types import StructType

from moodwire.functions.times import timestamp_ntz_literal
from moodwire.schemas import TABLES
from moodwire.sources import files

# Tables whose rows cost far more to parse or score than to read.
TEXT_TABLES = ("posts", "topic_records", "feed_lines", "labeled_sentences")
MIN_BYTES_PER_TASK = 128 << 10
# Spark's default minimum and maximum input split sizes.
SMALLEST_SPLIT, LARGEST_SPLIT = 4 << 20, 128 << 20
# By default, Spark silently skips files a week older than the newest, such as restored files.
UNLIMITED_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan the Parquet data at a path with the declared schema of the named table."""
    return spark.read.schema(TABLES[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table, repartitioning text tables if the scan would leave most cores idle.

    Large tables keep their input partitioning, so they are parsed and scored before any shuffle.
    """
    return _repartition_if_needed(scan_table(spark, path, name), path, name)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table from the data directory; see ``stream_table_at``."""
    return stream_table_at(spark, table_path(data_dir, name), name)


def stream_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a table in place, unordered, with about one scan task per core in each micro-batch."""
    batch_bytes = spark.sparkContext.defaultParallelism * LARGEST_SPLIT
    stream = stream_files(spark, path, TABLES[name], batch_bytes=batch_bytes)
    return _repartition_if_needed(stream, path, name)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_files: int | None = None,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Stream a single Parquet file, or the files arriving under a directory, oldest first.

    A micro-batch can be limited by file count or bytes, but always contains at least one file.
    """
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
    if batch_files is not None:
        reader = reader.option("maxFilesPerTrigger", batch_files)
    if batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    if files.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, filename = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + filename + "}")
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    row = lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(1).select(row.alias("row")).select("row.*").limit(0)


def split_into_loads(
    df: DataFrame, arrival_col: str, num_loads: int = 3
) -> list[DataFrame]:
    """Split a DataFrame into similar-sized, consecutive ranges of a non-null timestamp column.

    Each range filter is pushed down to the scan, so a load skips the files of the other loads.
    """
    fractions = [n / num_loads for n in range(num_loads)]
    (quantiles,) = df.agg(percentile_approx(arrival_col, fractions)).first()
    boundaries = [
        timestamp_ntz_literal(ts) for ts in sorted(set((quantiles or [])[1:]))
    ]
    arrival_time = col(arrival_col)
    no_filter = lit(True)
    return [
        df.filter(no_filter if start is None else arrival_time > start).filter(
            no_filter if end is None else arrival_time <= end
        )
        for start, end in pairwise([None, *boundaries, None])
    ]


def _repartition_if_needed(df: DataFrame, path: str, name: str) -> DataFrame:
    if name not in TEXT_TABLES:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    size_bytes = files.size_in_bytes(spark, path)
    target_tasks = min(cores, size_bytes // MIN_BYTES_PER_TASK)
    if target_tasks < 2 or size_bytes >= cores * LARGEST_SPLIT:
        return df
    scan_tasks = size_bytes // SMALLEST_SPLIT + 1
    if 2 * scan_tasks > target_tasks:
        # There are enough splits, but a file with a single row group populates only one of them.
        scan_tasks = (
            scan_table(spark, path, name)
            .select(spark_partition_id())
            .distinct()
            .count()
        )
    return df if 2 * scan_tasks > target_tasks else df.repartition(target_tasks)
