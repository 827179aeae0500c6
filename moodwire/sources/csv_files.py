"""Readers and writers for directories of CSV exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    when,
)

from moodwire.functions.formats import EXPORT_HEADER
from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.operators.exports import EXPORT_COLUMNS, parse_export_lines
from moodwire.operators.joins import broadcast_if_small
from moodwire.sources.workspace import materialize

# By default, Spark's CSV writer trims whitespace and quotes empty strings.
UNQUOTED_CSV = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": "",
    "lineSep": "\n",
}


def write_export(df: DataFrame, path: str) -> None:
    """Write export rows to a new directory as CSV files, each with a header."""
    df.select(*EXPORT_COLUMNS).toDF(*EXPORT_HEADER.split(",")).write.csv(
        path, **UNQUOTED_CSV
    )


def read_export(
    spark: SparkSession, path: str, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Recursively read the output of ``write_export``. A malformed line fails the job."""
    lines = _read_text_lines(spark, path).filter(col("line") != EXPORT_HEADER)
    parse_error = raise_error(concat_ws(": ", "reason", "line"))
    sentiment = when(isnull("reason"), col("sentiment")).otherwise(parse_error)
    return (
        parse_export_lines(lines, keywords)
        .withColumn("sentiment", sentiment)
        .select(*EXPORT_COLUMNS)
    )


def read_numbered_lines(
    spark: SparkSession,
    path: str,
    transform_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Recursively read text files as (file_id, line_no, line), where file_id is the file path.

    A large file is split across tasks. Each task numbers its own block, and cumulative block line
    counts then give the line numbers within the file. The lines are materialized, so a caller that
    needs only part of each ``line`` should project it in ``transform_fn``. That function may also
    aggregate rows within a ``file_id`` and ``block``, keeping their minimum ``serial`` and their
    count as ``lines``.
    """
    lines = _read_text_lines(spark, path).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("serial"),
        lit(1).alias("lines"),
        "line",
    )
    lines = materialize(transform_fn(lines) if transform_fn else lines)
    file_window = Window.partitionBy("file_id").orderBy("block")
    preceding_lines = F.sum("lines").over(file_window) - col("lines")
    block_offsets = (
        lines.groupBy("file_id", "block")
        .agg(F.sum("lines").alias("lines"), F.min("serial").alias("first"))
        .select("file_id", "block", (preceding_lines + 1 - col("first")).alias("shift"))
    )
    return (
        lines.join(broadcast_if_small(block_offsets), ["file_id", "block"])
        .withColumn("line_no", col("serial") + col("shift"))
        .drop("block", "serial", "shift")
    )


def _read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("line STRING").text(path, recursiveFileLookup=True)
