"""The report job: validate export files and count their posts per keyword.

A file with any invalid line is rejected entirely, because counting the remaining lines would give
a plausible but wrong total.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from moodwire.catalog import query
from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.operators.exports import parse_export_lines
from moodwire.operators.tallies import (
    CLASS_GROUP_COLUMNS,
    histogram_aggregates,
    polarity_from_histogram,
    report_lines,
    sum_histograms,
)
from moodwire.sources.batch_folder import BatchFolder
from moodwire.sources.csv_files import read_numbered_lines
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize, new_folder


class RefusedFilesError(ValueError):
    """Raised in strict mode when export files contain invalid lines."""


def file_histograms(
    lines: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS, weight: Column | int = 1
) -> DataFrame:
    """Build a histogram per file and keyword in one pass over numbered ``parse_export_lines`` rows.

    ``first_bad_line`` is null for a file with no invalid lines. Each input row represents
    ``weight`` equivalent lines, and its ``line_no`` is that of the first one.
    """
    after_header = col("line_no") != 1
    invalid_line_no = when(after_header & isnotnull("reason"), col("line_no"))
    data_line_count = weight - (~after_header).cast("bigint")
    histograms = [
        struct(
            lit(name).alias("key_word"),
            *histogram_aggregates(col("key_word") == name, data_line_count),
        )
        for name in keywords.names
    ]
    return (
        lines.groupBy("file_id")
        .agg(
            F.min(invalid_line_no).alias("first_bad_line"),
            array(*histograms).alias("histograms"),
        )
        .select("file_id", "first_bad_line", inline("histograms"))
    )


def sum_accepted_histograms(
    histograms: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Sum the ``file_histograms`` of the files with no invalid lines."""
    return sum_histograms(histograms.filter(isnull("first_bad_line")), keywords)


def run_report(
    lines: DataFrame,
    rejected_dir: str,
    keywords: Keywords = DEFAULT_KEYWORDS,
    strict: bool = False,
) -> DataFrame:
    """Print the report for (file_id, line_no, line) rows.

    Returns (key_word, total, negative, positive). Each run writes a CSV list of all rejected files
    to a new subdirectory of ``rejected_dir``. With ``strict``, any rejected file then raises
    ``RefusedFilesError`` and nothing is reported.
    """
    histograms = file_histograms(parse_export_lines(lines, keywords), keywords)
    return _report(histograms, rejected_dir, keywords, strict)


def run_folder_report(
    spark: SparkSession,
    path: str,
    rejected_dir: str,
    keywords: Keywords = DEFAULT_KEYWORDS,
    strict: bool = False,
) -> DataFrame:
    """Run the same report as ``run_report`` on the CSV files at or under ``path``."""

    def pre_aggregate(lines: DataFrame) -> DataFrame:
        # Only invalid lines need their own line numbers, so valid lines collapse to a row per group.
        invalid_serial = when(isnotnull("reason"), col("serial")).alias("bad_serial")
        group_keys = "file_id", "block", *CLASS_GROUP_COLUMNS, "reason", invalid_serial
        aggregates = F.min("serial").alias("serial"), count("*").alias("lines")
        return parse_export_lines(lines, keywords).groupBy(*group_keys).agg(*aggregates)

    histograms = file_histograms(
        read_numbered_lines(spark, path, pre_aggregate), keywords, col("lines")
    )
    return _report(histograms, rejected_dir, keywords, strict)


def _report(
    histograms: DataFrame, rejected_dir: str, keywords: Keywords, strict: bool
) -> DataFrame:
    histograms = materialize(histograms)
    rejection_message = _write_rejected_files(
        histograms, BatchFolder(histograms.sparkSession, rejected_dir)
    )
    if rejection_message and strict:
        raise RefusedFilesError(rejection_message)
    metrics = polarity_from_histogram()
    totals = (
        sum_accepted_histograms(histograms, keywords)
        .withColumns(metrics)
        .select("key_word", *metrics)
    )
    for row in report_lines(totals, keywords).collect():
        print(row.line)
    if rejection_message:
        print(rejection_message)
    return totals


def _write_rejected_files(histograms: DataFrame, batch_folder: BatchFolder) -> str:
    rejected_files = histograms.select("file_id", "first_bad_line").dropna().distinct()
    batch_id = batch_folder.next_number()
    batch_folder.commit(batch_id, rejected_files.write.option("header", True).csv)
    rejected_count, first_rejected = rejected_files.agg(
        count("*"), F.min(struct("*"))
    ).first()
    if not rejected_count:
        return ""
    return (
        f"Refused file {first_rejected.file_id}: line {first_rejected.first_bad_line} is bad. "
        f"All {rejected_count} refused files are listed in {batch_folder.place(batch_id)}"
    )


@query
def polarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report over the collected export files and return its numbered lines."""
    lines = read_table(spark, data_dir, "export_lines")
    return report_lines(
        run_report(lines, new_folder(spark, "refused-files")), DEFAULT_KEYWORDS
    )


@query
def report_per_export_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export file's totals, or its first invalid line number if it was rejected."""
    is_accepted = isnull("first_bad_line")
    metrics = [
        when(is_accepted, metric).alias(name)
        for name, metric in polarity_from_histogram().items()
    ]
    histograms = file_histograms(
        parse_export_lines(read_table(spark, data_dir, "export_lines"))
    )
    return histograms.select("file_id", "key_word", "first_bad_line", *metrics)


@query
def sentiment_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted export lines per keyword, in total and for each of the five classes."""
    lines = parse_export_lines(read_table(spark, data_dir, "export_lines"))
    return sum_accepted_histograms(file_histograms(lines))
