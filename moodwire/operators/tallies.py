"""Count aggregations by keyword and sentiment class for the streaming jobs and the report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull

from moodwire.functions.formats import REPORT_BANNER, format_report_sentence
from moodwire.functions.keywords import Keywords
from moodwire.functions.sentiment import CLASSES

CLASS_GROUP_COLUMNS = ("key_word", "sentiment")
HISTOGRAM_COLUMNS = ("total", *(f"s{c}" for c in CLASSES))


def count_classes(df: DataFrame) -> DataFrame:
    """Count batch or streaming rows per keyword and class. Empty groups are omitted."""
    return df.groupBy(*CLASS_GROUP_COLUMNS).count()


def all_keywords(spark: SparkSession, keywords: Keywords) -> DataFrame:
    """Return one row per ``key_word``, used to fill in missing keywords."""
    key_word = explode(lit(list(keywords.names)))
    return spark.range(1, numPartitions=1).select(key_word.alias("key_word"))


def with_all_classes(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``sentiment``, used to fill in missing classes."""
    return df.withColumn("sentiment", explode(lit(list(CLASSES))))


def histogram_aggregates(predicate: Column, weight: Column | int = 1) -> list[Column]:
    """Aggregate rows matching ``predicate`` into ``total`` and the bins ``s0`` to ``s4``."""
    conditions = [predicate, *(predicate & (col("sentiment") == c) for c in CLASSES)]
    sums = [zeroifnull(F.sum(when(condition, weight))) for condition in conditions]
    return [
        total.alias(name) for total, name in zip(sums, HISTOGRAM_COLUMNS, strict=True)
    ]


def sum_histograms(histograms: DataFrame, keywords: Keywords) -> DataFrame:
    """Sum histograms per keyword. Keywords with no input rows get zero counts."""
    keywords_df = all_keywords(histograms.sparkSession, keywords)
    return (
        histograms.unionByName(keywords_df, allowMissingColumns=True)
        .groupBy("key_word")
        .agg(*sums_or_zero(*HISTOGRAM_COLUMNS))
    )


def sums_or_zero(*column_names: str) -> list[Column]:
    """Sum each column, keeping its name and defaulting to 0 if all values are null."""
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in column_names]


def polarity_from_histogram() -> dict[str, Column]:
    """Derive ``total``, ``negative`` and ``positive`` counts from the histogram columns."""
    return {
        "total": col("total"),
        "negative": col("s0") + col("s1"),
        "positive": col("s3") + col("s4"),
    }


def report_lines(totals: DataFrame, keywords: Keywords) -> DataFrame:
    """Render polarity totals as (line_no, line): a banner, then one line per keyword in order."""
    line_no = keywords.place_of(col("key_word")) + 1
    body = totals.select(
        line_no.alias("line_no"), format_report_sentence().alias("line")
    )
    banner = totals.sparkSession.range(1, numPartitions=1).select(
        lit(1), lit(REPORT_BANNER)
    )
    return body.union(banner).coalesce(1).sortWithinPartitions("line_no")
