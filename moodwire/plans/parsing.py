"""Parse stored topic records into typed rows for the live and export flows."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.catalog import query
from moodwire.operators.messages import detail_view, live_view
from moodwire.sources.tables import read_table


@query
def parse_live_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records used for live counts, with their raw timestamp, numeric id and text."""
    posts = live_view(read_table(spark, data_dir, "topic_records"), "created_at")
    return posts.select("partition_no", "log_offset", "created_at", "id", "text")


@query
def parse_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records used for the export, with their string id, text and engagement counts."""
    return detail_view(read_table(spark, data_dir, "topic_records")).select(
        "partition_no",
        "log_offset",
        "id_str",
        "text",
        "favorite_count",
        "retweet_count",
    )
