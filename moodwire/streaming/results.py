"""Consumer job for the result topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, min_by, struct
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.formats import parse_count_message
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS
from moodwire.schemas import TABLES
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.merged_table import MergedTable
from moodwire.sources.tables import empty_table
from moodwire.sources.workspace import new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import (
    KEEP_RUNNING,
    Trigger,
    with_cached_batch,
    start_foreach_batch,
)

SERIES_KEY = ("run_id", *CLASS_GROUP_COLUMNS)


class LatestCountsJob:
    """Upserts each run's maximum published totals into a table, so replays are idempotent."""

    COUNTS = "run_id BIGINT, key_word STRING, sentiment INT, count BIGINT, reached_at TIMESTAMP_NTZ"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self.table = MergedTable(spark, f"{folder}/table", _max_totals)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", TABLES["count_messages"]
        )

    def start(
        self, messages: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the job on a stream of count messages."""
        parsed = messages.withColumn("parsed", parse_count_message(col("value")))
        return start_foreach_batch(
            parsed, with_cached_batch(self._upsert), self._folder, trigger
        )

    def read(self) -> DataFrame:
        """Read the current counts, each with the time at which it was first published."""
        if not self.table.next_version():
            return empty_table(self._spark, self.COUNTS)
        return self.table.read()

    def _upsert(self, messages: DataFrame, batch_id: int) -> None:
        self.quarantine.write(messages.filter(isnull("parsed")), batch_id)
        valid_df = messages.filter(isnotnull("parsed")).select(
            "run_id", "parsed.*", "appended_at"
        )
        self.table.add(valid_df.toDF(*SERIES_KEY, "count", "reached_at"), batch_id)


def _max_totals(totals: DataFrame) -> DataFrame:
    first_reached_at = min_by("reached_at", struct(-col("count"), "reached_at"))
    by_series = totals.groupBy(*SERIES_KEY)
    return by_series.agg(
        F.max("count").alias("count"), first_reached_at.alias("reached_at")
    )


@query
def stream_latest_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored result topics into a table of each run's current counts."""
    job = LatestCountsJob(spark, new_folder(spark, "latest-counts"))
    drain_tables(job.start, spark, data_dir, "count_messages")
    return job.read()
