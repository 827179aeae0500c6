"""Jobs that write raw topic records to a folder, with or without deduplication."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnull,
    octet_length,
    to_date,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.times import HOUR
from moodwire.operators.messages import is_valid_for_detail_view, parse_messages
from moodwire.schemas import TOPIC_RECORDS
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.workspace import new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import (
    KEEP_RUNNING,
    LARGE_STATE,
    Trigger,
    checkpoint_path,
    start_foreach_batch,
    start_writer,
    skip_if_written,
)
from moodwire.streaming.state import StreamDeduplicator


class ArchiveJob:
    """Appends every record, valid or not, exactly once to an archive partitioned by arrival day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def start(
        self, records: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the job on a stream of topic records."""
        by_day = records.withColumn(
            "day", to_date("appended_at")
        ).writeStream.partitionBy("day")
        writer = by_day.format("parquet").option("path", self._folder)
        return start_writer(self._spark, writer, checkpoint_path(self._folder), trigger)

    def read(self) -> DataFrame:
        """Read the archived records."""
        return self._spark.read.schema(f"{TOPIC_RECORDS}, day DATE").parquet(
            self._folder
        )

    def positions(self) -> DataFrame:
        """Return archive statistics and the next offset to read for each topic partition."""
        return (
            self.read()
            .groupBy("partition_no")
            .agg(
                count("*").alias("records"),
                F.min("log_offset").alias("first_offset"),
                (F.max("log_offset") + 1).alias("next_offset"),
                count_if(isnull("value")).alias("null_values"),
                zeroifnull(F.sum(octet_length("value"))).alias("value_bytes"),
            )
        )


class WatermarkDedupJob:
    """Writes valid records to ``passed``, deduplicated by ``id_str`` within ``horizon``.

    IDs are evicted as the watermark advances, so state size depends on the post rate rather than
    the total number of posts.
    """

    def __init__(
        self, spark: SparkSession, folder: str, horizon: timedelta = HOUR
    ) -> None:
        self._horizon = horizon
        self.passed = BatchTable(spark, folder, TOPIC_RECORDS)

    def start(
        self, records: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the job on a stream of topic records."""
        valid_records = parse_messages(records, "id_str", "text").filter(
            is_valid_for_detail_view()
        )
        keyed_records = valid_records.select(*records.columns, "id_str")
        dedup = StreamDeduplicator(keyed_records, "id_str", horizon=self._horizon)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.passed.write(dedup.pick(batch_df), batch_id)

        handler = skip_if_written(self.passed, write_batch)
        return start_foreach_batch(
            dedup.stream, handler, self.passed.path, trigger, LARGE_STATE
        )


@query
def land_topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored topic in batches, across a restart, and return per-partition stats."""
    job = ArchiveJob(spark, new_folder(spark, "archive"))
    drain_tables(job.start, spark, data_dir, "topic_records", batches=3)
    return job.positions()


@query
def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored topic within a one-hour horizon and count output records per ID."""
    job = WatermarkDedupJob(spark, new_folder(spark, "recent-repeats"))
    drain_tables(job.start, spark, data_dir, "topic_records", ordered=True)
    deduplicated = parse_messages(job.passed.read(), "id_str")
    return deduplicated.groupBy("id_str").agg(count("*").alias("passed"))
