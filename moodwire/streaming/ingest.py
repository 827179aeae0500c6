"""Ingest job that publishes messages from the upstream feed to the input topic."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.keywords import DEFAULT_KEYWORDS
from moodwire.operators.messages import decode_payload, filter_tracked_lines
from moodwire.sources.tables import stream_table
from moodwire.sources.topics import FolderTopic, Topic
from moodwire.sources.workspace import new_folder
from moodwire.streaming.run import (
    DRAIN,
    KEEP_RUNNING,
    Trigger,
    checkpoint_path,
    start_writer,
)


def as_messages(feed: DataFrame) -> DataFrame:
    """Convert feed lines to topic messages whose delivery order matches their arrival order."""
    return feed.select(
        col("received_at").alias("appended_at"),
        lit(0).cast("bigint").alias("partition_no"),
        col("line_id").alias("log_offset"),
        col("message").alias("value"),
    )


@dataclass(frozen=True)
class IngestJob:
    """Publishes feed messages that mention a tracked term, unchanged and without a message key."""

    topic: Topic
    checkpoint: str
    terms: tuple[str, ...] = DEFAULT_KEYWORDS.names

    def start(self, feed: DataFrame, trigger: Trigger = KEEP_RUNNING) -> StreamingQuery:
        """Start or resume the job on a stream of feed lines."""
        writer = self.topic.writer(as_messages(filter_tracked_lines(feed, self.terms)))
        return start_writer(feed.sparkSession, writer, self.checkpoint, trigger)


@query
def ingest_feed_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through the ingest job and read the topic back."""
    folder = new_folder(spark, "ingest")
    job = IngestJob(FolderTopic(f"{folder}/topic"), checkpoint_path(folder))
    job.start(stream_table(spark, data_dir, "feed_lines"), DRAIN).awaitTermination()
    return job.topic.read(spark).select(
        decode_payload("msg_key"), decode_payload("value")
    )
