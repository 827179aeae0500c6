"""Live jobs that print or publish running totals per keyword and sentiment class as they change.

Duplicate and late records are counted, and each update contains the group's new total rather than
an increment. Partial aggregation means a batch shuffles only ten rows per task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.formats import count_message, parse_count_message
from moodwire.functions.sentiment import CLASSES
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.messages import decode_payload, live_view
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS, count_classes
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources import files
from moodwire.sources.tables import empty_table, stream_table
from moodwire.sources.topics import FolderTopic, Topic
from moodwire.sources.workspace import new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import (
    DRAIN,
    KEEP_RUNNING,
    SMALL_STATE,
    Trigger,
    checkpoint_path,
    start_writer,
)


def live_counts(records: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Count the valid records in a stream or table per keyword and sentiment class."""
    return count_classes(classifier.classify(live_view(records)))


@dataclass(frozen=True)
class ConsoleCountsJob:
    """Prints the totals updated by each batch."""

    classifier: PostClassifier
    checkpoint: str

    def start(
        self, records: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the job on a stream of topic records."""
        num_groups = len(self.classifier.keywords.names) * len(CLASSES)
        updates = live_counts(records, self.classifier).writeStream.outputMode("update")
        writer = updates.format("console").options(truncate=False, numRows=num_groups)
        return start_writer(
            records.sparkSession, writer, self.checkpoint, trigger, SMALL_STATE
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current totals from the job's state store."""
        if not files.list_names(spark, f"{self.checkpoint}/commits"):
            return empty_table(spark, "key_word STRING, sentiment INT, count BIGINT")
        return (
            spark.read.format("statestore")
            .load(self.checkpoint)
            .select("key.*", "value.count")
        )


@dataclass(frozen=True)
class PublishedCountsJob:
    """Publishes the totals updated by each batch, as messages like ``Corv,1,42``."""

    classifier: PostClassifier
    topic: Topic
    checkpoint: str

    def start(
        self, records: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the job on a stream of topic records."""
        messages = live_counts(records, self.classifier).select(
            count_message().alias("value")
        )
        writer = self.topic.writer(messages, "update")
        return start_writer(
            records.sparkSession, writer, self.checkpoint, trigger, SMALL_STATE
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each group's total from the topic, using the max as messages may be redelivered."""
        return (
            self.topic.read(spark)
            .select(parse_count_message(decode_payload()).alias("message"))
            .select("message.*")
            .groupBy(*CLASS_GROUP_COLUMNS)
            .agg(F.max("total").alias("count"))
        )


@query
def live_counts_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored topic through the console counts job and return its final totals."""
    job = ConsoleCountsJob(
        lexicon_classifier(spark, data_dir), new_folder(spark, "console-counts")
    )
    job.start(stream_table(spark, data_dir, "topic_records"), DRAIN).awaitTermination()
    return job.read(spark)


@query
def live_counts_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the published counts job across a restart and return each group's latest message."""
    folder = new_folder(spark, "published-counts")
    classifier = lexicon_classifier(spark, data_dir)
    job = PublishedCountsJob(
        classifier, FolderTopic(f"{folder}/results"), checkpoint_path(folder)
    )
    drain_tables(job.start, spark, data_dir, "topic_records")
    return job.read(spark).withColumn("value", count_message())
