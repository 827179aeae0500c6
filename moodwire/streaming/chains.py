"""End-to-end pipelines that run the core jobs on the raw feed, with one checkpoint per stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.limits import BATCH_RECORDS
from moodwire.operators.classifier import PostClassifier
from moodwire.plans.inputs import lexicon_classifier
from moodwire.plans.report import run_folder_report
from moodwire.sources.tables import stream_table
from moodwire.sources.topics import FolderTopic, Topic
from moodwire.sources.workspace import new_folder
from moodwire.streaming.export import ExportJob
from moodwire.streaming.ingest import IngestJob
from moodwire.streaming.intake import Batching, start_on_sources
from moodwire.streaming.live_counts import PublishedCountsJob
from moodwire.streaming.run import DRAIN, KEEP_RUNNING, Trigger


def run_feed_report(
    feed: DataFrame,
    folder: str,
    classifier: PostClassifier,
    batch_size: int | None = None,
) -> DataFrame:
    """Ingest and export the feed's backlog, then print and return the report on the whole export.

    The export checkpoints after each batch of up to ``batch_size`` records (default:
    ``BATCH_RECORDS``). Later runs on the same folder process only new records.
    """
    spark = feed.sparkSession
    keywords = classifier.keywords
    ingest = IngestJob(
        FolderTopic(f"{folder}/topic"), f"{folder}/_ingest", keywords.names
    )
    ingest.start(feed, DRAIN).awaitTermination()
    export = ExportJob(spark, f"{folder}/export", classifier)
    batching = Batching(batch_size or BATCH_RECORDS.of(spark), ordered=True)
    sources = {"topic_records": ingest.topic}
    start_on_sources(export.start, spark, sources, folder, batching, DRAIN)[
        -1
    ].awaitTermination()
    return run_folder_report(
        spark, f"{folder}/export", f"{folder}/refused", keywords, strict=True
    )


class FeedCountsChain:
    """Ingest and published counts jobs, decoupled by a topic so each can restart independently."""

    def __init__(
        self,
        folder: str,
        classifier: PostClassifier,
        topic: Topic | None = None,
        results: Topic | None = None,
    ) -> None:
        topic = topic or FolderTopic(f"{folder}/topic")
        results = results or FolderTopic(f"{folder}/results")
        self.ingest = IngestJob(topic, f"{folder}/_ingest", classifier.keywords.names)
        self.counts = PublishedCountsJob(classifier, results, f"{folder}/_counts")

    def start(
        self, feed: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> list[StreamingQuery]:
        """Start both queries. With ``DRAIN``, the counts job starts after ingestion finishes."""
        ingest_query = self.ingest.start(feed, trigger)
        if trigger == DRAIN:
            ingest_query.awaitTermination()
        records = self.ingest.topic.read_stream(feed.sparkSession)
        return [ingest_query, self.counts.start(records, trigger)]


@query
def feed_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest, export and report stages on the stored feed and return the totals."""
    feed = stream_table(spark, data_dir, "feed_lines")
    folder = new_folder(spark, "feed-report")
    return run_feed_report(feed, folder, lexicon_classifier(spark, data_dir))


@query
def feed_to_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest and live counts jobs on the stored feed and read the result topic."""
    chain = FeedCountsChain(
        new_folder(spark, "feed-counts"), lexicon_classifier(spark, data_dir)
    )
    for streaming_query in chain.start(
        stream_table(spark, data_dir, "feed_lines"), DRAIN
    ):
        streaming_query.awaitTermination()
    return chain.counts.read(spark)
