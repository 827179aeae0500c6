"""Streaming counts over hourly windows of creation time and sliding windows of arrival time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, max_by, struct, window
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.sentiment import net_sentiment, polarity_counts
from moodwire.functions.times import HOUR, format_duration, hour_start
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.messages import live_view
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS, sums_or_zero
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.merged_table import MergedTable
from moodwire.sources.tables import empty_table
from moodwire.sources.workspace import new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import (
    KEEP_RUNNING,
    SMALL_STATE,
    Trigger,
    start_foreach_batch,
    skip_if_written,
)
from moodwire.streaming.state import start_on_new_posts

QUARTER_HOUR = timedelta(minutes=15)


class HourlyCountsJob:
    """Counts distinct posts per creation hour and writes late arrivals to ``late_posts``.

    A post is late if it arrived more than ``grace`` after its creation. A watermark on creation
    time would make lateness depend on batch boundaries and on other producers' clocks.
    """

    COUNTS = "hour_start TIMESTAMP_NTZ, key_word STRING, sentiment INT, count BIGINT, late BIGINT"
    POST = (
        "post_id BIGINT, created_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ, "
        "key_word STRING, sentiment INT"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: PostClassifier,
        grace: timedelta = HOUR,
    ) -> None:
        self._folder = folder
        self._classifier = classifier
        self._grace = grace
        self.counts = MergedTable(spark, f"{folder}/counts", _sum_hourly_counts)
        self.late_posts = BatchTable(spark, f"{folder}/late", self.POST)

    def start(
        self, posts: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the query on a stream of posts."""
        valid_posts = posts.filter(isnotnull("text") & isnotnull("created_at"))
        classified = self._classifier.classify(valid_posts).select(
            self.late_posts.schema.names
        )
        return start_on_new_posts(
            valid_posts, classified, self._write, self._folder, trigger
        )

    def read(self) -> DataFrame:
        """Read the current on-time (``count``) and ``late`` post counts for each hour."""
        if not self.counts.next_version():
            return empty_table(self.late_posts.spark, self.COUNTS)
        return self.counts.read()

    def _write(self, posts: DataFrame, batch_id: int) -> None:
        is_late = col("received_at") > col("created_at") + self._grace
        by_hour = posts.groupBy(
            hour_start(col("created_at")).alias("hour_start"), *CLASS_GROUP_COLUMNS
        )
        counts = by_hour.agg(
            count_if(~is_late).alias("count"), count_if(is_late).alias("late")
        )
        self.late_posts.write(posts.filter(is_late), batch_id)
        self.counts.add(counts, batch_id)


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start", *CLASS_GROUP_COLUMNS).agg(
        *sums_or_zero("count", "late")
    )


class SlidingSentimentJob:
    """Maintains polarity counts per keyword over sliding windows and writes the updated windows.

    There is no watermark, so late records are never dropped. State grows only with the time range
    covered: one small row per keyword and slide interval (``step``).
    """

    WINDOWS = (
        "window_start TIMESTAMP_NTZ, key_word STRING, "
        "posts BIGINT, negative BIGINT, positive BIGINT, net DOUBLE"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: PostClassifier,
        length: timedelta = HOUR,
        step: timedelta = QUARTER_HOUR,
    ) -> None:
        self._folder = folder
        self._classifier = classifier
        self._window = window(
            "appended_at", format_duration(length), format_duration(step)
        )
        self.updates = BatchTable(spark, f"{folder}/windows", self.WINDOWS)

    def start(
        self, records: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the query on a stream of topic records."""
        windowed_counts = (
            self._classifier.classify(live_view(records))
            .groupBy(self._window, "key_word")
            .agg(*polarity_counts())
            .withColumns({"window_start": col("window.start"), "net": net_sentiment()})
        )
        handler = skip_if_written(self.updates, self.updates.write)
        return start_foreach_batch(
            windowed_counts, handler, self._folder, trigger, SMALL_STATE
        )

    def read(self) -> DataFrame:
        """Read the latest update of each window, identified by the highest post count."""
        latest = max_by(struct("*"), "posts").alias("latest")
        by_window = self.updates.read().groupBy("window_start", "key_word")
        return by_window.agg(latest).select("latest.*")


@query
def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into separate hourly counts of on-time and late posts."""
    job = HourlyCountsJob(
        spark, new_folder(spark, "hourly"), lexicon_classifier(spark, data_dir)
    )
    drain_tables(job.start, spark, data_dir, "posts", ordered=True)
    return job.read()


@query
def stream_sliding_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic into one-hour windows that slide every 15 minutes."""
    job = SlidingSentimentJob(
        spark, new_folder(spark, "sliding"), lexicon_classifier(spark, data_dir)
    )
    drain_tables(job.start, spark, data_dir, "topic_records", ordered=True)
    return job.read()
