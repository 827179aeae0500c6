"""Streaming sessionization of posts by author."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.sentiment import polarity_counts, sum_polarity_counts
from moodwire.functions.times import timestamp_ntz_literal, units_since_epoch
from moodwire.operators.classifier import PostClassifier
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.batch_folder import BatchTable, SnapshotTable
from moodwire.sources.workspace import new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import KEEP_RUNNING, Trigger, with_cached_batch
from moodwire.streaming.state import WATERMARK_DELAY, start_on_new_posts

SESSION_GAP = timedelta(minutes=30)
SESSION_SCHEMA = (
    "user_id BIGINT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, "
    "posts BIGINT, negative BIGINT, positive BIGINT"
)


def build_partial_sessions(posts: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each author's posts into time buckets of length ``gap``.

    A bucket never spans two sessions. However many posts an author has, they are reduced to one row
    per bucket before any sort.
    """
    bucket = units_since_epoch(col("received_at"), gap).alias("slot")
    grouped = posts.groupBy("user_id", bucket)
    return grouped.agg(
        *_session_bounds("received_at", "received_at"), *polarity_counts()
    ).drop("slot")


def merge_partial_sessions(partials: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each author's partial sessions that are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    cutoff = (
        F.max("last_at").over(user_window.rowsBetween(Window.unboundedPreceding, -1))
        + gap
    )
    return (
        partials.withColumn("after_gap", col("first_at") > cutoff)
        .withColumn("session", count_if("after_gap").over(user_window))
        .groupBy("user_id", "session")
        .agg(*_session_bounds("first_at", "last_at"), *sum_polarity_counts())
        .drop("session")
    )


def _session_bounds(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_at"), F.max(end_col).alias("last_at")]


class SessionsJob:
    """Writes each session to ``closed`` once no further post can extend it.

    Active sessions are persisted between batches in ``open``, a regular table, so they survive a
    restart and can be read at any time. A post that is more than ``max_disorder`` out of order is
    written as a separate partial session, which ``read`` merges with adjacent sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: PostClassifier,
        gap: timedelta = SESSION_GAP,
        max_disorder: timedelta = WATERMARK_DELAY,
    ) -> None:
        self._folder = folder
        self._classifier = classifier
        self._gap = gap
        self._max_disorder = max_disorder
        self.closed = BatchTable(spark, f"{folder}/closed", SESSION_SCHEMA)
        self.open = SnapshotTable(spark, f"{folder}/open", SESSION_SCHEMA)

    def start(
        self, posts: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the query on a stream of posts in arrival order."""
        valid_posts = posts.filter(isnotnull("text") & isnotnull("user_id"))
        columns = ("post_id", "user_id", "received_at", "sentiment")
        classified = self._classifier.classify(valid_posts).select(*columns)
        return start_on_new_posts(
            valid_posts, classified, self._advance, self._folder, trigger, cache=False
        )

    def read(self) -> DataFrame:
        """Read all sessions, closed or open."""
        return merge_partial_sessions(
            self.closed.read().unionByName(self.open.read()), self._gap
        )

    def _advance(self, posts: DataFrame, batch_id: int) -> None:
        # Keep the batch first in the union so the stream's settings apply (no partition coalescing).
        partials = build_partial_sessions(posts, self._gap).unionByName(
            self.open.before(batch_id)
        )
        with_cached_batch(self._write, F.max("last_at"))(
            merge_partial_sessions(partials, self._gap), batch_id
        )

    def _write(
        self, sessions: DataFrame, batch_id: int, max_last_at: datetime | None
    ) -> None:
        is_closed = col(
            "last_at"
        ) + self._gap + self._max_disorder < timestamp_ntz_literal(max_last_at)
        self.closed.write(sessions.filter(is_closed), batch_id)
        self.open.write(sessions.filter(~is_closed), batch_id)


@query
def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive into author sessions (30-minute inactivity gap) with sentiment counts."""
    job = SessionsJob(
        spark, new_folder(spark, "sessions"), lexicon_classifier(spark, data_dir)
    )
    drain_tables(job.start, spark, data_dir, "posts", ordered=True)
    return job.read()
