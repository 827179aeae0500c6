"""Detect posts that gain likes quickly by joining the post and engagement streams."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.keywords import Keywords
from moodwire.functions.sentiment import CLASSES
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.joins import salted_join
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.merged_table import MergedTable
from moodwire.sources.workspace import cached, new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import (
    KEEP_RUNNING,
    LARGE_STATE,
    Trigger,
    with_cached_batch,
    start_foreach_batch,
)

RISING_LIKES = 100
RISING_WITHIN = timedelta(hours=6)


class RisingPostsJob:
    """Flags posts with a reading of at least ``min_likes`` no later than ``within`` after creation.

    Either stream may lag the other without bound. A stream-stream join would have to retain every
    reading indefinitely, with all readings of a viral post skewed onto one task. Instead, state is
    one small row per post, re-emitted whenever a reading updates its key. Only unmatched readings
    are buffered, in a table. They are appended once, and each batch scans only the id range of its
    new posts. A post with no reading at or above the threshold stays in state, but is excluded
    from both the join and that range.
    """

    READING = ("post_id", "seen_at", "favorite_count")
    MATCHES = "post_id BIGINT, key_word STRING, sentiment INT, flagged_at TIMESTAMP_NTZ, likes INT"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: PostClassifier,
        min_likes: int = RISING_LIKES,
        within: timedelta = RISING_WITHIN,
    ) -> None:
        self._folder = folder
        self._classifier = classifier
        self._min_likes = min_likes
        self._within = within
        self.waiting = MergedTable(spark, f"{folder}/waiting", _deduplicate_and_sort)
        self.matches = BatchTable(spark, f"{folder}/matches", self.MATCHES)

    def start(
        self, posts: DataFrame, readings: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the query on a stream of posts and a stream of engagement readings."""
        valid_posts = posts.filter(isnotnull("text") & isnotnull("created_at"))
        above_threshold = readings.filter(col("favorite_count") >= self._min_likes)
        stream = self._touched_posts(valid_posts, above_threshold).unionByName(
            above_threshold, allowMissingColumns=True
        )
        handler = with_cached_batch(
            self._match, F.min("arrived_id"), F.max("arrived_id")
        )
        return start_foreach_batch(stream, handler, self._folder, trigger, LARGE_STATE)

    def read(self) -> DataFrame:
        """Read each flagged post with its earliest qualifying reading time and maximum likes."""
        return _aggregate_per_post(self.matches.read(), "flagged_at", "likes")

    def _touched_posts(self, posts: DataFrame, readings: DataFrame) -> DataFrame:
        """Emit each updated ``post`` that has had a reading, with ``arrived_id`` set if it is new.

        If the clock moves backwards, old posts appear new, which only widens the scanned id range.
        """
        batch_time = current_timestamp()
        # Encode keyword and class in state as a single integer that preserves their sort order.
        keywords = Keywords(tuple(sorted(self._classifier.keywords.names)))
        group_id = keywords.place_of(col("key_word")) * len(CLASSES) + col("sentiment")
        post_state = struct("created_at", group_id.alias("group"))
        # With the sorted id as a top-level column, Spark fails to cache a batch without readings.
        post = struct(
            "post_id",
            "stored.created_at",
            keywords.name_at((col("stored.group") / len(CLASSES)).cast("int")).alias(
                "key_word"
            ),
            (col("stored.group") % len(CLASSES)).alias("sentiment"),
        )
        return (
            self._classifier.classify(posts)
            .select(
                "post_id", post_state.alias("stored"), batch_time.alias("arrived_at")
            )
            .unionByName(readings.select("post_id"), allowMissingColumns=True)
            .groupBy("post_id")
            .agg(
                bool_or(isnull("stored")).alias("has_readings"),
                F.max("stored").alias("stored"),
                when(F.max("arrived_at") >= batch_time, col("post_id")).alias(
                    "arrived_id"
                ),
            )
            .filter(isnotnull("stored") & col("has_readings"))
            .select(post.alias("post"), "arrived_id")
        )

    def _match(
        self,
        batch: DataFrame,
        batch_id: int,
        min_post_id: int | None,
        max_post_id: int | None,
    ) -> None:
        posts = batch.filter(isnotnull("post")).select("post.*")
        readings = batch.filter(isnotnull("seen_at")).select(*self.READING)
        readings = readings.withColumn("new", lit(True))
        if batch_id and min_post_id is not None:
            buffered = self.waiting.read(
                col("post_id").between(min_post_id, max_post_id)
            )
            readings = readings.unionByName(buffered, allowMissingColumns=True)
        created_at = col("created_at")
        with cached(salted_join(readings, posts, "post_id", "left")) as joined:
            in_window = joined.filter(
                col("seen_at").between(created_at, created_at + self._within)
            )
            self.matches.write(
                _aggregate_per_post(in_window, "seen_at", "favorite_count"), batch_id
            )
            unmatched = joined.filter(created_at.isNull() & col("new"))
            self.waiting.add(unmatched.select(*self.READING), batch_id)


def _deduplicate_and_sort(readings: DataFrame) -> DataFrame:
    return readings.distinct().sortWithinPartitions("post_id")


def _aggregate_per_post(matches: DataFrame, time_col: str, likes_col: str) -> DataFrame:
    by_post = matches.groupBy("post_id", *CLASS_GROUP_COLUMNS)
    return by_post.agg(
        F.min(time_col).alias("flagged_at"), F.max(likes_col).alias("likes")
    )


@query
def stream_rising_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay posts and readings together and return posts that reach 100 likes within six hours."""
    job = RisingPostsJob(
        spark, new_folder(spark, "rising"), lexicon_classifier(spark, data_dir)
    )
    drain_tables(job.start, spark, data_dir, "posts", "engagement_updates")
    return job.read()
