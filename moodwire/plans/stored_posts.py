"""Persistent tables with one row per post, maintained by incremental upserts.

Each table stores the source offset or timestamp alongside its values. This makes the merge an
aggregation that is idempotent and independent of load order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, lit, struct, when

from moodwire.catalog import query
from moodwire.functions.times import parse_feed_time
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import get_latest_deliveries
from moodwire.operators.deletions import to_post_events
from moodwire.operators.messages import is_valid_for_live_view, parse_messages
from moodwire.plans.inputs import lexicon_classifier
from moodwire.schemas import DELIVERY_ORDER
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.merged_table import MergedTable
from moodwire.sources.tables import read_table, split_into_loads
from moodwire.sources.workspace import new_folder, staged


class TypedPosts:
    """The latest delivery of each post as a typed row. Invalid records are quarantined."""

    COLUMNS = (
        "id",
        "created_at",
        "user_id",
        "text",
        "repost_of_id",
        "likes",
        "reply_count",
    )
    QUARANTINE = "partition_no BIGINT, log_offset BIGINT, appended_at TIMESTAMP_NTZ, value BINARY"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = MergedTable(
            spark, f"{folder}/table", lambda df: get_latest_deliveries(df, "id")
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", self.QUARANTINE)

    def add(self, records: DataFrame) -> None:
        """Upsert a batch of topic records."""
        fields = [name for name in self.COLUMNS if name != "likes"]
        typed_columns = {
            "created_at": parse_feed_time(col("created_at")),
            "likes": col("favorite_count"),
            "value": when(~is_valid_for_live_view(), col("value")),
        }
        parsed = parse_messages(records, *fields, "favorite_count").withColumns(
            typed_columns
        )
        with staged(parsed.select(*self.COLUMNS, *DELIVERY_ORDER, "value")) as batch:
            invalid = batch.filter(~is_valid_for_live_view())
            self.quarantine.append_new(invalid, ("partition_no", "log_offset"))
            self.table.add(batch.filter(is_valid_for_live_view()).drop("value"))

    def read(self) -> DataFrame:
        """Read the current posts."""
        return self.table.read().select(*self.COLUMNS, "appended_at")


class ActivePosts:
    """The keyword and sentiment class of each post that has no delete notice.

    A deleted post leaves a tombstone with only its id, so a late duplicate cannot restore it.
    Data stored for it by earlier batches is removed when the table is compacted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, classifier: PostClassifier
    ) -> None:
        self._classifier = classifier
        self.table = MergedTable(spark, f"{folder}/table", self._settle)

    def add(self, records: DataFrame) -> None:
        """Upsert a batch of topic records."""
        self.table.add(to_post_events(records, self._classifier))

    def read(self) -> DataFrame:
        """Read (id, key_word, sentiment) for the posts that have not been deleted."""
        active = self.table.read().filter(~col("deleted"))
        return active.select("id", "delivery.key_word", "delivery.sentiment")

    @staticmethod
    def _settle(events: DataFrame) -> DataFrame:
        is_deleted = bool_or("deleted")
        delivery = when(~is_deleted, F.min("delivery"))
        return events.groupBy("id").agg(
            delivery.alias("delivery"), is_deleted.alias("deleted")
        )


class Engagement:
    """Each post's latest known like and repost counts. Updates override archived counts."""

    COUNTERS = (("likes", "favorite_count"), ("rts", "retweet_count"))

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = MergedTable(spark, f"{folder}/table", self._latest)

    def add_posts(self, posts: DataFrame) -> None:
        """Upsert the initial counts from archived posts."""
        self._merge(
            posts.withColumn("seen_at", lit(None).cast("timestamp_ntz")), archived=True
        )

    def add(self, updates: DataFrame) -> None:
        """Upsert a batch of engagement updates."""
        self._merge(updates, archived=False)

    def read(self) -> DataFrame:
        """Read (post_id, likes, rts, last_seen_at, archived)."""
        counts = [col(f"{name}.count").alias(name) for name, _ in self.COUNTERS]
        return self.table.read().select("post_id", *counts, "last_seen_at", "archived")

    def _merge(self, updates: DataFrame, archived: bool) -> None:
        timestamped_counts = [
            when(isnotnull(count), struct("seen_at", col(count).alias("count"))).alias(
                name
            )
            for name, count in self.COUNTERS
        ]
        rows = updates.select(
            "post_id",
            *timestamped_counts,
            col("seen_at").alias("last_seen_at"),
            lit(archived).alias("archived"),
        )
        self.table.add(rows)

    @staticmethod
    def _latest(df: DataFrame) -> DataFrame:
        max_columns = [
            F.max(name).alias(name) for name in df.columns if name != "post_id"
        ]
        return df.groupBy("post_id").agg(*max_columns)


@query
def upsert_posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the typed posts table from the stored topic."""
    posts = TypedPosts(spark, new_folder(spark, "typed-posts"))
    for batch in split_into_loads(
        read_table(spark, data_dir, "topic_records"), "appended_at"
    ):
        posts.add(batch)
    return posts.read()


@query
def apply_delete_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the classified posts table, excluding posts with a delete notice."""
    posts = ActivePosts(
        spark, new_folder(spark, "standing"), lexicon_classifier(spark, data_dir)
    )
    for batch in split_into_loads(
        read_table(spark, data_dir, "topic_records"), "appended_at"
    ):
        posts.add(batch)
    posts.table.compact()
    return posts.read()


@query
def upsert_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the engagement table from the archive, then upsert the updates in batches."""
    engagement = Engagement(spark, new_folder(spark, "engagement"))
    engagement.add_posts(read_table(spark, data_dir, "posts"))
    for batch in split_into_loads(
        read_table(spark, data_dir, "engagement_updates"), "seen_at"
    ):
        engagement.add(batch)
    return engagement.read()
