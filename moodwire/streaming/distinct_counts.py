"""Live counts of distinct posts, optionally decremented when posts are deleted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from moodwire.catalog import query
from moodwire.functions.sentiment import CLASSES
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.deletions import to_post_events
from moodwire.operators.messages import live_view
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.workspace import materialize, new_folder
from moodwire.streaming.intake import drain_tables
from moodwire.streaming.run import (
    KEEP_RUNNING,
    LARGE_STATE,
    Trigger,
    start_foreach_batch,
    skip_if_written,
)
from moodwire.streaming.state import RunningTotalsStore


def _history(events: DataFrame) -> DataFrame:
    """Aggregate the post count, delete notice count and min and max group for each ID."""
    return events.groupBy("id").agg(
        count("group").alias("posts"),
        count_if("deleted").alias("notices"),
        F.min("group").alias("least_group"),
        F.max("group").alias("greatest_group"),
    )


def _get_state_changes(batch_df: DataFrame) -> DataFrame:
    """Aggregate a batch's events and per-ID history into one row per ID that changes the totals.

    A post or delete notice is new if its batch count equals its all-time count, so no timestamps
    are needed. ``group`` is null for a previously counted post whose duplicates differ in group.
    """
    total_posts = F.max("posts")
    total_notices = F.max("notices")
    is_new_post = count("group") == total_posts
    is_new_delete = (total_notices > 0) & (count_if("deleted") == total_notices)
    unique_group = when(
        F.max("least_group") == F.max("greatest_group"), F.max("least_group")
    )
    return (
        batch_df.groupBy("id")
        .agg(
            when(is_new_post, min_by("group", "delivery"))
            .otherwise(unique_group)
            .alias("group"),
            is_new_post.cast("int").alias("posted"),
            (total_notices > 0).cast("int").alias("withdrawn"),
            ((total_posts > 0) & (is_new_post | is_new_delete)).alias("matters"),
        )
        .filter("matters")
    )


class DistinctCountsJob:
    """Counts each ID once, based on its first delivery, as active (``count``) or ``deleted``.

    Delete notices apply only with ``honour_deletes``, and may arrive before or after their post.
    State holds one small row per ID. With deletes enabled, the group each post was counted in is
    also logged, and is looked up only for deleted posts whose duplicates differ in group.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        classifier: PostClassifier,
        honour_deletes: bool = False,
    ) -> None:
        self._folder = folder
        self._classifier = classifier
        self._honour_deletes = honour_deletes
        self.totals = RunningTotalsStore(spark, f"{folder}/totals", "count", "deleted")
        self._counted = BatchTable(spark, f"{folder}/counted", "id BIGINT, group INT")

    def start(
        self, records: DataFrame, trigger: Trigger = KEEP_RUNNING
    ) -> StreamingQuery:
        """Start or resume the job on a stream of topic records."""
        events = to_post_events(records, self._classifier)
        keyword_index = self._classifier.keywords.place_of(col("delivery.key_word"))
        events = events.withColumn(
            "group", keyword_index * len(CLASSES) + col("delivery.sentiment")
        )
        history_events = events
        if not self._honour_deletes:
            # Groups are never looked up without deletes, so avoid rescoring posts for the history.
            events = events.filter(~col("deleted"))
            placeholder_columns = {"group": lit(0), "deleted": lit(False)}
            history_events = live_view(records).withColumns(placeholder_columns)
        stream = events.unionByName(_history(history_events), allowMissingColumns=True)
        handler = skip_if_written(self.totals.batches, self._count)
        return start_foreach_batch(stream, handler, self._folder, trigger, LARGE_STATE)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = _get_state_changes(batch_df)
        if self._honour_deletes:
            changes = self._with_logged_groups(materialize(changes), batch_id)
        keyword_index = (col("group") / len(CLASSES)).cast("int")
        increments = changes.select(
            self._classifier.keywords.name_at(keyword_index).alias("key_word"),
            (col("group") % len(CLASSES)).alias("sentiment"),
            (col("posted") - col("withdrawn")).alias("count"),
            col("withdrawn").alias("deleted"),
        )
        self.totals.add(increments, batch_id)

    def _with_logged_groups(self, changes: DataFrame, batch_id: int) -> DataFrame:
        self._counted.write(changes.filter("posted = 1"), batch_id)
        unresolved = changes.filter(isnull("group"))
        if unresolved.isEmpty():
            return changes
        resolved = unresolved.drop("group").join(self._counted.read(), "id")
        return changes.filter(isnotnull("group")).unionByName(resolved)


def _replay_totals(
    spark: SparkSession, data_dir: str, honour_deletes: bool
) -> DataFrame:
    folder = new_folder(spark, "distinct-counts")
    job = DistinctCountsJob(
        spark, folder, lexicon_classifier(spark, data_dir), honour_deletes
    )
    drain_tables(job.start, spark, data_dir, "topic_records", ordered=True)
    return job.totals.read()


@query
def stream_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic into live counts that ignore duplicate deliveries."""
    return _replay_totals(spark, data_dir, honour_deletes=False).drop("deleted")


@query
def stream_counts_with_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored topic into live counts of active and deleted posts."""
    return _replay_totals(spark, data_dir, honour_deletes=True)
