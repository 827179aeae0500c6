"""Stateful components shared by streaming jobs: deduplication and running totals.

``dropDuplicates`` shuffles every duplicate of a key to one task and keeps an arbitrary row. This
module deduplicates with a streaming aggregation instead, which combines duplicates before the
shuffle and controls which row is kept.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.times import (
    format_duration,
    from_instant,
    to_instant,
    units_since_epoch,
)
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS, sums_or_zero
from moodwire.schemas import DELIVERY_ORDER
from moodwire.sources.merged_table import MergedTable
from moodwire.sources.tables import empty_table
from moodwire.streaming.run import (
    LARGE_STATE,
    BatchHandler,
    Trigger,
    with_cached_batch,
    start_foreach_batch,
)

# Default time to wait for out-of-order posts before closing a window.
WATERMARK_DELAY = timedelta(hours=1)


def with_watermark(stream: DataFrame, time_col: str, delay: timedelta) -> DataFrame:
    """Add a watermarked ``event_time`` timestamp derived from a UTC ``TIMESTAMP_NTZ`` column."""
    with_event_time = stream.withColumn("event_time", to_instant(col(time_col)))
    return with_event_time.withWatermark("event_time", format_duration(delay))


class StreamDeduplicator:
    """Keeps the first record per key, by ``order``. State stores keys only, never records.

    A key may span several columns and is compared with null-safe equality.

    ``stream`` is the union of each batch's records and the cumulative delivery counts of their
    keys. ``pick`` treats a key as new if the current batch contains all of those deliveries. Counts
    come from ``unscored``, if given: the same records before an expensive transformation.

    Without a ``horizon``, keys are retained indefinitely. With one, time is split into buckets of
    that length, and a record is deduplicated only against its own bucket and the previous one. A
    late record whose bucket has been evicted from state is kept: it may be a duplicate, but it is
    never lost.
    """

    def __init__(
        self,
        records: DataFrame,
        *key: str,
        horizon: timedelta | None = None,
        order: Sequence[str] = DELIVERY_ORDER,
        unscored: DataFrame | None = None,
    ) -> None:
        self._order = order
        count_source = records if unscored is None else unscored
        keyed_records = records.select(*key, struct(*records.columns).alias("record"))
        if horizon is None:
            delivery_counts = count_source.groupBy(*key).count()
        else:
            delivery_counts = _deliveries_in_two_slots(count_source, key, horizon)
            bucket = units_since_epoch(col("record.appended_at"), horizon)
            keyed_records = keyed_records.withColumn("slot", bucket)
        self._keys = delivery_counts.drop("count").columns
        self.stream = keyed_records.unionByName(
            delivery_counts, allowMissingColumns=True
        )

    def pick(self, batch: DataFrame) -> DataFrame:
        """Return the first record for each new key in a micro-batch of ``stream``."""
        sort_key = struct(*(col("record")[name] for name in self._order))
        first_record = min_by("record", when(isnotnull("record"), sort_key))
        is_new = count("record") >= zeroifnull(F.max("count"))
        return (
            batch.groupBy(*self._keys)
            .agg(first_record.alias("first"), is_new.alias("is_new"))
            .filter("is_new")
            .select("first.*")
        )


def _deliveries_in_two_slots(
    records: DataFrame, key: Sequence[str], horizon: timedelta
) -> DataFrame:
    window = F.window(
        "event_time", format_duration(2 * horizon), format_duration(horizon)
    )
    later_bucket = units_since_epoch(from_instant(col("window.start")), horizon) + 1
    counts = (
        with_watermark(records, "appended_at", horizon).groupBy(*key, window).count()
    )
    return counts.select(*key, later_bucket.alias("slot"), "count")


def start_on_new_posts(
    posts: DataFrame,
    classified: DataFrame,
    handler: BatchHandler,
    folder: str,
    trigger: Trigger,
    cache: bool = True,
) -> StreamingQuery:
    """Start a query that passes each archived post's ``classified`` row to ``handler`` once.

    Late posts are never dropped. ``cache`` can be disabled if the handler always computes all of
    its rows exactly once.
    """
    deduplicator = StreamDeduplicator(
        classified, "post_id", order=["post_id"], unscored=posts
    )
    posts_handler = with_cached_batch(handler) if cache else handler

    def handle_new_posts(batch: DataFrame, batch_id: int) -> None:
        posts_handler(deduplicator.pick(batch), batch_id)

    return start_foreach_batch(
        deduplicator.stream, handle_new_posts, folder, trigger, LARGE_STATE
    )


class RunningTotalsStore:
    """Stores running totals per keyword and class after each batch, flagging those that changed."""

    def __init__(self, spark: SparkSession, folder: str, *metric_cols: str) -> None:
        self._figures = metric_cols
        metrics_ddl = ", ".join(f"{name} BIGINT" for name in metric_cols)
        schema = f"batch BIGINT, key_word STRING, sentiment INT, {metrics_ddl}, changed BOOLEAN"
        self._nothing = empty_table(spark, schema)
        self.batches = MergedTable(spark, folder, lambda df: df.coalesce(1))

    def add(self, deltas: DataFrame, batch_id: int) -> None:
        """Apply a batch's deltas, which may be negative. Must be called for every batch."""
        previous_totals = self._after(batch_id - 1)
        totals = (
            deltas.withColumn("changed", lit(True))
            .unionByName(previous_totals, allowMissingColumns=True)
            .groupBy(*CLASS_GROUP_COLUMNS)
            .agg(*sums_or_zero(*self._figures), (count("changed") > 0).alias("changed"))
        )
        self.batches.add(
            totals.select(lit(batch_id).cast("bigint").alias("batch"), "*"), batch_id
        )

    def read(self) -> DataFrame:
        """Read the current totals."""
        return self._after(self.batches.next_version() - 1)

    def updates(self) -> DataFrame:
        """Read the updated totals of the groups that changed in each ``batch``."""
        return self._history().filter("changed").drop("changed")

    def _after(self, batch_id: int) -> DataFrame:
        return self._history().filter(col("batch") == batch_id).drop("batch", "changed")

    def _history(self) -> DataFrame:
        return self.batches.read() if self.batches.next_version() else self._nothing
