"""Counts per keyword and class over time, recomputed from the topic or updated incrementally."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    to_date,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.formats import count_message, parse_count_message
from moodwire.functions.times import hour_start
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.messages import live_view
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS, sums_or_zero
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.batch_folder import BatchTable
from moodwire.sources.tables import read_table, split_into_loads
from moodwire.sources.versioned_table import VersionedTable
from moodwire.sources.workspace import new_folder


def hourly_totals(records: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Return the messages the streaming job would publish with one micro-batch per clock hour."""
    window = Window.partitionBy(*CLASS_GROUP_COLUMNS).orderBy("hour_start")
    return (
        classifier.classify(live_view(records))
        .groupBy(
            hour_start(col("appended_at")).alias("hour_start"), *CLASS_GROUP_COLUMNS
        )
        .count()
        .select(
            "hour_start",
            *CLASS_GROUP_COLUMNS,
            F.sum("count").over(window).alias("total"),
        )
        .withColumn("value", count_message("total"))
    )


def hourly_increments(messages: DataFrame) -> DataFrame:
    """Return the hourly increases in each run's published totals.

    Only totals above the previous maximum count as increases, so replayed messages have no effect.
    """
    series_keys = ("run_id", *CLASS_GROUP_COLUMNS)
    window = Window.partitionBy(*series_keys).orderBy("hour_start")
    previous_max = F.max("total").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        messages.withColumn("parsed", parse_count_message(col("value")))
        .filter(isnotnull("parsed"))
        .select(
            "run_id", "parsed.*", hour_start(col("appended_at")).alias("hour_start")
        )
        .groupBy(*series_keys, "hour_start")
        .agg(F.max("total").alias("total"))
        .withColumn("added", col("total") - zeroifnull(previous_max))
        .filter(col("added") > 0)
    )


def backfill(
    records: DataFrame,
    classifier: PostClassifier,
    folder: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Count records per arrival day, overwrite only those partitions and return the full table.

    Days whose records have expired from the topic keep their existing counts.
    """
    day = to_date("appended_at")
    if first_day:
        records = records.filter(day >= first_day)
    if last_day:
        records = records.filter(day <= last_day)
    counts = (
        classifier.classify(live_view(records))
        .groupBy(day.alias("day"), *CLASS_GROUP_COLUMNS)
        .count()
    )
    table = VersionedTable(records.sparkSession, folder, "day")
    table.replace(counts)
    return table.read()


class DailyCounts:
    """Incrementally maintains counts per creation day, including late-arriving posts.

    New posts are first written to a ledger. Each ledger batch is then merged into the counts with
    its batch ID as the version. If the job stops between the two steps, the next ``add`` merges
    the pending batches.
    """

    LEDGER = (
        "post_id BIGINT, received_on DATE, day DATE, key_word STRING, sentiment INT"
    )

    def __init__(
        self, spark: SparkSession, folder: str, classifier: PostClassifier
    ) -> None:
        self._classifier = classifier
        self.ledger = BatchTable(spark, f"{folder}/ledger", self.LEDGER)
        self.table = VersionedTable(spark, f"{folder}/table", "day")

    def add(self, posts: DataFrame) -> None:
        """Add archived posts to the counts, skipping any that were already processed."""
        posts = posts.withColumn("received_on", to_date("received_at"))
        day = to_date(coalesce("created_at", "received_at"))
        new_posts = self._classifier.classify_posts(posts).withColumn("day", day)
        if self.ledger.next_number():
            # Duplicates share an arrival time, so only scan the ledger for this batch's date range.
            date_range = posts.agg(F.min("received_on"), F.max("received_on")).first()
            processed = self.ledger.read().filter(
                col("received_on").between(*date_range)
            )
            new_posts = new_posts.join(processed, "post_id", "anti")
        self.ledger.write(new_posts, self.ledger.next_number())
        for batch_id in range(self.table.next_version(), self.ledger.next_number()):
            self._count(batch_id)

    def read(self) -> DataFrame:
        """Read (day, key_word, sentiment, count, late). Posts received after ``day`` are late."""
        return self.table.read()

    def _count(self, batch_id: int) -> None:
        group_keys = ("day", *CLASS_GROUP_COLUMNS)
        late_count = count_if(col("received_on") > col("day")).alias("late")
        batch = self.ledger.read_batch(batch_id)
        increments = batch.groupBy(*group_keys).agg(
            count("*").alias("count"), late_count
        )
        self.table.merge(
            increments,
            lambda df: df.groupBy(*group_keys).agg(*sums_or_zero("count", "late")),
            batch_id,
        )


@query
def count_update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaming job's hourly running totals from the stored topic records."""
    records = read_table(spark, data_dir, "topic_records")
    return hourly_totals(records, lexicon_classifier(spark, data_dir))


@query
def published_count_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive hourly increments from the running totals published by the counting jobs."""
    return hourly_increments(read_table(spark, data_dir, "count_messages"))


@query
def backfill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the streaming job's counts from all topic records, partitioned by arrival day."""
    records = read_table(spark, data_dir, "topic_records")
    return backfill(
        records, lexicon_classifier(spark, data_dir), new_folder(spark, "backfill")
    )


@query
def merge_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build counts per creation day by loading the archive incrementally."""
    counts = DailyCounts(
        spark, new_folder(spark, "daily"), lexicon_classifier(spark, data_dir)
    )
    for batch in split_into_loads(read_table(spark, data_dir, "posts"), "received_at"):
        counts.add(batch)
    return counts.read()
