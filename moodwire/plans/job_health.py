"""Job health checks: consumer lag and reconciliation of published totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.formats import parse_count_message
from moodwire.functions.keywords import Keywords
from moodwire.functions.sentiment import CLASSES
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.joins import salted_join
from moodwire.operators.messages import decode_payload, live_view
from moodwire.operators.offsets import POSITION_COLUMNS, aggregate_from_offsets
from moodwire.operators.tallies import (
    CLASS_GROUP_COLUMNS,
    all_keywords,
    sums_or_zero,
    with_all_classes,
)
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.progress import SavedProgress
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize


def consumer_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Compute the consumer lag for each (partition_no, next_offset, ...) row.

    A job resumes at the partition's earliest offset if its saved offset is null or precedes it.
    """
    offset_bounds = records.groupBy("partition_no").agg(
        F.min("log_offset").alias("first_offset"),
        (F.max("log_offset") + 1).alias("end_offset"),
    )
    resume_offsets = positions.join(offset_bounds, "partition_no", "left")
    resume_offsets = materialize(
        resume_offsets.withColumn("log_offset", greatest("next_offset", "first_offset"))
    )
    record_metrics = records.select(
        *POSITION_COLUMNS, lit(1).alias("unread"), "appended_at"
    )
    backlog = aggregate_from_offsets(
        record_metrics, resume_offsets, unread=F.sum, appended_at=F.min
    )
    end_offset = col("end_offset")
    return resume_offsets.join(backlog, POSITION_COLUMNS, "left").select(
        *positions.drop("next_offset").columns,
        col("next_offset").alias("saved_offset"),
        end_offset,
        (end_offset - least(end_offset, "log_offset")).alias("offset_lag"),
        zeroifnull("unread").alias("unread"),
        col("appended_at").alias("oldest_unread_at"),
    )


def recount_offset_ranges(
    offset_ranges: DataFrame, records: DataFrame, classifier: PostClassifier
) -> DataFrame:
    """Count the posts in (run_id, partition_no, start, end) ranges per run, keyword and class.

    Each record is scored once, however many runs read it: a range's count is the suffix sum at its
    start offset minus the suffix sum at its end offset.
    """
    groups = [
        (keyword, sentiment)
        for keyword in classifier.keywords.names
        for sentiment in CLASSES
    ]
    flags = {
        f"group_{i}": (
            (col("key_word") == keyword) & (col("sentiment") == sentiment)
        ).cast("int")
        for i, (keyword, sentiment) in enumerate(groups)
    }
    posts = (
        classifier.classify(live_view(records))
        .withColumns(flags)
        .select(*POSITION_COLUMNS, *flags)
    )
    endpoints = posexplode(array("start", "end")).alias("is_end", "log_offset")
    bounds = offset_ranges.select("run_id", "partition_no", endpoints)
    suffix_sums = bounds.join(
        aggregate_from_offsets(posts, bounds, **dict.fromkeys(flags, F.sum)),
        POSITION_COLUMNS,
    )
    signed_counts = [
        struct(lit(keyword), lit(sentiment), (1 - 2 * col("is_end")) * col(flag))
        for flag, (keyword, sentiment) in zip(flags, groups, strict=True)
    ]
    deltas = suffix_sums.select(
        "run_id", inline(array(*signed_counts)).alias(*CLASS_GROUP_COLUMNS, "recounted")
    )
    return deltas.groupBy("run_id", *CLASS_GROUP_COLUMNS).agg(
        *sums_or_zero("recounted")
    )


def compare_totals(recounts: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare each group's ``recounted`` value with its maximum total in valid count messages."""
    join_keys = recounts.drop("recounted").columns
    parsed = messages.withColumn(
        "parsed", parse_count_message(decode_payload())
    ).select("*", "parsed.*")
    difference = col("published") - col("recounted")
    status = (
        when(difference < 0, "lost").when(difference > 0, "overcounted").otherwise("ok")
    )
    return (
        recounts.join(
            parsed.groupBy(join_keys).agg(F.max("total").alias("total")),
            join_keys,
            "left",
        )
        .select(*join_keys, zeroifnull("total").alias("published"), "recounted")
        .withColumns({"difference": difference, "status": status})
    )


def reconcile_runs(
    saved_offsets: DataFrame,
    messages: DataFrame,
    records: DataFrame,
    classifier: PostClassifier,
) -> DataFrame:
    """Reconcile runs that both saved offsets and published, up to their last saved offsets."""
    saved_offsets = saved_offsets.filter(isnotnull("next_offset"))
    last_saves = saved_offsets.groupBy("run_id").agg(
        F.max("saved_at").alias("saved_at")
    )
    committed_messages = salted_join(messages, last_saves, "run_id").filter(
        "appended_at <= saved_at"
    )
    offset_ranges = saved_offsets.groupBy("run_id", "partition_no").agg(
        F.min("next_offset").alias("start"), F.max("next_offset").alias("end")
    )
    offset_ranges = materialize(
        offset_ranges.join(messages.select("run_id").distinct(), "run_id")
    )
    return compare_totals(
        recount_offset_ranges(offset_ranges, records, classifier), committed_messages
    )


def reconcile_job(
    progress: SavedProgress,
    messages: DataFrame,
    records: DataFrame,
    classifier: PostClassifier,
) -> DataFrame:
    """Reconcile one live job's result topic. A running job may have published one extra batch."""
    posts = classifier.classify(live_view(progress.records_read(records)))
    unit_counts = posts.select(*CLASS_GROUP_COLUMNS, lit(1).alias("recounted"))
    groups = _all_groups(records.sparkSession, classifier.keywords)
    grouped = unit_counts.unionByName(groups, allowMissingColumns=True).groupBy(
        *CLASS_GROUP_COLUMNS
    )
    return compare_totals(grouped.agg(*sums_or_zero("recounted")), messages)


def _all_groups(spark: SparkSession, keywords: Keywords) -> DataFrame:
    return with_all_classes(all_keywords(spark, keywords))


@query
def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag per run and partition, based on the latest saved offset."""
    timestamped_offset = when(
        isnotnull("next_offset"), struct("saved_at", "next_offset")
    )
    grouped_offsets = read_table(spark, data_dir, "saved_offsets").groupBy(
        "run_id", "partition_no"
    )
    latest_offsets = grouped_offsets.agg(
        F.max(timestamped_offset)["next_offset"].alias("next_offset")
    )
    return consumer_lag(latest_offsets, read_table(spark, data_dir, "topic_records"))


@query
def reconcile_published_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the posts each run consumed and compare the result with its published totals."""
    table_names = ("saved_offsets", "run_messages", "topic_records")
    tables = (read_table(spark, data_dir, name) for name in table_names)
    return reconcile_runs(*tables, lexicon_classifier(spark, data_dir))
