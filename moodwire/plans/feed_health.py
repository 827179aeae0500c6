"""Ingestion quality checks for malformed, missing, withheld, duplicate and late records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    min_by,
    posexplode,
    shiftright,
    size,
    struct,
    to_date,
    try_divide,
    when,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import share_within
from moodwire.functions.text import blank_links, clean_for_export, fingerprint
from moodwire.functions.times import HOUR, MILLISECOND, units_between
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import deduplicate_posts, keep_first_delivery
from moodwire.operators.messages import (
    decode_payload,
    detail_view,
    is_valid_for_detail_view,
    is_valid_for_live_view,
    parse_messages,
)
from moodwire.operators.projection import with_columns_no_pushdown
from moodwire.operators.ranking import nearest_rank, values_at_ranks
from moodwire.operators.tallies import (
    CLASS_GROUP_COLUMNS,
    all_keywords,
    with_all_classes,
)
from moodwire.plans.inputs import lexicon_classifier
from moodwire.schemas import DELIVERY_ORDER
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize

OFFSET_BITS_PER_BLOCK = 16


def daily_message_kinds(records: DataFrame) -> DataFrame:
    """Assign each record a single message kind and count records per arrival day and kind."""
    kind = (
        when(isnull("value") | decode_payload().rlike(r"\A[ \t\r\n]*+\z"), "blank")
        .when(~col("well_formed"), "malformed")
        .when(is_valid_for_live_view() & is_valid_for_detail_view(), "post")
        .when(is_valid_for_live_view(), "live_only")
        .when(is_valid_for_detail_view(), "detail_only")
        .when(col("is_delete_notice"), "delete_notice")
        .when(col("is_limit_notice"), "limit_notice")
        .otherwise("incomplete")
    )
    return (
        parse_messages(
            records, "id", "id_str", "text", "is_delete_notice", "is_limit_notice"
        )
        .groupBy(to_date("appended_at").alias("day"), kind.alias("kind"))
        .agg(count("*").alias("records"))
        .withColumn("share", share_within("records", "day"))
    )


def reconcile_flows(records: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Split the difference between live and export counts into duplicates and other causes."""
    classified = materialize(_classes_in_both_flows(records, classifier))
    live = classified.filter(isnotnull("id")).drop("id_str")
    exported = classified.filter(isnotnull("id_str")).drop("id")
    posts_by_metric = {
        "live_count": live,
        "live_distinct": keep_first_delivery(live, "id"),
        "export_count": keep_first_delivery(exported, "id_str"),
    }
    combined = with_all_classes(all_keywords(records.sparkSession, classifier.keywords))
    for name, posts in posts_by_metric.items():
        tagged = posts.select(*CLASS_GROUP_COLUMNS, lit(name).alias("figure"))
        combined = combined.unionByName(tagged, allowMissingColumns=True)
    return (
        combined.groupBy(*CLASS_GROUP_COLUMNS)
        .agg(*(count_if(col("figure") == name).alias(name) for name in posts_by_metric))
        .withColumn("repeats", col("live_count") - col("live_distinct"))
        .withColumn("other_gap", col("live_distinct") - col("export_count"))
    )


def _classes_in_both_flows(records: DataFrame, classifier: PostClassifier) -> DataFrame:
    # Parse each record once and emit one row per distinct cleaned text. Each row carries the ids
    # of the flows whose cleaning produces that variant.
    variants = array_distinct(
        array(blank_links(col("text")), clean_for_export(col("text")))
    )
    parsed = parse_messages(records, "id", "id_str", "text")
    valid = with_columns_no_pushdown(
        parsed.filter(is_valid_for_live_view() | is_valid_for_detail_view()),
        ways=variants,
    )
    exploded = valid.drop("text").select("*", posexplode("ways").alias("way", "text"))
    with_ids = exploded.select(
        when(col("way") == 0, col("id")).alias("id"),
        when(col("way") == size("ways") - 1, col("id_str")).alias("id_str"),
        *DELIVERY_ORDER,
        "text",
    )
    classified = classifier.classify(with_ids, clean=lambda text: text)
    return classified.select("id", "id_str", *DELIVERY_ORDER, *CLASS_GROUP_COLUMNS)


def find_offset_gaps(
    records: DataFrame, block_bits: int = OFFSET_BITS_PER_BLOCK
) -> DataFrame:
    """Return the missing offset ranges between consecutive records of each partition.

    A partition can hold a large share of the topic, so gaps are first detected within blocks of
    offsets. The partition-wide window then only compares one row per block to find the gaps
    between blocks.
    """
    block_keys = ("partition_no", "block")
    offsets = records.select(
        *DELIVERY_ORDER, shiftright("log_offset", block_bits).alias("block")
    )
    within_blocks = offsets.withColumn(
        "previous",
        lag("log_offset").over(Window.partitionBy(*block_keys).orderBy("log_offset")),
    )
    between_blocks = (
        offsets.groupBy(*block_keys)
        .agg(
            F.min("log_offset").alias("log_offset"),
            min_by("appended_at", "log_offset").alias("appended_at"),
            F.max("log_offset").alias("last"),
        )
        .withColumn(
            "previous",
            lag("last").over(Window.partitionBy("partition_no").orderBy("block")),
        )
        .drop("last")
    )
    gap_size = col("log_offset") - col("previous") - 1
    return (
        within_blocks.unionByName(between_blocks)
        .filter(gap_size > 0)
        .select(
            "partition_no",
            (col("previous") + 1).alias("first_missing"),
            (col("log_offset") - 1).alias("last_missing"),
            gap_size.alias("missing"),
            col("appended_at").alias("resumed_at"),
        )
    )


def connection_coverage(feed: DataFrame) -> DataFrame:
    """Compare each connection's distinct post count with its maximum reported withheld count."""
    total_posts = col("delivered").cast("double") + col("withheld")
    return (
        parse_messages(feed, "id", "text", "withheld", column="message")
        .groupBy("connection_id")
        .agg(
            count("*").alias("lines"),
            count_distinct(when(is_valid_for_live_view(), col("id"))).alias(
                "delivered"
            ),
            greatest(F.max("withheld"), lit(0)).alias("withheld"),
        )
        .withColumn("coverage", try_divide("delivered", total_posts))
    )


def summarize_redeliveries(records: DataFrame) -> DataFrame:
    """Summarize the deliveries of each ``id_str`` that has more than one valid record."""
    content = struct(fingerprint(col("text")), "favorite_count", "retweet_count")
    return (
        detail_view(records)
        .withColumn("content", content)
        .groupBy("id_str")
        .agg(
            count("*").alias("copies"),
            count_distinct("content").alias("variants"),
            size(collect_set("partition_no")).cast("bigint").alias("partitions"),
            F.min("appended_at").alias("first_at"),
            F.max("appended_at").alias("last_at"),
        )
        .filter(col("copies") > 1)
    )


def daily_delays(posts: DataFrame) -> DataFrame:
    """Compute creation-to-arrival delay statistics per arrival day. Percentiles are exact."""
    delay = units_between(col("created_at"), col("received_at"), MILLISECOND).alias(
        "delay"
    )
    day = to_date("received_at").alias("day")
    delay_counts = materialize(deduplicate_posts(posts).groupBy(day, delay).count())
    conditions = {
        "posts": lit(True),
        "undated": isnull("delay"),
        "early": col("delay") < 0,
        "over_an_hour": col("delay") > HOUR // MILLISECOND,
    }
    totals = delay_counts.groupBy("day").agg(
        *(
            F.sum(when(cond, col("count")).otherwise(0)).alias(name)
            for name, cond in conditions.items()
        ),
        F.max("delay").alias("max_ms"),
    )
    percentiles = values_at_ranks(
        delay_counts,
        ["day"],
        "delay",
        median_ms=nearest_rank(50),
        p99_ms=nearest_rank(99),
    )
    profile = totals.join(percentiles, "day", "left")
    return profile.select("day", *conditions, "median_ms", "p99_ms", "max_ms")


@query
def message_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's topic records by kind: post, partially valid, notice or invalid."""
    return daily_message_kinds(read_table(spark, data_dir, "topic_records"))


@query
def reconcile_live_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live counts with the export of the same topic."""
    records = read_table(spark, data_dir, "topic_records")
    return reconcile_flows(records, lexicon_classifier(spark, data_dir))


@query
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the topic's offsets, which may indicate data loss."""
    return find_offset_gaps(read_table(spark, data_dir, "topic_records"))


@query
def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of matching posts that the feed delivered on each connection."""
    return connection_coverage(read_table(spark, data_dir, "feed_lines"))


@query
def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivery counts, timing and content variants, to help tune deduplication."""
    return summarize_redeliveries(read_table(spark, data_dir, "topic_records"))


@query
def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's typical and worst arrival delays, to help tune allowed lateness."""
    return daily_delays(read_table(spark, data_dir, "posts"))
