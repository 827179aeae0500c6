"""Hashtag trends and co-occurrence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    to_date,
)

from moodwire.catalog import query
from moodwire.functions.text import blank_links, hashtags
from moodwire.functions.times import previous_day_value
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.joins import salted_join
from moodwire.operators.ranking import top_per_group
from moodwire.session import SHUFFLE_PARTITIONS
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize, materialize_with_metric

TAGS_PER_TASK = 32


def _tagged_posts(posts: DataFrame) -> DataFrame:
    tags = hashtags(blank_links(col("text")))
    candidates = posts.filter(col("text").contains("#")).withColumn("tags", tags)
    return deduplicate_posts(candidates).filter(size("tags") > 0)


def rank_trending_tags(
    posts: DataFrame, top_n: int = 10, smoothing: int = 5
) -> DataFrame:
    """Rank each day's tags by day-over-day growth.

    ``smoothing`` is added to both days' post counts, so that a jump from one post to three does
    not count as a trend.
    """
    growth = (col("posts") + smoothing) / (col("previous") + smoothing)
    growing_tags = (
        _tagged_posts(posts.filter(isnotnull("created_at")))
        .select(to_date("created_at").alias("day"), explode("tags").alias("tag"))
        .groupBy("day", "tag")
        .agg(count("*").alias("posts"))
        .withColumn("previous", previous_day_value("posts", "tag"))
        .filter(col("posts") > col("previous"))
        .withColumn("growth", growth)
    )
    top_tags = top_per_group(
        growing_tags, ["day"], [desc("growth"), desc("posts"), "tag"], top_n
    )
    return top_tags.select("day", "rank", "tag", "posts", "previous", "growth")


def count_tag_cooccurrences(posts: DataFrame) -> DataFrame:
    """Count the tag pairs that co-occur in at least two posts and compute their lift.

    Pairs are generated within a post, never across posts. Posts with identical tag sets are first
    aggregated into one weighted row, and tags that occur in only one post are dropped.
    """
    tag_sets, tagged_post_count = materialize_with_metric(
        _tagged_posts(posts)
        .groupBy(sort_array("tags").alias("tags"))
        .agg(count("*").alias("posts"), F.min("post_id").alias("set_id")),
        F.sum("posts"),
    )
    tag_counts = materialize(
        tag_sets.select(explode("tags").alias("tag"), "posts", "set_id")
        .groupBy("tag")
        .agg(F.sum("posts").alias("posts"), F.min("set_id").alias("set_id"))
    )
    pairs = materialize(_count_tag_pairs(_drop_singleton_tags(tag_sets, tag_counts)))
    for side in "ab":
        totals = tag_counts.select("tag", "posts").toDF(f"tag_{side}", f"posts_{side}")
        pairs = salted_join(pairs, totals, f"tag_{side}")
    marginal_product = col("posts_a").cast("double") * col("posts_b")
    lift = col("posts") * float(tagged_post_count) / marginal_product
    return pairs.select(
        "tag_a", "tag_b", "posts", "posts_a", "posts_b", lift.alias("lift")
    )


def _drop_singleton_tags(tag_sets: DataFrame, tag_counts: DataFrame) -> DataFrame:
    singletons_by_set = tag_counts.filter(col("posts") == 1).groupBy("set_id")
    remaining_tags = coalesce(array_except("tags", "lone"), "tags")
    return (
        tag_sets.filter(size("tags") > 1)
        .join(
            singletons_by_set.agg(collect_list("tag").alias("lone")), "set_id", "left"
        )
        .select("set_id", "posts", remaining_tags.alias("tags"))
        .filter(size("tags") > 1)
    )


def _count_tag_pairs(tag_sets: DataFrame) -> DataFrame:
    # Split large tag sets into chunks of tag_a values to spread pair generation across tasks.
    chunk_start = explode(sequence(lit(1), size("tags") - 1, lit(TAGS_PER_TASK)))
    chunk_tags = posexplode(F.slice("tags", "start", TAGS_PER_TASK)).alias(
        "offset", "tag_a"
    )
    later_tags = F.slice("tags", col("start") + col("offset") + 1, size("tags"))
    num_partitions = int(tag_sets.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        tag_sets.withColumn("start", chunk_start)
        .repartition(num_partitions, "set_id", "start")
        .select("*", chunk_tags)
        .select("tag_a", explode(later_tags).alias("tag_b"), "posts")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("posts"))
        .filter(col("posts") > 1)
    )


@query
def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten fastest-growing hashtags for each day."""
    return rank_trending_tags(read_table(spark, data_dir, "posts"))


@query
def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hashtags that repeatedly co-occur and may be worth tracking."""
    return count_tag_cooccurrences(read_table(spark, data_dir, "posts"))
