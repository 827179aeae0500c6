"""Engagement metrics (likes and reposts) by keyword and sentiment class."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    percentile_approx,
    shiftright,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import share_within
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.exports import filter_valid_lines
from moodwire.operators.joins import broadcast_if_small, salted_join
from moodwire.operators.ranking import top_per_group, values_at_ranks
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS, count_classes
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize

# Maximum rank error of like_quantiles, as a fraction of the group's row count.
QUANTILE_RANK_ERROR = 0.0002


def _clamp_non_negative(column_name: str) -> Column:
    return greatest(col(column_name).cast("bigint"), lit(0))


def weighted_class_shares(exports: DataFrame) -> DataFrame:
    """Compute class shares of each keyword's export rows, raw and weighted by 1 + likes + rts."""
    return (
        exports.groupBy(*CLASS_GROUP_COLUMNS)
        .agg(
            count("*").alias("posts"),
            F.sum(_clamp_non_negative("likes")).alias("likes"),
            F.sum(_clamp_non_negative("rts")).alias("rts"),
        )
        .withColumn("weight", col("posts") + col("likes") + col("rts"))
        .withColumn("post_share", share_within("posts", "key_word"))
        .withColumn("weighted_share", share_within("weight", "key_word"))
        .drop("weight")
    )


def like_quantiles(
    exports: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of likes per keyword and class in one pass, using mergeable sketches."""
    fractions = [p / 100 for p in percentiles]
    estimates = percentile_approx("likes", fractions, int(1 / QUANTILE_RANK_ERROR))
    percentile_columns = [
        col("estimates")[i].alias(f"p{p}") for i, p in enumerate(percentiles)
    ]
    return (
        exports.filter(isnotnull("likes"))
        .groupBy(*CLASS_GROUP_COLUMNS)
        .agg(count("*").alias("posts"), estimates.alias("estimates"))
        .select(*CLASS_GROUP_COLUMNS, "posts", *percentile_columns)
    )


def rank_by_engagement(
    posts: DataFrame, classifier: PostClassifier, size: int = 10
) -> DataFrame:
    """Rank original posts by likes plus reposts within each keyword and class.

    Each task keeps only its local top posts. Text is joined back after ranking.
    """
    engagement = _clamp_non_negative("favorite_count") + _clamp_non_negative(
        "retweet_count"
    )
    originals = posts.filter(isnull("repost_of_id")).withColumn(
        "engagement", engagement
    )
    classified = classifier.classify_posts(originals)
    ranked = top_per_group(
        classified, CLASS_GROUP_COLUMNS, [desc("engagement"), "post_id"], size
    )
    top_posts = materialize(
        ranked.select(*CLASS_GROUP_COLUMNS, "rank", "post_id", "engagement")
    )
    with_texts = posts.select("post_id", "text").join(
        broadcast_if_small(top_posts), "post_id"
    )
    return deduplicate_posts(with_texts).select(*top_posts.columns, "text")


def likes_at_age(
    posts: DataFrame,
    snapshots: DataFrame,
    classifier: PostClassifier,
    age: timedelta = timedelta(days=1),
) -> DataFrame:
    """Compute mean and exact median likes from each original post's latest snapshot within ``age``."""
    originals = posts.filter(isnull("repost_of_id") & isnotnull("created_at"))
    classified = materialize(
        classifier.classify_posts(originals).select(
            "post_id", "created_at", *CLASS_GROUP_COLUMNS
        )
    )
    counts = materialize(
        _get_latest_likes(classified, snapshots, age)
        .groupBy(*CLASS_GROUP_COLUMNS, "likes")
        .count()
    )
    mean = F.sum(col("likes").cast("double") * col("count")) / F.sum("count")
    means = counts.groupBy(*CLASS_GROUP_COLUMNS).agg(
        F.sum("count").alias("measured"), mean.alias("mean")
    )
    median_bounds = values_at_ranks(
        counts,
        CLASS_GROUP_COLUMNS,
        "likes",
        lower=lambda n: shiftright(n + 1, 1),
        upper=lambda n: shiftright(n, 1) + 1,
    )
    return (
        count_classes(classified)
        .join(
            means.join(median_bounds, list(CLASS_GROUP_COLUMNS)),
            list(CLASS_GROUP_COLUMNS),
            "left",
        )
        .select(
            *CLASS_GROUP_COLUMNS,
            col("count").alias("posts"),
            zeroifnull("measured").alias("measured"),
            col("mean").alias("mean_likes"),
            (col("lower") / 2 + col("upper") / 2).alias("median_likes"),
        )
    )


def _get_latest_likes(
    classified: DataFrame, snapshots: DataFrame, age: timedelta
) -> DataFrame:
    deduplicated = (
        snapshots.filter(isnotnull("favorite_count"))
        .groupBy("post_id", "seen_at")
        .agg(F.max("favorite_count").alias("likes"))
    )
    return (
        salted_join(materialize(deduplicated), classified, "post_id")
        .filter(col("seen_at").between(col("created_at"), col("created_at") + age))
        .groupBy("post_id", *CLASS_GROUP_COLUMNS)
        .agg(max_by("likes", "seen_at").alias("likes"))
    )


@query
def engagement_weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exported sentiment distribution with and without engagement weighting."""
    return weighted_class_shares(
        filter_valid_lines(read_table(spark, data_dir, "export_lines"))
    )


@query
def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of likes per keyword and class."""
    return like_quantiles(
        filter_valid_lines(read_table(spark, data_dir, "export_lines"))
    )


@query
def top_posts_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten original posts with the most likes and reposts per keyword and class."""
    return rank_by_engagement(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )


@query
def first_day_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sentiment classes by first-day likes to avoid a bias towards older posts."""
    posts = read_table(spark, data_dir, "posts")
    snapshots = read_table(spark, data_dir, "engagement_updates")
    return likes_at_age(posts, snapshots, lexicon_classifier(spark, data_dir))
