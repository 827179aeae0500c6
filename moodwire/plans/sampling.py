"""Deterministic hash-based sampling of posts.

Each post id is hashed with the seed, and the posts with the lowest hashes form the sample. The
result is therefore independent of duplicates, row order and file layout.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, zeroifnull

from moodwire.catalog import query
from moodwire.functions.text import blank_links
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.ranking import sampling_hash, sampling_threshold, top_per_group
from moodwire.operators.tallies import (
    CLASS_GROUP_COLUMNS,
    count_classes,
    with_all_classes,
)
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize


def stratified_sample(
    posts: DataFrame, group_counts: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` distinct posts from each group, numbered by ``rank``.

    ``group_counts`` holds the group keys and each group's distinct post ``count``. The count sets a
    hash threshold that keeps slightly more than ``size`` posts, so only those are shuffled and sorted.
    """
    group_keys = [name for name in group_counts.columns if name != "count"]
    post_hash = sampling_hash("post_id", seed)
    candidates = posts.join(broadcast_if_small(group_counts), group_keys).filter(
        post_hash < sampling_threshold(col("count"), size)
    )
    return top_per_group(
        deduplicate_posts(candidates), group_keys, [post_hash, "post_id"], size
    )


def sample_per_class(
    posts: DataFrame, classifier: PostClassifier, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample posts from each keyword and class, with their raw text and the group size."""
    classified = materialize(
        classifier.classify_posts(posts).select("post_id", *CLASS_GROUP_COLUMNS)
    )
    sample = materialize(
        stratified_sample(classified, count_classes(classified), size, seed)
    )
    return deduplicate_posts(posts.join(broadcast_if_small(sample), "post_id")).select(
        *CLASS_GROUP_COLUMNS,
        col("rank").alias("slot"),
        col("count").alias("group_posts"),
        "post_id",
        "text",
    )


def estimate_class_shares(
    posts: DataFrame, classifier: PostClassifier, size: int = 10_000, seed: int = 0
) -> DataFrame:
    """Estimate each keyword's distribution over the five classes by scoring only a sample."""
    labeled = posts.filter(isnotnull("text")).withColumn(
        "key_word", classifier.keywords.label(blank_links(col("text")))
    )
    group_counts = materialize(deduplicate_posts(labeled).groupBy("key_word").count())
    num_partitions = posts.sparkSession.sparkContext.defaultParallelism
    sample = stratified_sample(labeled, group_counts, size, seed).repartition(
        num_partitions, "post_id"
    )
    sample_count = F.sum("count").over(Window.partitionBy("key_word"))
    return (
        with_all_classes(group_counts.withColumnRenamed("count", "posts"))
        .join(
            count_classes(classifier.classify(sample.select("text"))),
            list(CLASS_GROUP_COLUMNS),
            "left",
        )
        .withColumn("sampled", sample_count)
        .withColumn("share", zeroifnull("count") / col("sampled"))
        .drop("count")
    )


@query
def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 posts per keyword and class for manual review."""
    posts = read_table(spark, data_dir, "posts")
    return sample_per_class(posts, lexicon_classifier(spark, data_dir))


@query
def sampled_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the sentiment distribution from 10,000 posts per keyword, to suit costly scorers."""
    posts = read_table(spark, data_dir, "posts")
    return estimate_class_shares(posts, lexicon_classifier(spark, data_dir))
