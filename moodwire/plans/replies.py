"""Sentiment analysis of direct replies and whole threads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, lit, when

from moodwire.catalog import query
from moodwire.functions.sentiment import polarity_counts, share_within
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.graphs import find_roots
from moodwire.operators.joins import salted_join
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize


def _conversation_posts(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Return the classified posts that are replies or have replies. This excludes most posts."""
    parent_ids = (
        posts.select(col("reply_to_id").alias("answered_id")).dropna().distinct()
    )
    thread_posts = (
        classifier.classify_posts(posts, keep_textless=True)
        .join(parent_ids, col("post_id") == col("answered_id"), "left")
        .filter(isnotnull("reply_to_id") | isnotnull("answered_id"))
    )
    return materialize(
        thread_posts.select("post_id", "reply_to_id", "user_id", *CLASS_GROUP_COLUMNS)
    )


def reply_transitions(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Count replies by their own class and by the parent post's keyword and class.

    Replies are pre-aggregated per parent to avoid skew: each parent joins to at most five rows.
    """
    classified = _conversation_posts(posts, classifier).filter(isnotnull("sentiment"))
    reply_counts = (
        classified.filter(col("reply_to_id") != col("post_id"))
        .groupBy("reply_to_id", "sentiment")
        .count()
        .toDF("post_id", "reply_sentiment", "replies")
    )
    return (
        classified.join(reply_counts, "post_id")
        .groupBy(
            "key_word", col("sentiment").alias("parent_sentiment"), "reply_sentiment"
        )
        .agg(F.sum("replies").alias("replies"))
        .withColumn("share", share_within("replies", "key_word", "parent_sentiment"))
    )


def summarize_threads(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Summarize each thread of two or more posts. A post with a missing parent is a thread root."""
    tree_column_names = {"post_id": "node", "reply_to_id": "parent"}
    classified = _conversation_posts(posts, classifier).withColumnsRenamed(
        tree_column_names
    )
    reply_edges = classified.select("node", "parent").dropna()
    existing_nodes = classified.select(col("node").alias("parent"))
    descendants = find_roots(salted_join(reply_edges, existing_nodes, "parent", "semi"))
    roots = descendants.select(
        col("root").alias("node"), "root", lit(0).alias("depth")
    ).distinct()
    post_count, negative_count, positive_count = polarity_counts()
    return (
        descendants.unionByName(roots)
        .join(classified, "node")
        .groupBy(col("root").alias("root_id"))
        .agg(
            post_count,
            F.max("depth").cast("int").alias("depth"),
            count_distinct("user_id").alias("authors"),
            negative_count,
            positive_count,
            F.max(when(col("depth") == 0, col("sentiment"))).alias("root_sentiment"),
        )
    )


@query
def reply_sentiment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sentiment of replies with that of their parent posts."""
    posts = read_table(spark, data_dir, "posts")
    return reply_transitions(posts, lexicon_classifier(spark, data_dir))


@query
def reply_thread_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group replies into threads of any depth and return each thread's size and sentiment."""
    return summarize_threads(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )
