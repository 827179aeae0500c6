"""Repost graph analysis: post amplification, account influence and stance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    signum,
    when,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import net_sentiment, polarity_counts
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.communities import find_communities
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.graphs import to_undirected, page_rank, propagate_values
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS, sums_or_zero
from moodwire.plans.authors import preference
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize


def repost_edges(posts: DataFrame) -> DataFrame:
    """Build reposter-to-author edges weighted by repost count, excluding self-reposts."""
    return (
        deduplicate_posts(posts.filter(col("user_id") != col("repost_of_user_id")))
        .groupBy("user_id", "repost_of_user_id")
        .count()
        .toDF("src", "dst", "weight")
    )


def amplification(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Return the repost count, reposter count and follower reach of each reposted post."""
    followers = when(isnotnull("user_id"), greatest("followers", lit(0))).otherwise(0)
    repost_stats = (
        deduplicate_posts(posts.filter(isnotnull("repost_of_id")))
        .groupBy(col("repost_of_id").alias("original_id"), "user_id")
        .agg(
            count("*").alias("reposts"),
            F.max("followers_count").alias("followers"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .groupBy("original_id")
        .agg(
            F.sum("reposts").alias("reposts"),
            count("user_id").alias("reposters"),
            F.sum(followers).alias("reach"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )
    classified = classifier.classify_posts(posts).withColumnRenamed(
        "post_id", "original_id"
    )
    return repost_stats.join(
        classified.select("original_id", *CLASS_GROUP_COLUMNS), "original_id", "left"
    ).select("original_id", *CLASS_GROUP_COLUMNS, *repost_stats.columns[1:])


def influence(
    posts: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank accounts by PageRank on the repost graph."""
    ranks = page_rank(repost_edges(posts), iterations, damping)
    return ranks.select("node", "incoming", "rank").toDF(
        "user_id", "reposts_received", "influence"
    )


def estimate_leanings(
    posts: DataFrame,
    classifier: PostClassifier,
    iterations: int = 10,
    min_lead: int = 2,
) -> DataFrame:
    """Score the stance of accounts in the repost graph from 0 (second keyword) to 1 (first).

    Accounts whose own posts prefer one keyword by at least ``min_lead`` are seeds, fixed at 0 or 1.
    The others start at 0.5 and are updated by label propagation over the undirected graph.
    """
    edges = materialize(to_undirected(repost_edges(posts)))
    original_posts = posts.filter(isnull("repost_of_id") & isnotnull("user_id"))
    seed_nodes = (
        classifier.classify_posts(original_posts)
        .groupBy(col("user_id").alias("node"))
        .agg(preference(classifier.keywords).alias("lead"))
        .filter(F.abs("lead") >= min_lead)
    )
    accounts = edges.select(col("src").alias("node")).distinct()
    initial_values = accounts.join(seed_nodes, "node", "left").select(
        "node",
        isnotnull("lead").alias("fixed"),
        ((zeroifnull(signum("lead")) + 1) / 2).alias("value"),
    )
    propagated = propagate_values(edges, materialize(initial_values), iterations)
    return propagated.toDF("user_id", "anchored", "leaning")


def community_sentiment(
    posts: DataFrame, classifier: PostClassifier, members: DataFrame
) -> DataFrame:
    """Aggregate post sentiment per community and keyword, given (node, community) member rows."""
    author_counts = (
        classifier.classify_posts(posts.filter(isnotnull("user_id")))
        .groupBy(col("user_id").alias("node"), "key_word")
        .agg(*polarity_counts())
    )
    keyword = explode(lit(list(classifier.keywords.names)))
    return (
        members.withColumn("key_word", keyword)
        .join(author_counts, ["node", "key_word"], "left")
        .groupBy(col("community").alias("community_id"), "key_word")
        .agg(
            count("*").alias("members"),
            count("posts").alias("authors"),
            *sums_or_zero("posts", "negative", "positive"),
        )
        .withColumn("net", net_sentiment())
    )


@query
def repost_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reposted post's reach and repost time span, with its keyword and class."""
    return amplification(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )


@query
def repost_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score account influence with PageRank, which reflects who reposts as well as how many do."""
    return influence(read_table(spark, data_dir, "posts"))


@query
def stance_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the preferred candidate of accounts with no clear stance from their graph neighbours."""
    return estimate_leanings(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )


@query
def repost_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the repost graph and report their sentiment toward each candidate."""
    posts = read_table(spark, data_dir, "posts")
    members = find_communities(repost_edges(posts))
    return community_sentiment(posts, lexicon_classifier(spark, data_dir), members)
