"""Polarity counts broken down by place, issue, named target, hashtag and linked host."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    lit,
    size,
    when,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import (
    net_sentiment,
    polarity_counts,
    sum_polarity_counts,
)
from moodwire.functions.text import hashtags, linked_hosts, mentions
from moodwire.operators.classifier import (
    PostClassifier,
    explode_sentences,
    with_sentences,
)
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.projection import with_columns_no_pushdown
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS
from moodwire.operators.terms import TermMatcher
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table

PLACE_LEVELS = ["region", "country", "all"]


def by_place(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Roll up counts per keyword and place. ``level`` distinguishes subtotals from null places."""
    group_keys = ("key_word", "country", "region")
    level = lit(PLACE_LEVELS)[grouping("country") + grouping("region")]
    return (
        classifier.classify_posts(posts.select("post_id", "text", "place.*"))
        .groupBy(*group_keys)
        .agg(*polarity_counts())
        .groupingSets([group_keys, group_keys[:2], group_keys[:1]], *group_keys)
        .agg(level.alias("level"), *sum_polarity_counts())
        .select(
            "key_word", "level", "country", "region", "posts", "negative", "positive"
        )
    )


def count_by_issue(
    posts: DataFrame, rules: DataFrame, classifier: PostClassifier
) -> DataFrame:
    """Count posts per keyword and label. A post counts once for each label with a matching term."""
    return (
        TermMatcher(rules)
        .mentions(classifier.classify(posts))
        .select("post_id", "label", *CLASS_GROUP_COLUMNS)
        .distinct()
        .groupBy("label", "key_word")
        .agg(*polarity_counts())
        .withColumn("net", net_sentiment())
    )


def by_named_target(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Count sentences by sentence-level class, once per keyword matched as a whole word."""
    names = classifier.keywords.names
    matches = array(*(when(mentions(col("sentence"), name), name) for name in names))
    sentences = explode_sentences(with_sentences(posts), "post_id")
    with_targets = with_columns_no_pushdown(sentences, targets=array_compact(matches))
    return (
        classifier.scorer.score(with_targets.filter(size("targets") > 0))
        .withColumn("target", explode("targets"))
        .withColumn("shared", size("targets") > 1)
        .select("post_id", "pos", "target", "sentiment", "shared", "deciding")
        .distinct()
        .groupBy("target", "sentiment")
        .agg(
            count("*").alias("sentences"),
            count_if("shared").alias("shared"),
            count_if(~col("deciding")).alias("not_deciding"),
            count_distinct("post_id").alias("posts"),
        )
    )


def by_hashtag(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Count posts per keyword and hashtag, ignoring any ``#`` inside a link."""
    classified = classifier.classify(posts.filter(col("text").contains("#")))
    return _count_by_exploded(classified, "tag", hashtags(col("cleaned")))


def count_by_host(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Count posts per keyword and linked host, using the host as it appears in the URL."""
    classified = classifier.classify(posts.filter(col("text").contains("://")))
    return _count_by_exploded(classified, "host", linked_hosts(col("text")))


def _count_by_exploded(
    classified: DataFrame, column_name: str, values: Column
) -> DataFrame:
    post_count, negative_count, positive_count = polarity_counts()
    return (
        deduplicate_posts(classified.withColumn(column_name, values))
        .withColumn(column_name, explode(column_name))
        .groupBy(column_name, "key_word")
        .agg(
            post_count,
            count_distinct("user_id").alias("authors"),
            negative_count,
            positive_count,
        )
    )


@query
def sentiment_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each keyword's sentiment by region, by country and overall."""
    return by_place(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )


@query
def issue_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sentiment per keyword and user-defined issue label."""
    posts = read_table(spark, data_dir, "posts")
    rules = read_table(spark, data_dir, "keyword_rules")
    return count_by_issue(posts, rules, lexicon_classifier(spark, data_dir))


@query
def sentiment_by_named_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sentiment of the sentences that mention each candidate."""
    posts = read_table(spark, data_dir, "posts")
    return by_named_target(posts, lexicon_classifier(spark, data_dir))


@query
def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post, author and polarity counts per keyword and hashtag."""
    return by_hashtag(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )


@query
def linked_host_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post, author and polarity counts per keyword and linked host."""
    return count_by_host(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )
