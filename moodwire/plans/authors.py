"""Sentiment aggregated per author, so that high-volume accounts do not dominate the results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    to_date,
    unix_date,
    weekday,
    when,
)

from moodwire.catalog import query
from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.functions.sentiment import polarity, share_within
from moodwire.functions.text import blank_links
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import deduplicate_posts
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table
from moodwire.sources.versioned_table import VersionedTable
from moodwire.sources.workspace import new_folder

# 2^15 HyperLogLog registers: at most 32 KiB per sketch, with a standard error of 0.6%.
SKETCH_BITS = 15


def _net_sentiment_for(keyword: str) -> Column:
    return F.sum(when(col("key_word") == keyword, polarity()).otherwise(0))


def preference(keywords: Keywords) -> Column:
    """Aggregate the net sentiment for the first keyword minus that for the second."""
    first, second = keywords.pair()
    return _net_sentiment_for(first) - _net_sentiment_for(second)


def _stance(keywords: Keywords) -> Column:
    first, second = keywords.pair()
    margin = preference(keywords)
    return (
        when(margin > 0, first)
        .when(margin < 0, second)
        .otherwise("Undecided")
        .alias("stance")
    )


def author_profiles(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Return each author's post count and net sentiment for both keywords, plus their stance."""
    names = classifier.keywords.names
    return (
        classifier.classify_posts(posts.filter(isnotnull("user_id")))
        .groupBy("user_id")
        .agg(
            *(
                count_if(col("key_word") == n).alias(f"{n.lower()}_posts")
                for n in names
            ),
            *(_net_sentiment_for(n).alias(f"{n.lower()}_net") for n in names),
            _stance(classifier.keywords),
        )
    )


def daily_author_votes(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Compute author-level and post-level net sentiment per day and keyword."""
    favourable = count_if(col("net") > 0)
    unfavourable = count_if(col("net") < 0)
    return (
        classifier.classify_posts(_filter_with_author_and_time(posts))
        .groupBy(to_date("created_at").alias("day"), "key_word", "user_id")
        .agg(count("*").alias("posts"), F.sum(polarity()).alias("net"))
        .groupBy("day", "key_word")
        .agg(
            count("*").alias("authors"),
            favourable.alias("favourable"),
            unfavourable.alias("unfavourable"),
            ((favourable - unfavourable) / count("*")).alias("author_net"),
            (F.sum("net") / F.sum("posts")).alias("post_net"),
            (F.max("posts") / F.sum("posts")).alias("top_author_share"),
        )
    )


def stance_shifts(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Count authors per stance transition between consecutive calendar weeks."""
    week_start = date_sub(to_date("created_at"), weekday(to_date("created_at")))
    author_window = Window.partitionBy("user_id").orderBy(unix_date("week_start"))
    return (
        classifier.classify_posts(_filter_with_author_and_time(posts))
        .groupBy("user_id", week_start.alias("week_start"))
        .agg(_stance(classifier.keywords))
        .withColumn(
            "from_stance", F.first("stance").over(author_window.rangeBetween(-7, -7))
        )
        .filter(isnotnull("from_stance"))
        .groupBy("week_start", "from_stance", col("stance").alias("to_stance"))
        .agg(count("*").alias("authors"))
        .withColumn("share", share_within("authors", "week_start", "from_stance"))
    )


def daily_author_sketches(
    posts: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS
) -> DataFrame:
    """Compute an exact ``posts`` count and an HLL ``sketch`` of authors per day and keyword."""
    key_word = keywords.label(blank_links(col("text")))
    valid_posts = _filter_with_author_and_time(posts).filter(isnotnull("text"))
    return (
        deduplicate_posts(valid_posts.withColumn("key_word", key_word))
        .groupBy(to_date("created_at").alias("day"), "key_word")
        .agg(
            count("*").alias("posts"),
            hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and rolling distinct author counts using only the daily sketches."""
    window = (
        Window.partitionBy("key_word")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "day",
        "key_word",
        "posts",
        hll_sketch_estimate("sketch").alias("authors"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
            f"authors_{days}d"
        ),
    )


def _filter_with_author_and_time(posts: DataFrame) -> DataFrame:
    return posts.filter(isnotnull("user_id") & isnotnull("created_at"))


@query
def author_stance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each author's net sentiment for both candidates and their preferred candidate."""
    posts = read_table(spark, data_dir, "posts")
    return author_profiles(posts, lexicon_classifier(spark, data_dir))


@query
def one_author_one_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily author-level and post-level sentiment and the top author's share of posts."""
    posts = read_table(spark, data_dir, "posts")
    return daily_author_votes(posts, lexicon_classifier(spark, data_dir))


@query
def weekly_stance_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week transitions in authors' preferred candidate."""
    return stance_shifts(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )


@query
def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch per day and keyword, then estimate daily and weekly distinct authors."""
    sketches = VersionedTable(spark, new_folder(spark, "author-sketches"), "day")
    sketches.replace(daily_author_sketches(read_table(spark, data_dir, "posts")))
    return estimate_distinct_authors(sketches.read())
