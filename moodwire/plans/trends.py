"""Volume and sentiment trends. Posts are aggregated by hour or day before window functions run."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    max_by,
    rank,
    row_number,
    struct,
    to_date,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import (
    net_sentiment,
    polarity_counts,
    share_within,
    sum_polarity_counts,
)
from moodwire.functions.times import (
    HOUR,
    hour_start,
    previous_day_value,
    units_since_epoch,
)
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.terms import label_posts
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table


def _hourly_counts(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    return (
        classifier.classify_posts(posts.filter(isnotnull("created_at")))
        .groupBy("key_word", hour_start(col("created_at")).alias("hour_start"))
        .agg(*polarity_counts())
        .withColumn("hour_no", units_since_epoch(col("hour_start"), HOUR))
    )


def _hourly_window() -> WindowSpec:
    return Window.partitionBy("key_word").orderBy("hour_no")


def hourly_trend(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Compute each keyword's volume and net sentiment by creation hour and rolling 24 hours."""
    window_24h = _hourly_window().rangeBetween(-23, 0)
    net_count_24h = F.sum(col("positive") - col("negative")).over(window_24h)
    return (
        _hourly_counts(posts, classifier)
        .withColumns(
            {"net": net_sentiment(), "posts_24h": F.sum("posts").over(window_24h)}
        )
        .withColumn("net_24h", net_count_24h / col("posts_24h"))
        .drop("hour_no")
    )


def bursts(
    posts: DataFrame,
    classifier: PostClassifier,
    min_posts: int = 5,
    factor: int = 3,
    baseline_hours: int = 24,
) -> DataFrame:
    """Find runs of consecutive hours with at least ``factor`` times the trailing mean volume.

    An hour must have at least ``min_posts`` posts and ``baseline_hours`` of history. Hours with no
    posts count as 0.
    """
    baseline = F.sum("posts").over(_hourly_window().rangeBetween(-baseline_hours, -1))
    history_hours = col("hour_no") - F.min("hour_no").over(_hourly_window())
    is_burst = (
        (col("posts") >= min_posts)
        & (col("posts") * baseline_hours >= zeroifnull(baseline) * factor)
        & (history_hours >= baseline_hours)
    )
    peak_sort_key = struct("posts", -col("hour_no"))
    return (
        _hourly_counts(posts, classifier)
        .withColumn("hot", is_burst)
        .filter("hot")
        .withColumn("burst", col("hour_no") - row_number().over(_hourly_window()))
        .groupBy("key_word", "burst")
        .agg(
            F.min("hour_start").alias("start_hour"),
            count("*").cast("int").alias("hours"),
            *sum_polarity_counts(),
            max_by("hour_start", peak_sort_key).alias("peak_hour"),
        )
        .drop("burst")
    )


def share_of_voice(posts: DataFrame, rules: DataFrame) -> DataFrame:
    """Count posts by label and creation day, with share, rank and day-over-day change."""
    rank_window = Window.partitionBy("day").orderBy(desc("posts"))
    return (
        label_posts(posts.filter(isnotnull("created_at")), rules)
        .groupBy(to_date("created_at").alias("day"), "key_word")
        .agg(count("*").alias("posts"))
        .withColumns(
            {"share": share_within("posts", "day"), "rank": rank().over(rank_window)}
        )
        .withColumn("change", col("posts") - previous_day_value("posts", "key_word"))
    )


@query
def hourly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each keyword's hourly volume and sentiment, with rolling 24-hour aggregates."""
    return hourly_trend(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )


@query
def volume_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each keyword's volume bursts, with their duration, peak hour and sentiment."""
    return bursts(
        read_table(spark, data_dir, "posts"), lexicon_classifier(spark, data_dir)
    )


@query
def daily_share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the user's labels by daily share of posts, with the day-over-day change in volume."""
    rules = read_table(spark, data_dir, "keyword_rules")
    return share_of_voice(read_table(spark, data_dir, "posts"), rules)
