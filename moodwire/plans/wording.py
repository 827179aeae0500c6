"""Word and phrase analysis: lexicon contributions, distinctive bigrams and frequent tokens."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    flatten,
    get,
    inline,
    inline_outer,
    isnull,
    lit,
    spark_partition_id,
    struct,
    transform,
    when,
)

from moodwire.catalog import query
from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from moodwire.functions.sentiment import NEUTRAL, negation_sign, polarity_counts
from moodwire.functions.text import blank_links, tokens
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.ranking import top_per_group
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table

# With this many counters, a frequent-items sketch's error is at most 0.022% of the token count.
SKETCH_COUNTERS = 10_000
SKETCH_MERGE_TASKS = 64


def word_contributions(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Sum each lexicon word's contribution to the scores of deciding sentences, per keyword."""

    def build_match(weight: Column, position: Column) -> Column:
        word = get("tokens", position).alias("word")
        sign = negation_sign(col("tokens"), position).alias("sign")
        return when(weight.isNotNull(), struct(word, weight.alias("weight"), sign))

    matches = array_compact(transform("weights", build_match))
    return (
        deduplicate_posts(classifier.classify(posts).withColumn("uses", matches))
        .select("post_id", "key_word", inline("uses"))
        .groupBy("key_word", "word")
        .agg(
            count("*").alias("uses"),
            count_if(col("sign") < 0).alias("negated"),
            count_distinct("post_id").alias("posts"),
            F.sum(col("weight") * col("sign")).alias("contribution"),
        )
    )


def telling_phrases(
    posts: DataFrame, classifier: PostClassifier, size: int = 25, min_posts: int = 2
) -> DataFrame:
    """Rank bigrams by their likelihood ratio between positive and negative posts.

    Each non-neutral post also emits a null sentinel phrase. Its count is the total for the polarity
    and it ranks first, so the top phrases can be normalized without a second pass over the posts.
    """
    keys = ("key_word", "side")
    own = col("posts") + 1
    other = col("other_posts") + 1
    is_total = isnull("phrase")
    # 25 decimal places are enough to distinguish any two ratios of counts below 10^12.
    exact_odds = own.cast("decimal(13,0)") / other.cast("decimal(24,0)")
    order = [is_total.desc(), exact_odds.desc(), desc("posts"), "phrase"]
    eligible = _phrase_counts(posts, classifier).filter(
        is_total | (col("posts") >= min_posts)
    )
    rank_window = Window.partitionBy(*keys).orderBy("rank")
    ratio = (own / first(own).over(rank_window)) / (
        other / first(other).over(rank_window)
    )
    return (
        top_per_group(eligible, keys, order, size + 1)
        .withColumn("ratio", ratio)
        .filter(~is_total)
        .select(
            *keys,
            (col("rank") - 1).alias("rank"),
            "phrase",
            "posts",
            "other_posts",
            "ratio",
        )
    )


def _phrase_counts(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    def to_bigrams(words: Column) -> Column:
        return transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )

    bigrams = flatten(transform(transform("sentences", tokens), to_bigrams))
    phrases = array_union(bigrams, array(lit(None).cast("string")))
    non_neutral_phrases = when(col("sentiment") != NEUTRAL, phrases)
    polarity_structs = array(
        *(
            struct(
                lit(polarity).alias("side"),
                col(polarity).alias("posts"),
                col(opposite).alias("other_posts"),
            )
            for polarity, opposite in (
                ("negative", "positive"),
                ("positive", "negative"),
            )
        )
    )
    return (
        classifier.classify(deduplicate_posts(posts))
        .withColumn("phrase", explode(non_neutral_phrases))
        .groupBy("key_word", "phrase")
        .agg(*polarity_counts())
        .select("key_word", "phrase", inline(polarity_structs))
    )


def frequent_tokens(
    posts: DataFrame, keywords: Keywords = DEFAULT_KEYWORDS, min_share: float = 0.0045
) -> DataFrame:
    """Estimate counts for the tokens that make up at least ``min_share`` of a keyword's tokens.

    Each task keeps a fixed-size frequent-items sketch, and the sketches are merged in two stages.
    """
    top_k = math.ceil(1 / min_share)
    if top_k > SKETCH_COUNTERS // 10:
        raise ValueError("min_share is too small to tell from the sketch's error")
    cleaned = deduplicate_posts(posts).select(blank_links(col("text")).alias("cleaned"))
    labeled = cleaned.withColumns(
        {
            "key_word": keywords.label(col("cleaned")),
            "lane": spark_partition_id() % SKETCH_MERGE_TASKS,
        }
    )
    counters = lit(SKETCH_COUNTERS)
    sketch = call_function("approx_top_k_accumulate", col("token"), counters)
    merged = call_function("approx_top_k_combine", col("sketch"), counters)
    estimates = call_function("approx_top_k_estimate", col("sketch"), lit(top_k))
    return (
        labeled.select(
            "key_word", "lane", explode(tokens(col("cleaned"))).alias("token")
        )
        .groupBy("key_word", "lane")
        .agg(sketch.alias("sketch"), count("*").alias("total_tokens"))
        .groupBy("key_word")
        .agg(merged.alias("sketch"), F.sum("total_tokens").alias("total_tokens"))
        .select(
            "key_word", inline_outer(estimates).alias("token", "uses"), "total_tokens"
        )
        .filter(col("uses") >= col("total_tokens") * min_share)
    )


@query
def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each lexicon word raises or lowers each keyword's sentiment scores."""
    posts = read_table(spark, data_dir, "posts")
    return word_contributions(posts, lexicon_classifier(spark, data_dir))


@query
def distinctive_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 25 most distinctive bigrams per keyword and polarity (negative or positive)."""
    posts = read_table(spark, data_dir, "posts")
    return telling_phrases(posts, lexicon_classifier(spark, data_dir))


@query
def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each keyword's most frequent tokens in bounded memory."""
    return frequent_tokens(read_table(spark, data_dir, "posts"))
