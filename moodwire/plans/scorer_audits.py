"""Audits of classifier heuristics: keyword fallback, longest-sentence scoring, lexicon coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    lower,
    try_divide,
    when,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import (
    NEUTRAL,
    score_to_class,
    polarity_counts,
    share_within,
)
from moodwire.functions.text import mentions
from moodwire.operators.classifier import (
    PostClassifier,
    explode_sentences,
    with_sentences,
)
from moodwire.operators.dedup import deduplicate_posts
from moodwire.operators.tallies import CLASS_GROUP_COLUMNS, sums_or_zero
from moodwire.plans.inputs import lexicon_classifier
from moodwire.sources.tables import read_table


def compare_labels_to_mentions(
    posts: DataFrame, classifier: PostClassifier
) -> DataFrame:
    """Cross-tabulate assigned keywords against whole-word mentions of the two keywords."""
    first, second = (name.lower() for name in classifier.keywords.pair())
    has_first, has_second = (mentions(col("text"), name) for name in (first, second))
    mention = (
        when(has_first, when(has_second, "both").otherwise(f"{first}_only"))
        .when(has_second, f"{second}_only")
        .otherwise("neither")
    )
    return (
        classifier.classify_posts(posts.withColumn("mention", mention))
        .groupBy("key_word", "mention")
        .agg(*polarity_counts())
        .withColumn("share", share_within("posts", "key_word"))
    )


def longest_against_whole(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Cross-tabulate each post's class against the class of its summed sentence lexicon scores."""
    keywords = classifier.keywords
    keyword_index = keywords.place_of(keywords.label(col("cleaned"))).alias("place")
    split_posts = with_sentences(posts.filter(isnotnull("text")))
    deciding_class = F.max(when(col("deciding"), col("sentiment")))
    # Duplicates of a post each add the same sentences, exactly one of which is the deciding one,
    # so dividing by that count cancels out the duplication.
    full_text_score = try_divide(F.sum("score"), count_if("deciding"))
    return (
        classifier.scorer.score(
            explode_sentences(split_posts, "post_id", keyword_index)
        )
        .groupBy("post_id", "place")
        .agg(
            coalesce(deciding_class, lit(classifier.empty_class)).alias("sentiment"),
            score_to_class(zeroifnull(full_text_score)).alias("whole_sentiment"),
            deciding_class.isNull().alias("no_sentence"),
        )
        .withColumn("key_word", keywords.name_at(col("place")))
        .groupBy(*CLASS_GROUP_COLUMNS, "whole_sentiment")
        .agg(count("*").alias("posts"), count_if("no_sentence").alias("no_sentence"))
    )


def lexicon_coverage(posts: DataFrame, classifier: PostClassifier) -> DataFrame:
    """Measure lexicon coverage of deciding sentences and their tokens, per language."""
    coverage_columns = {
        "lang": coalesce(lower("lang"), lit("und")),
        "tokens": array_size("tokens"),
        "known_tokens": array_size(array_compact("weights")),
    }
    classified = classifier.classify(posts.filter(isnotnull("text")))
    return (
        deduplicate_posts(classified.withColumns(coverage_columns))
        .groupBy("lang")
        .agg(
            count("*").alias("posts"),
            count_if(isnull("tokens")).alias("no_sentence"),
            count_if(col("sentiment") == NEUTRAL).alias("neutral"),
            count_if(col("known_tokens") == 0).alias("uncovered"),
            *sums_or_zero("tokens", "known_tokens"),
        )
    )


@query
def fallback_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts labeled with a keyword they do not mention, or mention alongside the other."""
    posts = read_table(spark, data_dir, "posts")
    return compare_labels_to_mentions(posts, lexicon_classifier(spark, data_dir))


@query
def longest_vs_whole_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts that would change class if every sentence were scored, not just the longest."""
    posts = read_table(spark, data_dir, "posts")
    return longest_against_whole(posts, lexicon_classifier(spark, data_dir))


@query
def lexicon_coverage_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish truly neutral posts from those with no lexicon matches, per language."""
    posts = read_table(spark, data_dir, "posts")
    return lexicon_coverage(posts, lexicon_classifier(spark, data_dir))
