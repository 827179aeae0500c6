"""Scorer evaluation on labeled data, and correction of class shares for misclassification."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count_if,
    get,
    inline,
    lit,
    posexplode,
    struct,
    try_divide,
    zip_with,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import CLASSES
from moodwire.learning.rated import is_valid_example
from moodwire.operators.classifier import PostClassifier
from moodwire.plans.inputs import lexicon_classifier, word_model_classifier
from moodwire.sources.tables import read_table


def compute_class_metrics(
    labeled_df: DataFrame, classifiers: Mapping[str, PostClassifier]
) -> DataFrame:
    """Compute per-class precision and recall for each named classifier."""

    def count_outcomes(sentiment: int) -> Column:
        is_actual = col("label") == sentiment
        is_predicted = col("sentiment") == sentiment
        return struct(
            lit(sentiment).alias("sentiment"),
            count_if(is_actual).alias("labeled"),
            count_if(is_predicted).alias("predicted"),
            count_if(is_actual & is_predicted).alias("correct"),
        )

    class_counts = array(*map(count_outcomes, CLASSES)).alias("classes")
    scorer_counts = (
        classifier.classify(labeled_df.filter(is_valid_example()))
        .agg(class_counts)
        .select(lit(name).alias("scorer"), inline("classes"))
        for name, classifier in classifiers.items()
    )
    return (
        reduce(DataFrame.unionByName, scorer_counts)
        .withColumn("precision", try_divide("correct", "predicted"))
        .withColumn("recall", try_divide("correct", "labeled"))
    )


def confusion_rates(
    labeled_df: DataFrame, classifier: PostClassifier
) -> list[list[float]]:
    """Return the add-one smoothed, row-normalized confusion matrix, indexed [true][predicted]."""
    counts_df = (
        classifier.classify(labeled_df.filter(is_valid_example()))
        .groupBy("label", "sentiment")
        .count()
    )
    counts = [[1] * len(CLASSES) for _ in CLASSES]
    for label, predicted, count in counts_df.collect():
        counts[label][predicted] += count
    return [[count / sum(row) for count in row] for row in counts]


def estimate_class_shares(
    posts: DataFrame,
    labeled_df: DataFrame,
    classifier: PostClassifier,
    iterations: int = 50,
) -> DataFrame:
    """Estimate each keyword's true class shares from predictions by expectation maximization."""
    rates = confusion_rates(labeled_df, classifier)
    by_true = lit(rates)
    by_predicted = lit([list(column) for column in zip(*rates)])

    def update_shares(shares: Column, _iteration: Column) -> Column:
        ratios = zip_with(
            "observed", by_predicted, lambda obs, rate: obs / _dot(shares, rate)
        )
        return zip_with(shares, by_true, lambda share, rate: share * _dot(ratios, rate))

    observed = array(*(count_if(col("sentiment") == c) / F.count("*") for c in CLASSES))
    uniform = lit([1 / len(CLASSES)] * len(CLASSES))
    corrected = aggregate(array_repeat(lit(0), iterations), uniform, update_shares)
    return (
        classifier.classify_posts(posts)
        .groupBy("key_word")
        .agg(observed.alias("observed"))
        .select("*", posexplode(corrected).alias("sentiment", "corrected_share"))
        .withColumn("observed_share", get("observed", "sentiment"))
        .select("key_word", "sentiment", "observed_share", "corrected_share")
    )


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


@query
def evaluate_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision and recall for the lexicon and the user's word model."""
    classifiers = {
        "lexicon": lexicon_classifier(spark, data_dir),
        "model": word_model_classifier(spark, data_dir),
    }
    return compute_class_metrics(
        read_table(spark, data_dir, "labeled_sentences"), classifiers
    )


@query
def corrected_sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each keyword's sentiment distribution, corrected for classifier error."""
    posts = read_table(spark, data_dir, "posts")
    labeled_df = read_table(spark, data_dir, "labeled_sentences")
    return estimate_class_shares(posts, labeled_df, lexicon_classifier(spark, data_dir))
