"""Cross-validation of multinomial naive Bayes for several smoothing values at once.

The model consists only of counts, and a fold's training counts are the totals minus its own. All
folds and smoothing values therefore share one counting pass and one join, and the vocabulary stays
distributed.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    bool_or,
    col,
    count_distinct,
    count_if,
    explode_outer,
    get,
    inline,
    isnotnull,
    lit,
    log,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import CLASSES
from moodwire.functions.text import blank_links, tokens
from moodwire.learning.rated import NUM_FOLDS, assign_fold, is_valid_example
from moodwire.operators.joins import salted_join
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize

# Log probabilities this close count as tied, since summation order affects rounding.
TIE_TOLERANCE = 1e-10


def cross_validate_smoothing(
    labeled_df: DataFrame, smoothings: Sequence[int] = (1, 3, 10)
) -> DataFrame:
    """Count the test rows and correct predictions for each smoothing value and fold."""
    token = explode_outer(tokens(blank_links(col("text")))).alias("token")
    token_counts = materialize(
        labeled_df.filter(is_valid_example())
        .select("sentence_id", assign_fold("sentence_id").alias("fold"), "label", token)
        .groupBy("sentence_id", "fold", "label", "token")
        .agg(F.count("token").alias("uses"))
    )
    vocabulary = materialize(_training_counts(token_counts))
    row_counts, token_totals = _training_totals(token_counts)
    vocab_sizes = vocabulary.agg(
        *(F.count(get("trained", f)) for f in range(NUM_FOLDS))
    ).first()

    def score_candidate(smoothing: int) -> Column:
        denominators = token_totals + smoothing * np.array(vocab_sizes)[:, None]
        log_probs = array(
            *(
                _log_probability(c, smoothing, row_counts[:, c], denominators[:, c])
                for c in CLASSES
            )
        )
        return struct(lit(smoothing).alias("smoothing"), log_probs.alias("logs"))

    candidates = array(*map(score_candidate, smoothings))
    is_max = transform("logs", lambda value: value >= array_max("logs") - TIE_TOLERANCE)
    is_correct = array_position(is_max, True) - 1 == col("label")
    return (
        salted_join(token_counts.fillna({"token": ""}), vocabulary, "token", "left")
        .withColumn("trained", get("trained", "fold"))
        .groupBy("sentence_id", "fold", "label")
        .agg(candidates.alias("candidates"))
        .select("fold", "label", inline("candidates"))
        .groupBy("smoothing", "fold")
        .agg(F.count("*").alias("tested"), count_if(is_correct).alias("correct"))
    )


def _training_counts(token_counts: DataFrame) -> DataFrame:
    """Return each token's training counts by fold and class as ``trained``.

    A fold's entry is null if the token appears in no other fold.
    """

    def count_excluding_fold(fold: int) -> Column:
        is_train = col("fold") != fold
        counts = [
            F.sum(when(is_train & (col("label") == c), col("uses"))) for c in CLASSES
        ]
        return when(bool_or(is_train), array(*map(zeroifnull, counts)))

    train_counts = array(*map(count_excluding_fold, range(NUM_FOLDS))).alias("trained")
    return token_counts.filter(isnotnull("token")).groupBy("token").agg(train_counts)


def _training_totals(token_counts: DataFrame) -> np.ndarray:
    """Return two fold-by-class matrices: training row counts and training token counts."""
    totals_df = token_counts.groupBy("fold", "label").agg(
        count_distinct("sentence_id"), F.sum("uses")
    )
    fold_totals = np.zeros((2, NUM_FOLDS, len(CLASSES)))
    for fold, label, *counts in totals_df.collect():
        fold_totals[:, fold, label] = counts
    return fold_totals.sum(axis=1, keepdims=True) - fold_totals


def _log_probability(
    sentiment: int, smoothing: int, row_counts: np.ndarray, denominators: np.ndarray
) -> Column:
    """Aggregate a sentence's tokens into the unnormalized log probability of a class."""
    log_priors = lit([math.log(count) if count else -math.inf for count in row_counts])
    denominator = get(lit(denominators.tolist()), "fold")
    likelihood = try_divide(get("trained", sentiment) + smoothing, denominator)
    return get(log_priors, "fold") + zeroifnull(F.sum(col("uses") * log(likelihood)))


@query
def cross_validate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of naive Bayes with three smoothing values."""
    return cross_validate_smoothing(read_table(spark, data_dir, "labeled_sentences"))
