"""The five sentiment classes, negation handling, and sentiment aggregations for reports."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, signum, try_divide, when

VERY_NEGATIVE, NEGATIVE, NEUTRAL, POSITIVE, VERY_POSITIVE = CLASSES = (0, 1, 2, 3, 4)

# Tokens that flip the sign of the next token's weight.
NEGATIONS = ("not", "no", "never")


def score_to_class(score: Column) -> Column:
    """Map a sum of word weights to a sentiment class, preserving nulls."""
    return (
        when(score <= -4, VERY_NEGATIVE)
        .when(score < 0, NEGATIVE)
        .when(score == 0, NEUTRAL)
        .when(score < 4, POSITIVE)
        .when(score >= 4, VERY_POSITIVE)
    )


def negation_sign(tokens: Column, position: Column) -> Column:
    """Return -1 if the token immediately before this 0-based position is a negation, else 1."""
    return when(get(tokens, position - 1).isin(*NEGATIONS), -1).otherwise(1)


def polarity() -> Column:
    """Return -1, 0 or 1 for a negative, neutral or positive ``sentiment``."""
    return signum(col("sentiment") - NEUTRAL).cast("int")


def polarity_counts() -> list[Column]:
    """Aggregate ``sentiment`` into ``posts``, ``negative`` and ``positive`` counts."""
    return [
        count("*").alias("posts"),
        count_if(col("sentiment") < NEUTRAL).alias("negative"),
        count_if(col("sentiment") > NEUTRAL).alias("positive"),
    ]


def sum_polarity_counts() -> list[Column]:
    """Sum the partial aggregates produced by ``polarity_counts``."""
    return [F.sum(name).alias(name) for name in ("posts", "negative", "positive")]


def net_sentiment() -> Column:
    """Return ``(positive - negative) / posts``, or null if there are no posts."""
    return try_divide(col("positive") - col("negative"), "posts")


def share_within(value_col: str, *partition_cols: str) -> Column:
    """Divide a value by its window partition's total. Intended for pre-aggregated rows."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*partition_cols))
