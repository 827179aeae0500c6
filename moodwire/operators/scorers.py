"""Interchangeable scorers that assign each sentence one of the five sentiment classes."""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    lit,
    pandas_udf,
    size,
    sort_array,
    transform,
    when,
)

from moodwire.functions.sentiment import CLASSES, NEUTRAL, score_to_class, negation_sign
from moodwire.functions.text import tokens
from moodwire.operators.projection import with_columns_no_pushdown
from moodwire.operators.word_table import WordTable, as_listed

SentenceModel = Callable[[list[str]], Sequence[int]]


class Scorer(Protocol):
    """Interface for classifying the sentences in a DataFrame."""

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``sentiment``, the class of ``sentence``. The value is ignored for null sentences."""


def _array_sum(values: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over the elements of an array, skipping nulls."""
    zero = lit(0).cast("bigint")
    return aggregate(values, zero, lambda acc, x: coalesce(value_fn(x) + acc, acc))


def _signed(weight: Column, position: Column) -> Column:
    return weight * negation_sign(col("tokens"), position)


class LexiconScorer:
    """Sums weights from a (word, weight) lexicon. A negation flips the next word's sign."""

    def __init__(self, lexicon: DataFrame) -> None:
        self._words = WordTable(lexicon, "word", col("weight").cast("bigint"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``sentiment`` and the intermediate ``tokens``, raw ``weights`` and ``score``."""
        df = df.withColumn("tokens", tokens(col("sentence")))
        weighted = self._words.look_up(df, weights=as_listed, _signed=_signed)
        scored = with_columns_no_pushdown(
            weighted, score=_array_sum(col("_signed"), lambda weight: weight)
        )
        return scored.withColumn("sentiment", score_to_class(col("score"))).drop(
            "_signed"
        )


class WordModelScorer:
    """Predicts the class with the highest total weight from a (token, w0, ..., w4) table."""

    def __init__(self, weights: DataFrame) -> None:
        self._words = WordTable(weights, "token", array(*(f"w{c}" for c in CLASSES)))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``sentiment`` and its ``margin`` over the second-best class.

        Ties resolve to the lowest class. A sentence with no known tokens is neutral and has a
        null margin.
        """
        df = df.withColumn("tokens", tokens(col("sentence")))
        class_scores = transform(
            lit(list(CLASSES)),
            lambda sentiment: _array_sum(
                col("_known"), lambda weights: get(weights, sentiment)
            ),
        )
        max_score = array_max("_sums")
        predicted_class = (array_position("_sums", max_score) - 1).cast("int")
        weighted = self._words.look_up(df, _known=as_listed)
        compacted = weighted.withColumn("_known", array_compact("_known"))
        return (
            with_columns_no_pushdown(
                compacted, _sums=when(size("_known") > 0, class_scores)
            )
            .withColumn("sentiment", coalesce(predicted_class, lit(NEUTRAL)))
            .withColumn("margin", max_score - get(sort_array("_sums", asc=False), 1))
            .drop("_known", "_sums")
        )


class PythonModelScorer:
    """Runs batch inference in a pandas UDF with any Python model, such as a neural network.

    ``load_model`` is called once per task and returns a function that maps a list of sentences to
    their classes. Sentences are deduplicated within each batch before inference.
    """

    def __init__(self, load_model: Callable[[], SentenceModel]) -> None:
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load_model()
            for sentences in batches:
                distinct = sentences.dropna().unique().tolist()
                predictions = dict(
                    zip(distinct, model(distinct) if distinct else (), strict=True)
                )
                if not set(predictions.values()) <= set(CLASSES):
                    raise ValueError("the model returned a class outside 0 to 4")
                yield sentences.map(predictions).astype("Int32")

        self._classify = pandas_udf(classify, "int")

    def score(self, df: DataFrame) -> DataFrame:
        """Add the model's prediction as ``sentiment``."""
        return df.withColumn("sentiment", self._classify("sentence"))
