"""A naive Bayes sentence scorer with negation marking, trained on labeled sentences.

Training takes a single counting pass and needs little data. The model is stored as a table with
one row per word, so there is no limit on vocabulary size.
"""

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    lit,
    log1p,
    lower,
    size,
    transform,
    when,
    zeroifnull,
)

from moodwire.catalog import query
from moodwire.functions.sentiment import CLASSES, NEUTRAL, negation_sign
from moodwire.functions.text import blank_links, tokens
from moodwire.learning.rated import is_held_out, is_valid_example
from moodwire.operators.projection import with_columns_no_pushdown
from moodwire.operators.word_table import WordTable, as_listed
from moodwire.sources import files
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import new_folder


def _with_words(df: DataFrame) -> DataFrame:
    def mark_negation(token: Column, position: Column) -> Column:
        is_negated = negation_sign(col("_tokens"), position) < 0
        return when(is_negated, concat(lit("not:"), token)).otherwise(token)

    # Lowercase first so that link removal, and therefore the prediction, is case-insensitive.
    text = blank_links(lower(coalesce("sentence", lit(""))))
    tokenized = df.withColumn("_tokens", tokens(text))
    words = array_distinct(transform("_tokens", mark_negation))
    return tokenized.withColumn("tokens", words).drop("_tokens")


def train_sentence_model(labeled_df: DataFrame, path: str) -> None:
    """Count valid sentences per class, overall and by word, and save them to a new directory."""
    spark = labeled_df.sparkSession
    examples = labeled_df.filter(is_valid_example()).select(
        col("text").alias("sentence"), "label"
    )
    class_counts = array(*(count_if(col("label") == c) for c in CLASSES)).alias(
        "sentences"
    )
    words_df = (
        _with_words(examples)
        .select("label", explode_outer("tokens").alias("word"))
        .dropna()
    )
    with files.atomic_folder(spark, path) as staging:
        words_df.groupBy("word").agg(class_counts).write.parquet(f"{staging}/words")
        totals = array(*(zeroifnull(F.sum(col("sentences")[c])) for c in CLASSES))
        vocab_size, token_totals = (
            _read_words(spark, staging).agg(count("*"), totals).first()
        )
        sizes = {
            "sentences": examples.agg(class_counts).first()[0],
            "words": vocab_size,
            "uses": token_totals,
        }
        files.write_text(spark, f"{staging}/sizes.json", json.dumps(sizes))


def _read_words(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("word STRING, sentences ARRAY<BIGINT>").parquet(
        f"{path}/words"
    )


class LearnedScorer:
    """Scores sentences with a model saved by ``train_sentence_model``, using add-one smoothing."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._sizes = json.loads(files.read_text(spark, f"{path}/sizes.json"))
        self._words = WordTable(_read_words(spark, path), "word", col("sentences"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``sentiment`` column. Sentences with no in-vocabulary words get the majority class.

        Classes with no training examples are never predicted. If the training set was empty, every
        sentence is neutral.
        """
        matched = self._words.look_up(_with_words(df), _known=as_listed)
        matched = matched.withColumn("_known", array_compact("_known"))
        scored = with_columns_no_pushdown(
            matched, _chances=array(*map(self._log_chance, CLASSES))
        )
        prediction = (array_position("_chances", array_max("_chances")) - 1).cast("int")
        classified = scored.withColumn("sentiment", coalesce(prediction, lit(NEUTRAL)))
        return classified.drop("tokens", "_known", "_chances")

    def _log_chance(self, sentiment: int) -> Column:
        num_sentences = self._sizes["sentences"][sentiment]
        if not num_sentences:
            return lit(None).cast("double")
        denominator = max(1, self._sizes["uses"][sentiment] + self._sizes["words"])
        initial = math.log(num_sentences) - size("_known") * math.log(denominator)
        return aggregate(
            "_known", initial, lambda acc, counts: acc + log1p(counts[sentiment])
        )


def train_and_test(labeled_df: DataFrame, output_dir: str) -> DataFrame:
    """Train on 80% of the valid rows, then reload the model and predict the held-out rows.

    Writes the model to ``<output_dir>/model`` and invalid rows to ``<output_dir>/unusable``.
    """
    is_test = is_held_out("sentence_id")
    labeled_df.filter(~is_valid_example()).write.parquet(f"{output_dir}/unusable")
    train_sentence_model(labeled_df.filter(~is_test), f"{output_dir}/model")
    test_df = labeled_df.filter(is_valid_example() & is_test).withColumnRenamed(
        "text", "sentence"
    )
    predictions = LearnedScorer(labeled_df.sparkSession, f"{output_dir}/model").score(
        test_df
    )
    return predictions.select(
        "sentence_id", "label", col("sentiment").alias("predicted")
    )


@query
def train_sentence_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentence model, and return its held-out predictions with the true labels."""
    labeled_df = read_table(spark, data_dir, "labeled_sentences")
    return train_and_test(labeled_df, new_folder(spark, "sentence-model"))
