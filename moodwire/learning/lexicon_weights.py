"""Word weights fitted to labeled data by ridge regression, to validate and extend the lexicon."""

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from moodwire.catalog import query
from moodwire.functions.sentiment import NEUTRAL, negation_sign
from moodwire.functions.text import blank_links, tokens
from moodwire.learning.rated import is_valid_example
from moodwire.limits import FITTED_WORDS
from moodwire.operators.joins import salted_join
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize, materialize_with_metric, staged

# Block coordinate descent stops when a full sweep changes no weight by more than this.
CONVERGENCE_TOLERANCE = 2e-4
MAX_SWEEPS = 1000


def fit_word_weights(
    labeled_df: DataFrame, min_sentences: int = 5, penalty: float = 10.0
) -> DataFrame:
    """Fit word weights by ridge regression on ``label - 2``; return (word, sentences, weight).

    A negated word counts as -1, as in the lexicon scorer. The objective is the sum of squared
    errors plus ``penalty`` times the sum of squared weights. Every task needs all weights being
    fitted, so vocabularies larger than ``FITTED_WORDS`` use block coordinate descent, which fits
    each block to the residuals of the others.
    """
    valid_df = labeled_df.filter(is_valid_example())
    word_counts = materialize(_signed_word_counts(valid_df))
    doc_freqs = word_counts.groupBy("word").agg(count("*").alias("sentences"))
    words, vocab_size = materialize_with_metric(
        doc_freqs.filter(col("sentences") >= min_sentences), count("*")
    )
    num_blocks = max(
        1, math.ceil(vocab_size / FITTED_WORDS.of(labeled_df.sparkSession))
    )
    words = (
        words.withColumn("block", pmod(xxhash64("word"), lit(num_blocks)))
        .withColumn(
            "slot", row_number().over(Window.partitionBy("block").orderBy("word")) - 1
        )
        .withColumn("weight", lit(0.0))
    )
    targets = valid_df.select("sentence_id", (col("label") - NEUTRAL).alias("target"))
    block_sizes = dict(words.groupBy("block").count().collect())
    for _ in range(MAX_SWEEPS):
        max_delta = 0.0
        for block, block_size in block_sizes.items():
            problem = _build_block_problem(word_counts, targets, words, block, penalty)
            words, delta = _update_weights(
                words, block, _solve_least_squares(problem, block_size)
            )
            max_delta = max(max_delta, delta)
        if num_blocks == 1 or max_delta <= CONVERGENCE_TOLERANCE:
            return words.select("word", "sentences", "weight")
    raise ArithmeticError(f"the word weights did not settle in {MAX_SWEEPS} sweeps")


def _signed_word_counts(labeled_df: DataFrame) -> DataFrame:
    def attach_sign(word: Column, position: Column) -> Column:
        return struct(
            word.alias("word"), negation_sign(col("tokens"), position).alias("sign")
        )

    return (
        labeled_df.withColumn("tokens", tokens(blank_links(col("text"))))
        .select("sentence_id", inline(transform("tokens", attach_sign)))
        .groupBy("sentence_id", "word")
        .agg(F.sum("sign").cast("double").alias("x"))
    )


def _build_block_problem(
    word_counts: DataFrame,
    targets: DataFrame,
    words: DataFrame,
    block: int,
    penalty: float,
) -> DataFrame:
    """Build (label, entries) rows whose ordinary least-squares solution is the block's weights."""
    in_block = col("block") == block
    residuals = (
        salted_join(word_counts, words, "word")
        .groupBy("sentence_id")
        .agg(
            sort_array(collect_list(when(in_block, struct("slot", "x")))).alias(
                "entries"
            ),
            F.sum(when(in_block, 0).otherwise(col("x") * col("weight"))).alias(
                "explained"
            ),
        )
        .join(targets, "sentence_id")
        .select((col("target") - col("explained")).alias("label"), "entries")
    )
    # Encode the L2 penalty as one extra row per word, as MLlib scales regParam by the label stddev.
    penalty_entries = array(struct("slot", lit(math.sqrt(penalty)).alias("x")))
    return residuals.union(words.filter(in_block).select(lit(0.0), penalty_entries))


def _solve_least_squares(problem: DataFrame, num_features: int) -> np.ndarray:
    regression = LinearRegression(
        fitIntercept=False, solver="l-bfgs", maxIter=1000, tol=1e-10
    )
    features = _sparse_vector(num_features, col("entries.slot"), col("entries.x"))
    # Stage the input because MLlib reads it three times: for statistics, the fit and the summary.
    with staged(problem.select("label", features.alias("features"))) as examples:
        return regression.fit(examples).coefficients.toArray()


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    # A JSON round trip is the only built-in way to build a sparse vector without a Python UDF.
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]


def _update_weights(
    words: DataFrame, block: int, weights: np.ndarray
) -> tuple[DataFrame, float]:
    columns = {"slot": np.arange(len(weights), dtype="int32"), "fitted": weights}
    fitted = words.sparkSession.createDataFrame(pa.table(columns)).withColumn(
        "block", lit(block)
    )
    updated = (
        words.join(fitted, ["block", "slot"], "left")
        .withColumn("move", F.abs(col("fitted") - col("weight")))
        .withColumn("weight", coalesce("fitted", "weight"))
    )
    materialized, max_delta = materialize_with_metric(updated, F.max("move"))
    return materialized.select(words.columns), max_delta


@query
def learn_lexicon_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table comparing learned and lexicon weights, to find lexicon gaps and errors."""
    learned = fit_word_weights(read_table(spark, data_dir, "labeled_sentences"))
    lexicon = read_table(spark, data_dir, "lexicon").withColumnRenamed(
        "weight", "listed_weight"
    )
    comparison = learned.join(lexicon, "word", "left")
    return materialize(
        comparison.select("word", "sentences", "listed_weight", "weight")
    )
