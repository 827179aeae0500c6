"""Latent Dirichlet allocation by variational Bayes, for large corpora of short documents.

Spark ML runs inference one document at a time, so overhead dominates on short documents. Here each
task vectorizes inference over thousands of documents. Spark aggregates the per-task counts, so the
driver only holds one value per topic and feature.

A document is an array of feature indices. Array axes are ordered (topic, word, document).
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    flatten,
    lit,
    unwrap_udt,
    zip_with,
)

from moodwire.session import session_settings
from moodwire.sources.workspace import cached

DOCUMENTS_PER_TASK = 500_000
LARGE_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100000"}
# Approximate number of weights (one per topic and word) in a block, sized to fit the CPU cache.
WEIGHTS_PER_BLOCK = 1 << 19
# A document has converged once the mean absolute change in its per-topic counts is at most this.
TOLERANCE = 1e-3
# In single precision, rounding error alone could prevent longer documents from converging.
SINGLE_PRECISION_WORDS = 64
# The learning rate for pass n is (LEARNING_OFFSET + n) ** -LEARNING_DECAY.
LEARNING_OFFSET, LEARNING_DECAY = 1e-6, 0.51

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def counts_to_document(counts_col: str) -> Column:
    """Expand a sparse count vector into an array of feature indices, each repeated by its count."""
    vector = unwrap_udt(counts_col)
    counts = vector["values"].cast("ARRAY<INT>")
    return flatten(
        zip_with(vector["indices"], counts, lambda idx, n: array_repeat(idx, n))
    )


def fit_topics(
    documents: DataFrame, num_topics: int, num_features: int, num_passes: int, seed: int
) -> np.ndarray:
    """Fit an LDA model and return its topic-by-feature matrix. Each pass reads every document once.

    ``documents`` must have a single column. The document-topic prior is a small 1 / num_topics
    because a short document usually has one topic. Most features may be unused, so neither their
    1 / num_features prior nor their random initialization should outweigh the observed counts.
    """
    spark = documents.sparkSession
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores * (1 + documents.count() // (cores * DOCUMENTS_PER_TASK))
    model = _initialize_model(spark, num_topics, num_features, seed)
    with cached(documents.repartition(num_partitions)) as cached_df:
        for iteration in range(1, num_passes + 1):
            rate = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
            model = (1 - rate) * model + rate * (
                expected_counts(cached_df, model) + 1 / num_features
            )
    return model


def expected_counts(documents: DataFrame, model: np.ndarray) -> np.ndarray:
    """Compute the expected word counts per topic and feature (the E-step)."""
    spark, (num_topics, num_features) = documents.sparkSession, model.shape
    names = ["feature", *(f"topic_{topic}" for topic in range(num_topics))]
    schema = ", ".join(["feature BIGINT", *(f"{name} DOUBLE" for name in names[1:])])
    broadcast_weights = spark.sparkContext.broadcast(_word_weights(model))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_topics, num_features + 1))
        for batch in batches:
            for _, word_ids, weights in _iter_padded_blocks(
                batch.column(0), broadcast_weights.value
            ):
                posteriors = (
                    weights * _exp_digamma(_infer_topic_mixtures(weights))[:, None]
                )
                posteriors /= posteriors.sum(axis=0) + 1e-30
                for topic_sums, posterior in zip(sums, posteriors):
                    np.add.at(
                        topic_sums, word_ids.ravel(), posterior.ravel().astype(float)
                    )
        feature_ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch([feature_ids, *sums[:, feature_ids]], names)

    try:
        with session_settings(spark, LARGE_BATCH_CONF):
            by_feature = documents.mapInArrow(count_partition, schema).groupBy(
                "feature"
            )
            feature_ids, *sums = (
                col.to_numpy() for col in by_feature.sum(*names[1:]).toArrow().columns
            )
    finally:
        broadcast_weights.destroy()
    counts = np.zeros_like(model)
    counts[:, feature_ids] = sums
    return counts


def predict_topic(document: Column, model: np.ndarray) -> Column:
    """Return a document's dominant topic, or null if the document is empty."""
    weight_table = _word_weights(model)

    def predict_batch(documents: pa.Array) -> pa.Array:
        predictions = np.full(len(documents), -1, np.int32)
        for rows, _, weights in _iter_padded_blocks(documents, weight_table):
            predictions[rows] = _infer_topic_mixtures(weights).argmax(axis=0)
        return pa.array(predictions, mask=predictions < 0)

    return arrow_udf(predict_batch, "int")(document)


def _initialize_model(
    spark: SparkSession, num_topics: int, num_features: int, seed: int
) -> np.ndarray:
    """Return Spark ML's untrained topic matrix, so that a seed gives the same initialization."""
    zero_vector = array_to_vector(array_repeat(lit(0.0), num_features)).alias(
        "features"
    )
    untrained = LDA(k=num_topics, maxIter=0, seed=seed).fit(
        spark.range(1).select(zero_vector)
    )
    return np.ascontiguousarray(untrained.topicsMatrix().toArray().T)


def _word_weights(model: np.ndarray) -> np.ndarray:
    """Return topic weights scaled by each feature's maximum, plus a zero column for padding."""
    weights = _exp_digamma(model) / _exp_digamma(model.sum(axis=1, keepdims=True))
    weights /= weights.max(axis=0) + 1e-100
    # Flush tiny weights to zero: they are lost in rounding, and subnormal products are very slow.
    weights[weights < 1e-20] = 0
    return np.pad(weights, ((0, 0), (0, 1))).astype(np.float32)


def _iter_padded_blocks(
    documents: pa.Array, weight_table: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Bucket documents by length and yield blocks of (row indices, padded word ids, weights)."""
    offsets = documents.offsets.to_numpy()
    values = documents.values.to_numpy()
    lengths = np.diff(offsets)
    nonempty_rows = np.flatnonzero(lengths)
    buckets = np.ceil(2 * np.log2(lengths[nonempty_rows]))
    for bucket in np.unique(buckets):
        bucket_rows = nonempty_rows[buckets == bucket]
        positions = np.arange(lengths[bucket_rows].max())[:, None]
        dtype = np.float32 if len(positions) <= SINGLE_PRECISION_WORDS else np.float64
        max_rows = math.ceil(WEIGHTS_PER_BLOCK / (len(weight_table) * len(positions)))
        for rows in np.array_split(bucket_rows, math.ceil(len(bucket_rows) / max_rows)):
            word_ids = values.take(offsets[rows] + positions, mode="clip").astype(
                np.intp
            )
            word_ids[positions >= lengths[rows]] = weight_table.shape[1] - 1
            yield rows, word_ids, weight_table.take(word_ids, axis=1).astype(
                dtype, copy=False
            )


def _infer_topic_mixtures(weights: np.ndarray) -> np.ndarray:
    """Infer each document's expected word count per topic, including the prior (LDA's gamma)."""
    num_topics, _, num_docs = weights.shape
    gamma = np.ones((num_topics, num_docs), weights.dtype)
    result = np.empty_like(gamma)
    rows = np.arange(num_docs)
    active = np.ones(num_docs, bool)
    while rows.size:
        topic_weights = _exp_digamma(gamma)
        prev_gamma = gamma
        scale = 1 / (np.einsum("twd,td->wd", weights, topic_weights) + 1e-30)
        gamma = topic_weights * np.einsum("twd,wd->td", weights, scale) + 1 / num_topics
        converged = np.flatnonzero(
            active & ~(abs(gamma - prev_gamma).sum(axis=0) > num_topics * TOLERANCE)
        )
        result[:, rows[converged]], active[converged] = gamma[:, converged], False
        # Dropping converged documents copies the rest, so wait until over a third have converged.
        if 3 * np.count_nonzero(active) < 2 * rows.size:
            weights = weights.compress(active, axis=2)
            gamma = gamma.compress(active, axis=1)
            rows, active = rows[active], active[active]
    return result


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to about five digits, using its asymptotic series at x + 3."""
    y = x + 2.5
    series = y + (1 / 24 - (37 / 5760) / (y * y)) / y
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))
