"""Approximate nearest neighbour search with multi-index hashing.

Vectors are encoded as binary codes using rotations learned by iterative quantization (Gong and
Lazebnik, 2011). Each code is split into substrings that are indexed separately. Two codes within a
Hamming radius must be close in at least one substring, so probing the substrings finds every such
code (Norouzi, Punjani and Fleet, 2012). The candidates are reranked by exact Euclidean distance.

Rows are hash-partitioned into shards and queries into blocks, and each task searches one
(shard, block) pair. The radius is calibrated by measuring recall against brute-force search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from moodwire.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from moodwire.llm.frames import prepare_workers
from moodwire.operators.ranking import top_per_group
from moodwire.sources.workspace import materialize, staged

SUBSTRING_BITS = 16
# All XOR masks for a substring, sorted by popcount. Offset n counts the masks with popcount < n.
FLIP_MASKS = np.argsort(np.bitwise_count(np.arange(1 << SUBSTRING_BITS)), kind="stable")
FLIP_MASK_OFFSETS = lengths_to_offsets(np.bincount(np.bitwise_count(FLIP_MASKS)))
ROTATION_STEPS = 30
# Limits on rows per shard, vector elements per shard and queries per block.
SHARD_ROWS = 1 << SUBSTRING_BITS
SHARD_NUMBERS = 1 << 23
BLOCK_QUERIES = 1 << 13
MATCHES = "query_id BIGINT, vec_id BIGINT, score DOUBLE, hamming BIGINT"


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as the signs of its centred, rotated components."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, seed: int) -> "BinaryCoder":
        """Learn a rotation of the principal axes that minimizes quantization error.

        If ``bits`` exceeds the dimensionality, extra rotations are fitted from new random starts.
        """
        rng = np.random.default_rng(seed)
        centre = (sample / max(len(sample), 1)).sum(axis=0)
        centred = (sample - centre) / (np.abs(sample).max(initial=0) or 1)
        axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, ::-1][:, :bits]
        reduced = centred @ axes
        num_components = axes.shape[1]
        projections = []
        for _ in range(math.ceil(bits / num_components)):
            rotation = np.linalg.qr(
                rng.standard_normal((num_components, num_components))
            ).Q
            for _ in range(ROTATION_STEPS if len(sample) > num_components else 0):
                u, _, vh = np.linalg.svd(reduced.T @ np.sign(reduced @ rotation))
                rotation = u @ vh
            projections.append(axes @ rotation)
        return cls(centre, np.hstack(projections)[:, :bits])

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of substrings."""
        return np.packbits((vectors - self.centre) @ self.projection > 0, axis=1).view(
            np.uint16
        )

    def with_codes(self, rows: DataFrame) -> DataFrame:
        """Add a binary ``code`` column computed from the ``vector`` column."""

        @arrow_udf("binary")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                codes = self.encode(_to_matrix(vectors, len(self.centre)))
                yield to_binary_array(
                    codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
                )

        return rows.withColumn("code", encode_udf("vector"))


class SubstringTables:
    """Indexes one shard's codes, with a lookup table from values to rows for each substring."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self._rows = [np.argsort(substring, kind="stable") for substring in codes.T]
        self._sizes = [
            np.bincount(substring, minlength=len(FLIP_MASKS)) for substring in codes.T
        ]
        self._starts = [lengths_to_offsets(sizes) for sizes in self._sizes]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of all rows within Hamming distance ``radius`` of ``code``.

        With m substrings and radius = m * sub_radius + remainder, either one of the first
        remainder + 1 substrings differs in at most ``sub_radius`` bits, or one of the others
        differs in fewer.
        """
        sub_radius, remainder = divmod(radius, len(code))
        is_candidate = np.zeros(len(self._codes), bool)
        for table, value in enumerate(code):
            keys = (
                FLIP_MASKS[
                    : FLIP_MASK_OFFSETS[
                        min(sub_radius, SUBSTRING_BITS) + (table <= remainder)
                    ]
                ]
                ^ value
            )
            keys = keys[self._sizes[table][keys] > 0]
            entries = concat_ranges(self._starts[table][keys], self._sizes[table][keys])
            is_candidate[self._rows[table][entries]] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[_hamming_distances(self._codes[candidates], code) <= radius]


@dataclass(frozen=True)
class HashIndex:
    """An index of materialized (id, vector, code) rows with an initial Hamming search radius."""

    rows: DataFrame
    size: int
    coder: BinaryCoder
    radius: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return ``k`` approximate nearest neighbours per query as (query_id, rank, vec_id, score).

        ``score`` is the double-precision Euclidean distance, with ties broken by the smaller id.
        The row with the query's own id is excluded. Queries with too few matches are retried at a
        larger radius, so fewer than ``k`` are returned only if the index has too few other rows.
        Queries are filtered and deduplicated in the same way as the indexed rows.
        """
        bits = self.coder.projection.shape[1]
        valid = _filter_valid_vectors(queries, id_column, vector_column)
        pending = _encode_vectors(valid, self.coder)
        radius = self.radius
        step = bits // SUBSTRING_BITS
        results = None
        while True:
            matches = materialize(self._nearest(pending, k, radius))
            completed_ids = matches.filter(col("rank") == k).select("query_id")
            pending = pending.join(completed_ids.toDF("id"), "id", "anti")
            finished = radius >= bits or pending.isEmpty()
            matches = (
                matches if finished else matches.join(completed_ids, "query_id", "semi")
            )
            results = matches if results is None else results.unionByName(matches)
            if finished:
                return results.select("query_id", "rank", "vec_id", "score")
            radius, step = min(bits, radius + step), 4 * step

    def _nearest(self, queries: DataFrame, k: int, radius: int | None) -> DataFrame:
        """Search every shard for every query block, using brute force if ``radius`` is None."""
        dimensions = len(self.coder.centre)
        rows_per_shard = min(SHARD_ROWS, max(1, SHARD_NUMBERS // dimensions))
        parallelism = self.rows.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(self.size / rows_per_shard),
            min(parallelism, self.size // 1024),
            1,
        )
        num_blocks = max(
            1, math.ceil(queries.count() / min(BLOCK_QUERIES, rows_per_shard))
        )

        def bucket_and_replicate(
            rows: DataFrame,
            bucket_col: str,
            buckets: int,
            replica_col: str,
            replicas: int,
        ) -> DataFrame:
            bucketed = rows.withColumn(bucket_col, pmod(F.hash("id"), lit(buckets)))
            replicated = bucketed.withColumn(
                replica_col, explode(sequence(lit(0), lit(replicas - 1)))
            )
            return replicated.withColumn("is_query", lit(bucket_col == "block"))

        combined = bucket_and_replicate(
            self.rows, "shard", num_shards, "block", num_blocks
        ).unionByName(
            bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        )
        search = partial(_search_shard, dimensions, k, radius)
        matches = combined.groupBy("shard", "block").applyInArrow(
            lambda rows: search(rows), MATCHES
        )
        return top_per_group(matches, ["query_id"], ["score", "vec_id"], k)


def build_index(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    bits: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_rows: int = 8192,
    calibration_queries: int = 200,
    seed: int = 0,
) -> HashIndex:
    """Build an index calibrated to find about ``recall`` of the true ``k`` nearest neighbours.

    The rotations are fitted on at most ``sample_rows`` rows. The exact neighbours of
    ``calibration_queries`` sampled rows are then computed over the full dataset, and the search
    radius is set to the smallest value that covers a ``recall`` fraction of them.

    Rows are dropped if the id is null, or if the vector is null, all zeros, not of the most common
    length, or contains a null or non-finite value. Duplicate ids keep their minimum vector.
    Other columns are ignored, and an empty index returns no matches.
    """
    if bits < 1 or bits % SUBSTRING_BITS:
        raise ValueError(f"bits must be a multiple of {SUBSTRING_BITS}")
    prepare_workers(vectors.sparkSession)
    valid = _filter_valid_vectors(vectors, id_column, vector_column)
    length_counts = valid.groupBy(F.size("vector").alias("length")).count()
    dimensions, _ = length_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid = valid.filter(F.size("vector") == dimensions)
    sample = _sample_vectors(valid, sample_rows, seed).toArrow().sort_by("id")["vector"]
    coder = BinaryCoder.fit(_to_matrix(sample.combine_chunks(), dimensions), bits, seed)
    rows = _encode_vectors(valid, coder)
    index = HashIndex(rows, rows.count(), coder, bits)
    with staged(
        coder.with_codes(_sample_vectors(rows, calibration_queries, seed + 1))
    ) as queries:
        distances = [row.hamming for row in index._nearest(queries, k, None).collect()]
    return replace(
        index, radius=int(np.quantile(distances or [bits], recall, method="higher"))
    )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = rows.select(col(id_column).cast("long"), vector_column).toDF("id", "vector")
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        isnotnull("id") & is_finite & exists("vector", lambda value: value != 0)
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_vectors(rows: DataFrame, sample_size: int, seed: int) -> DataFrame:
    ids = (
        rows.select("id")
        .distinct()
        .orderBy(xxhash64(lit(seed), "id"))
        .limit(sample_size)
    )
    return _deduplicate_by_id(rows.join(broadcast(ids), "id", "semi"))


def _encode_vectors(rows: DataFrame, coder: BinaryCoder) -> DataFrame:
    valid = rows.filter(F.size("vector") == len(coder.centre))
    return materialize(coder.with_codes(_deduplicate_by_id(valid)))


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _hamming_distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def _search_shard(
    dimensions: int, k: int, radius: int | None, rows: pa.Table
) -> pa.Table:
    rows = rows.sort_by([("is_query", "ascending"), ("id", "ascending")])
    shard_size = len(rows) - int(rows["is_query"].to_numpy().sum())
    ids = rows["id"].to_numpy()
    vectors = _to_matrix(rows["vector"].combine_chunks(), dimensions)
    codes = (
        flatten_bytes(rows["code"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(ids), -1)
    )
    tables = None if radius is None else SubstringTables(codes[:shard_size])
    matches = [(ids[:0], ids[:0], np.zeros(0), ids[:0])]
    for query_id, vector, code in zip(
        ids[shard_size:], vectors[shard_size:], codes[shard_size:]
    ):
        candidates = tables.within(code, radius) if tables else np.arange(shard_size)
        candidates = candidates[ids[candidates] != query_id]
        distances = np.sqrt(np.square(vectors[candidates] - vector).sum(axis=1))
        top_k = np.argsort(distances, kind="stable")[:k]
        neighbours = candidates[top_k]
        query_ids = np.full(len(neighbours), query_id)
        matches.append(
            (
                query_ids,
                ids[neighbours],
                distances[top_k],
                _hamming_distances(codes[neighbours], code),
            )
        )
    columns = [np.concatenate(column) for column in zip(*matches)]
    return pa.table(columns, ["query_id", "vec_id", "score", "hamming"])
