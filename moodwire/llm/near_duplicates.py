"""Near-duplicate detection with SetSketches.

1. Sketch each text's shingle set, and deduplicate texts with identical sets.
2. Bucket the sketches by LSH band, so sketches that match in a band of registers share a bucket.
3. Prune dissimilar pairs in each bucket with a joint likelihood estimate, and cluster the rest.
4. Verify the candidate pairs in each cluster against the full shingle sets.
5. Take the connected components of the verified pairs as the near-duplicate groups.

A passage shared by many different texts can produce an oversized bucket or cluster. These are
regrouped by their texts' rarest shingles, which does not lose any matches.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from moodwire.llm import set_sketch
from moodwire.llm.arrays import (
    to_binary_array,
    mark_run_starts,
    iter_run_slices,
    stable_argsort,
    text_slices,
)
from moodwire.llm.frames import (
    eager_shuffle_cleanup,
    prepare_workers,
    plan_salting_from_counts,
    make_temporary_aliases,
)
from moodwire.llm.group_links import Test, max_pairwise_group_size, link_within_groups
from moodwire.operators.graphs import connected_components
from moodwire.operators.joins import broadcast_if_small
from moodwire.sources.workspace import freeing_stages, materialize, staged

SKETCH_SCHEMA = "node BIGINT, n_shingles BIGINT, digest BINARY, payload BINARY"
# Length of the set-size header that precedes the registers in a sketch payload.
SIZE_BYTES = 8
MATRIX_CELLS = 1 << 22

Counts = TypeVar("Counts", np.ndarray, Column)


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches texts whose ``words``-word shingle sets have Jaccard similarity >= ``threshold``.

    Texts are split on ASCII whitespace and A-Z is lowercased. There are no false positives. The
    false negative rate is a few per million at the threshold, and lower above it.
    """

    words: int = 5
    threshold: float = 0.8
    registers: int = 192

    def __post_init__(self) -> None:
        if self.words < 1 or self.registers < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "words and registers must be positive, and the threshold in (0, 1]"
            )

    def sketch_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map (node, text) rows to sketch rows with ``SKETCH_SCHEMA``."""
        for nodes, shingles, offsets in self._sets(batches):
            sizes = np.diff(offsets)
            digests = [
                xxhash.xxh3_128_digest(part)
                for part in np.split(shingles, offsets[1:-1])
            ]
            registers = set_sketch.sketch_sets(shingles, offsets, self.registers)
            rows = np.hstack([sizes.view(np.uint16).reshape(len(sizes), -1), registers])
            payloads = to_binary_array(
                rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1]
            )
            names = ["node", "n_shingles", "digest", "payload"]
            yield pa.record_batch([nodes, sizes, digests, payloads], names)

    def set_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Map (member, text) rows to (member, payload) rows containing the full shingle set."""
        for members, shingles, offsets in self._sets(batches):
            yield pa.record_batch(
                [members, to_binary_array(shingles, offsets)], ["member", "payload"]
            )

    def shingle_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Explode (member, text) rows into one (member, size, shingle) row per distinct shingle."""
        for members, shingles, offsets in self._sets(batches):
            sizes = np.diff(offsets)
            set_indices = np.repeat(np.arange(len(sizes)), sizes)
            columns = [
                members.take(set_indices),
                sizes[set_indices],
                shingles.view(np.int64),
            ]
            yield pa.record_batch(columns, ["member", "size", "shingle"])

    def plausible(self, data: np.ndarray, offsets: np.ndarray) -> Test:
        """Build a predicate that uses sketches to check whether two texts could match."""
        rows = data.reshape(len(offsets) - 1, -1)
        sizes = rows[:, :SIZE_BYTES].copy().view(np.int64).ravel()
        sketches = rows[:, SIZE_BYTES:].copy().view(np.uint16)
        # By Hoeffding's bound, a pair can be pruned if its count of equal registers is more than
        # this margin below the count expected at the threshold.
        margin = math.sqrt(-self.registers * math.log(set_sketch.MISS_PROBABILITY) / 2)

        def is_candidate(index: int, other_indices: np.ndarray) -> np.ndarray:
            size = sizes[index]
            other_sizes = sizes[other_indices]
            mask = self.reaches(
                np.minimum(size, other_sizes), np.maximum(size, other_sizes)
            )
            num_equal = np.count_nonzero(
                sketches[other_indices[mask]] == sketches[index], axis=1
            )
            mask[mask] = num_equal >= self.registers * self.threshold - margin
            if len(candidates := other_indices[mask]):
                _, mask[mask] = set_sketch.estimate_similarities(
                    sketches[index],
                    size,
                    sketches[candidates],
                    sizes[candidates],
                    self.threshold,
                )
            return mask

        return is_candidate

    def confirmed(self, data: np.ndarray, offsets: np.ndarray) -> Test:
        """Build a predicate that checks exact Jaccard similarity on the full shingle sets."""
        sizes = np.diff(offsets) // 8
        intersections = intersection_sizes(data.view(np.uint64), sizes)

        def is_match(index: int, other_indices: np.ndarray) -> np.ndarray:
            overlap = intersections[index, other_indices]
            return self.reaches(overlap, sizes[index] + sizes[other_indices] - overlap)

        return is_match

    def reaches(self, count: Counts, total: Counts) -> Counts:
        """Check ``count / total >= threshold``, using integer arithmetic to avoid rounding."""
        return count * self._ratio.denominator >= total * self._ratio.numerator

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _sets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        for batch in batches:
            keys = batch[0]
            for texts in text_slices(batch["text"]):
                yield keys[: len(texts)], *set_sketch.shingle_sets(texts, self.words)
                keys = keys[len(texts) :]


def intersection_sizes(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return pairwise intersection sizes of concatenated sets, valid only off the diagonal."""
    order = stable_argsort(elements)
    is_run_start = mark_run_starts(elements[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    counts = np.zeros((len(sizes), len(sizes)))
    for block in iter_run_slices(columns // max(1, MATRIX_CELLS // len(sizes))):
        block_columns = columns[block] - columns[block.start]
        incidence = np.zeros((len(sizes), block_columns[-1] + 1), np.float32)
        incidence[set_indices[block], block_columns] = 1
        counts += incidence @ incidence.T
    return counts.astype(np.int64)


@freeing_stages
def near_duplicate_groups(
    docs: DataFrame,
    matcher: JaccardMatcher = JaccardMatcher(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each input row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document
    with that id. Rows with a null id, null text or no words match nothing and are kept. Rows that
    share an id are treated as one document, but each gets an output row. Other columns are
    ignored, and empty input returns an empty result.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(col(id_column).cast("long"), col(text_column).cast("string"))
    texts = texts.toDF("node", "text")
    lazy_sketches = texts.mapInArrow(matcher.sketch_batches, SKETCH_SCHEMA)
    with eager_shuffle_cleanup(docs.sparkSession), staged(lazy_sketches) as sketches:
        valid = sketches.filter("n_shingles > 0 AND node IS NOT NULL")
        by_digest = valid.groupBy("digest").agg(
            F.min("node").alias("node"), F.count("*").alias("n")
        )
        with staged(by_digest) as unique_sets:
            unique_sketches = valid.join(
                unique_sets, ["node", "digest"], "semi"
            ).select("node", "payload")
            components = _find_components(texts, unique_sketches, matcher)
            labels = unique_sets.join(components, "node", "left").filter(
                "n > 1 OR component IS NOT NULL"
            )
            labels = labels.select(
                "digest", coalesce("component", "node").alias("component")
            )
            salting = plan_salting_from_counts(unique_sets, "digest", "n")
            labelled = salting.scatter(sketches.drop("payload"), by=["node"]).join(
                salting.replicate(labels), salting.columns, "left"
            )
            node = col("node")
            component = when(node.isNotNull(), coalesce("component", node))
            result = labelled.select(
                node, "n_shingles", component, component.eqNullSafe(node)
            )
            return materialize(
                result.toDF("doc_id", "n_shingles", "component_id", "kept")
            )


@freeing_stages
def drop_near_duplicates(
    docs: DataFrame,
    matcher: JaccardMatcher = JaccardMatcher(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for each id that ``near_duplicate_groups`` keeps.

    All rows with a null id are retained.
    """
    groups = near_duplicate_groups(docs, matcher, id_column, text_column)
    duplicates = groups.filter(isnotnull("doc_id")).groupBy("doc_id")
    duplicates = duplicates.agg(
        bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicates = materialize(duplicates.filter("NOT kept OR rows > 1"))
    aliased_columns, restored_columns = make_temporary_aliases(docs)
    keyed = docs.select(col(id_column).cast("long").alias("doc_id"), *aliased_columns)
    deduplicated = keyed.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    )
    if not (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        repeated_rows = keyed.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated.select(*restored_columns)


def _find_components(
    texts: DataFrame, sketches: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Return (node, component) for each sketched node connected to a node with a smaller id."""
    regroup = partial(_regroup_oversized_groups, texts, matcher)
    with staged(sketches.distinct()) as staged_sketches:
        members = _find_shared_buckets(_explode_lsh_bands(staged_sketches, matcher))
        members = members.join(staged_sketches, "node").select(
            "group", "node", "payload"
        )
        clusters = connected_components(
            link_within_groups(members, matcher.plausible, regroup)
        )
    roots = clusters.select(col("component").alias("node"), "component").distinct()
    candidates = texts.join(broadcast_if_small(clusters.unionByName(roots)), "node")
    member = struct(col("component").alias("group"), "node").alias("member")
    shingle_sets = candidates.select(member, "text").mapInArrow(
        matcher.set_batches,
        "member STRUCT<group: BIGINT, node: BIGINT>, payload BINARY",
    )
    members = shingle_sets.select("member.*", "payload").distinct()
    return connected_components(link_within_groups(members, matcher.confirmed, regroup))


def _explode_lsh_bands(sketches: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    band_width = set_sketch.choose_band_width(matcher.registers, matcher.threshold)
    bands = sequence(lit(0), lit(matcher.registers // band_width - 1))
    band_start = col("band") * (2 * band_width) + SIZE_BYTES + 1
    bucket = xxhash64("band", substring("payload", band_start, lit(2 * band_width)))
    return sketches.withColumn("band", explode(bands)).select(
        bucket.alias("bucket"), "node"
    )


def _find_shared_buckets(entries: DataFrame) -> DataFrame:
    """Map (bucket, node) rows to (group, size, node) rows for buckets with multiple nodes.

    Near duplicates share many buckets, so buckets with the same nodes are merged into one group.
    """
    group = bit_xor(xxhash64("node")).alias("group")
    bucket_stats = (
        entries.groupBy("bucket")
        .agg(group, F.count("*").alias("size"))
        .filter("size > 1")
    )
    buckets = materialize(
        bucket_stats.groupBy("group", "size").agg(F.min("bucket").alias("bucket"))
    )
    salting = plan_salting_from_counts(buckets, "bucket", "size")
    salted_buckets = broadcast_if_small(salting.replicate(buckets))
    return (
        salting.scatter(entries)
        .join(salted_buckets, salting.columns)
        .select("group", "size", "node")
    )


def _regroup_oversized_groups(
    texts: DataFrame, matcher: JaccardMatcher, oversized: DataFrame
) -> DataFrame:
    """Regroup the members of oversized groups by their rarest shingles.

    A text with too few rare shingles to avoid an oversized bucket also keeps its original groups.
    """
    member_texts = texts.join(
        oversized.select("node").distinct(), "node", "semi"
    ).distinct()
    members = _find_shared_buckets(rarest_shingles(member_texts, matcher))
    is_small = col("size") <= max_pairwise_group_size(texts.sparkSession)
    regrouped = (
        members.filter(is_small)
        .drop("size")
        .join(oversized.drop("group").distinct(), "node")
    )
    retained = oversized.join(
        members.filter(~is_small).select("node").distinct(), "node", "semi"
    )
    return regrouped.unionByName(retained).select("group", "node", "payload")


def rarest_shingles(texts: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Map (node, text) rows to (bucket, node) rows, using the rarest shingles as blocking keys.

    Enough shingles are selected that any two matching texts share one. This applies the prefix and
    positional filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008). With each text's shingles ranked by descending frequency, the overlap of two texts is
    at most the rank of their last shared shingle.
    """
    member = struct("node", xxhash64("text").alias("variant")).alias("member")
    exploded = texts.select(member, "text").mapInArrow(
        matcher.shingle_batches,
        "member STRUCT<node: BIGINT, variant: BIGINT>, size BIGINT, shingle BIGINT",
    )
    aggregates = F.count("*").alias("uses"), F.min("size").alias("smallest")
    window = Window.partitionBy("node", "variant").orderBy(desc("uses"), "shingle")
    overlap = col("overlap")
    min_union_size = col("size") + greatest(col("smallest") - overlap, lit(0))
    with (
        staged(exploded.select("member.*", "size", "shingle")) as shingles,
        staged(
            shingles.groupBy("shingle").agg(*aggregates).filter("uses > 1")
        ) as shingle_stats,
    ):
        salting = plan_salting_from_counts(shingle_stats, "shingle", "uses")
        joined = salting.scatter(shingles, by=["node"]).join(
            salting.replicate(shingle_stats), salting.columns
        )
        ranked = joined.withColumn("overlap", row_number().over(window).cast("long"))
        rarest = ranked.filter(matcher.reaches(overlap, min_union_size))
        return materialize(rarest.select(col("shingle").alias("bucket"), "node"))
