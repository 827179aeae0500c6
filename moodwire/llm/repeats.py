"""Exact substring deduplication of a corpus using suffix sorting.

A window is a substring of ``length`` bytes in one document. A suffix array of the whole corpus
would not fit on one machine, so it is built in buckets, with equal windows always in the same one:

1. A window's anchor (minimizer) is its substring with the smallest rolling hash. Consecutive
   windows with the same anchor form a passage.
2. Anchors are counted. A passage with a unique anchor has no duplicates and is not shuffled.
3. The remaining passages are deduplicated and shuffled by anchor. Each bucket then holds highly
   repetitive text, whose suffixes are sorted by prefix-free parsing.
4. Equal windows are adjacent in suffix order, and all but the first occurrence are removed.

Hashes only determine where bytes are compared, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from moodwire.limits import ConfigurableLimit
from moodwire.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    SLICE_BYTES,
    to_binary_array,
    bounded_slices,
    mark_run_starts,
    sliding_uint64_view,
    flatten_bytes,
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
    rebatch_by_key,
)
from moodwire.llm.frames import (
    eager_shuffle_cleanup,
    prepare_workers,
    make_temporary_aliases,
)
from moodwire.llm.prefix_free import find_first_occurrences
from moodwire.operators.joins import broadcast_if_small
from moodwire.sources.workspace import Generations, freeing_stages, materialize, staged

# An anchor with more distinct passages than this is split into single windows to avoid skew.
BUCKET_PASSAGES = ConfigurableLimit("spark.moodwire.bucketPassages", 20_000)
ANCHOR_BYTES = 32
HASHED_AT_ONCE, SORTED_AT_ONCE = 1 << 15, 1 << 18
# The columns that identify a document. Sorting by them defines the corpus order.
KEY_COLUMNS = ["doc", "variant"]
# A ``span`` is a range of window start offsets in a document, packed as start * 2^32 + end.
SPAN_SCHEMA = "doc BIGINT, variant BIGINT, span BIGINT"
LOW_32_MASK = (1 << 32) - 1
REMOVAL_SCHEMA = "kept BINARY, removed_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Adds
    ``kept``, the remaining bytes, which may contain partial characters, and ``removed_spans``, the
    maximal [start, end) ranges of removed UTF-8 bytes.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows with the
    same id and text count as one document and get the same result. Null ids sort last, and
    different texts with the same id are ordered by hash. Existing ``kept`` and ``removed_spans``
    columns are replaced. Empty input produces empty output.
    """
    if length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    prepare_workers(docs.sparkSession)
    text = coalesce(col(text_column).cast("string"), lit(""))
    doc_id = coalesce(col(id_column).cast("long"), lit(np.iinfo(np.int64).max))
    columns = [doc_id.alias("doc"), xxhash64(text).alias("variant"), text.alias("text")]
    with eager_shuffle_cleanup(docs.sparkSession):
        first_spans = _find_first_occurrence_spans(docs.select(columns), length)

    @arrow_udf(REMOVAL_SCHEMA)
    def deduplicate_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in text_slices(texts):
                yield _remove_duplicate_windows(chunk, spans[: len(chunk)], length)
                spans = spans[len(chunk) :]

    aliased_cols, restored_cols = make_temporary_aliases(
        docs, replaced=("kept", "removed_spans")
    )
    joined = docs.select(*columns, *aliased_cols).join(first_spans, KEY_COLUMNS, "left")
    return joined.withColumn("cut", deduplicate_udf("text", "spans")).select(
        *restored_cols, "cut.*"
    )


@freeing_stages
def _find_first_occurrence_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return each document's ``spans`` of windows that have no earlier occurrence."""
    anchors = texts.mapInArrow(
        partial(_list_anchors, length), f"{SPAN_SCHEMA}, anchor BIGINT"
    )
    location_aggs = [F.min(name).alias(name) for name in (*KEY_COLUMNS, "span")]
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("uses"), *location_aggs
    )
    with staged(
        _collect_spans_by_document(anchor_counts.filter("uses = 1"))
    ) as unique_spans:
        shared_passages = texts.join(unique_spans, KEY_COLUMNS, "left").mapInArrow(
            partial(_list_shared_passages, length),
            f"{SPAN_SCHEMA}, anchor BIGINT, passage BINARY",
        )
        with Generations() as generations:
            passages = generations.store(
                _deduplicate_passages(generations.store(shared_passages))
            )
            buckets = _split_hot_anchors(passages, length).repartition("anchor")
            first_spans = buckets.sortWithinPartitions("anchor").mapInArrow(
                partial(_deduplicate_buckets, length), SPAN_SCHEMA
            )
            by_document = unique_spans.unionByName(
                _collect_spans_by_document(first_spans)
            ).groupBy(KEY_COLUMNS)
            return materialize(
                by_document.agg(flatten(collect_list("spans")).alias("spans"))
            )


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    by_document = (
        spans.select(*KEY_COLUMNS, "span")
        .repartition(*KEY_COLUMNS)
        .groupBy(KEY_COLUMNS)
    )
    return by_document.agg(collect_list("span").alias("spans"))


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    earliest = F.min(struct(*KEY_COLUMNS, "span")).alias("earliest")
    deduplicated = passages.groupBy("anchor", "passage").agg(earliest)
    return deduplicated.select("earliest.*", "anchor", "passage")


def _split_hot_anchors(passages: DataFrame, length: int) -> DataFrame:
    """Explode passages in skewed buckets into windows, using each window's hash as its anchor."""
    bucket_sizes = passages.groupBy("anchor").count()
    hot_anchors = bucket_sizes.filter(
        col("count") > BUCKET_PASSAGES.of(passages.sparkSession)
    ).select("anchor")
    hot_anchors = materialize(hot_anchors)
    if hot_anchors.isEmpty():
        return passages
    hot_anchors = broadcast_if_small(hot_anchors)
    shifts = sequence(lit(0), F.length("passage") - length)
    window = substring("passage", col("shift") + 1, lit(length))
    start = shiftright("span", 32) + col("shift")
    windows = passages.join(hot_anchors, "anchor", "semi").withColumn(
        "shift", explode(shifts)
    )
    windows = windows.withColumns(
        {"span": _pack_unit_span(start), "anchor": xxhash64(window), "passage": window}
    )
    return passages.join(hot_anchors, "anchor", "anti").unionByName(
        _deduplicate_passages(windows)
    )


def _pack_unit_span(start: Column) -> Column:
    return shiftleft(start, 32) + start + 1


def _anchor_width(length: int) -> int:
    return min(ANCHOR_BYTES, max(8, 1 << (length // 2).bit_length() - 1))


def _find_anchor_positions(uint64_view: np.ndarray, length: int) -> np.ndarray:
    """Return the start of each window's minimum-hash substring, taking the leftmost on ties."""
    width = _anchor_width(length)
    num_windows = max(0, len(uint64_view) - length)
    positions = np.empty(num_windows, np.uint32)
    for start in range(0, num_windows, HASHED_AT_ONCE):
        count = min(HASHED_AT_ONCE, num_windows - start)
        hashes = uint64_view[start : start + count + length - 8] * GOLDEN_RATIO_64
        covered = 8
        while covered < width:
            hashes ^= hashes >> np.uint64(29)
            hashes = hashes[:-covered] * MIX_MULTIPLIERS[0] + hashes[covered:]
            covered = 2 * covered
        hashes &= np.uint64(LOW_32_MASK << 32)
        hashes |= np.arange(start, start + len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, length - width + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        positions[start : start + count] = hashes
    return positions


def _split_passages(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's row index, range of window starts in ``data``, and anchor hash."""
    uint64_view = sliding_uint64_view(data)
    positions = _find_anchor_positions(uint64_view, length)
    is_start = mark_run_starts(positions)
    is_start[offsets[offsets < len(positions)]] = True
    starts = np.flatnonzero(is_start)
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, len(positions))[1:], offsets[row_indices + 1] - length + 1
    )
    row_indices, starts, ends = (
        column[starts < ends] for column in (row_indices, starts, ends)
    )
    anchor_starts = positions[starts]
    anchors = hash_columns(
        uint64_view[anchor_starts + shift]
        for shift in range(0, _anchor_width(length), 8)
    )
    return row_indices, starts, ends, anchors.view(np.int64)


def _iter_batch_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for texts in text_slices(batch["text"]):
            yield batch[: len(texts)], *flatten_bytes(texts)
            batch = batch[len(texts) :]


def _build_span_batch(
    batch: pa.RecordBatch, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    return (
        batch.select(KEY_COLUMNS)
        .take(row_indices)
        .append_column("span", pa.array(starts << 32 | ends))
    )


def _spans_to_offsets(
    spans: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack each text's spans into start and end offsets in the flattened byte buffer."""
    packed = spans.flatten().to_numpy()
    base_offsets = np.repeat(
        offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    return base_offsets + (packed >> 32), base_offsets + (packed & LOW_32_MASK)


def _list_anchors(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in _iter_batch_slices(batches):
        row_indices, starts, ends, anchors = _split_passages(data, offsets, length)
        spans = _build_span_batch(
            batch,
            row_indices,
            starts - offsets[row_indices],
            ends - offsets[row_indices],
        )
        yield spans.append_column("anchor", pa.array(anchors))


def _list_shared_passages(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in _iter_batch_slices(batches):
        passages = _split_passages(data, offsets, length)
        is_shared = ~np.isin(
            passages[1], _spans_to_offsets(batch["spans"], offsets)[0], kind="table"
        )
        row_indices, starts, ends, anchors = (column[is_shared] for column in passages)
        sizes = ends - starts + length - 1
        spans = _build_span_batch(
            batch,
            row_indices,
            starts - offsets[row_indices],
            ends - offsets[row_indices],
        )
        spans = spans.append_column("anchor", pa.array(anchors))
        # In a run of one character every window is a passage, so output can far exceed input size.
        for chunk in bounded_slices(sizes, SLICE_BYTES):
            content = data[concat_ranges(starts[chunk], sizes[chunk])]
            chunk_offsets = lengths_to_offsets(sizes[chunk])
            yield spans[chunk].append_column(
                "passage", to_binary_array(content, chunk_offsets)
            )


def _deduplicate_buckets(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield first-occurrence spans, batching small buckets into a single sort."""
    for table in rebatch_by_key(batches, ["anchor"]):
        (batch,) = table.to_batches()
        is_start = mark_run_starts(batch["anchor"].to_numpy())
        is_singleton = is_start & np.append(is_start[1:], True)
        yield batch.select([*KEY_COLUMNS, "span"]).filter(is_singleton)
        batch = batch.filter(~is_singleton)
        bucket_offsets = np.flatnonzero(np.append(is_start[~is_singleton], True))
        sizes = np.diff(flatten_bytes(batch["passage"])[1][bucket_offsets])
        for chunk in bounded_slices(sizes, SORTED_AT_ONCE):
            yield _build_first_occurrence_batch(
                batch[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]], length
            )


def _build_first_occurrence_batch(
    passages: pa.RecordBatch, length: int
) -> pa.RecordBatch:
    passages = passages.sort_by(
        [(name, "ascending") for name in (*KEY_COLUMNS, "span")]
    )
    data, offsets = flatten_bytes(passages["passage"])
    positions = find_first_occurrences(data, offsets, length)
    run_starts = np.flatnonzero(mark_run_starts(positions - np.arange(len(positions))))
    row_indices = np.searchsorted(offsets, positions[run_starts], side="right") - 1
    starts = (
        (passages["span"].to_numpy()[row_indices] >> 32)
        + positions[run_starts]
        - offsets[row_indices]
    )
    return _build_span_batch(
        passages,
        row_indices,
        starts,
        starts + np.diff(run_starts, append=len(positions)),
    )


def _remove_duplicate_windows(
    texts: pa.Array, spans: pa.Array, length: int
) -> pa.StructArray:
    """Remove every window that starts outside the first-occurrence spans."""
    data, offsets = flatten_bytes(texts)
    starts, ends = _spans_to_offsets(spans, offsets)
    window_start_limits = np.maximum(offsets[:-1], offsets[1:] - length + 1)
    gap_starts = np.sort(np.concatenate((ends, offsets[:-1])))
    gap_ends = np.sort(np.concatenate((starts, window_start_limits)))
    is_gap = gap_starts < gap_ends
    starts = gap_starts[is_gap]
    ends = gap_ends[is_gap] + length - 1
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    is_new_span = mark_run_starts(row_indices) | (starts > np.roll(ends, 1))
    row_indices = row_indices[is_new_span]
    starts = starts[is_new_span]
    ends = ends[np.roll(is_new_span, -1)]
    span_offsets = np.searchsorted(row_indices, np.arange(len(offsets)))
    kept_offsets = offsets - lengths_to_offsets(ends - starts)[span_offsets]
    kept_bytes = to_binary_array(
        np.delete(data, concat_ranges(starts, ends - starts)), kept_offsets
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_indices], ends - offsets[row_indices]], ["start", "end"]
    )
    removed_spans = pa.ListArray.from_arrays(
        span_offsets.astype(np.int32), removed_spans
    )
    return pa.StructArray.from_arrays(
        [kept_bytes, removed_spans], ["kept", "removed_spans"]
    )
