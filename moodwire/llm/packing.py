"""Document tokenization and best-fit-decreasing packing into fixed-length sequences.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer
than a sequence are split. Chunks are hash-partitioned into packs of thousands of documents. Within
a pack, each chunk, longest first, goes into the fullest sequence that still has capacity for it.
"""

import base64
import io
import math
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull
from pyspark.sql.pandas.types import from_arrow_schema

from moodwire.llm import task_files
from moodwire.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    concat_ranges,
    text_slices,
)
from moodwire.llm.frames import prepare_workers
from moodwire.sources import files
from moodwire.sources.workspace import compute_metric

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that splits text before byte-level BPE merges are applied.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_LENGTH = 64
CHUNK_SCHEMA = "doc_id BIGINT, piece INT, ids BINARY"
SEQUENCE_SCHEMA = pa.schema(
    {
        "matrix": pa.string(),
        "row": pa.int32(),
        "input_ids": pa.binary(),
        "position_ids": pa.binary(),
        "cu_seqlens": pa.list_(pa.int32()),
        "doc_ids": pa.list_(pa.int64()),
        "pieces": pa.list_(pa.int32()),
    }
)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer defined by the contents of its merge ranks file."""

    ranks_file: bytes

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load the ranks file at ``path``, or the default one in ``TOKENIZER_DIR``."""
        return cls(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
            ).read_bytes()
        )

    @property
    def encoding(self) -> tiktoken.Encoding:
        """The underlying tiktoken encoding, which also supports decoding."""
        return _load_tokenizer(self.ranks_file).encoding

    @property
    def end_id(self) -> int:
        """The first unused token id, which serves as each document's EOS token and as padding."""
        return self.encoding.n_vocab

    @property
    def id_type(self) -> np.dtype:
        """The dtype used to store token ids."""
        return _select_uint_dtype(self.end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the per-text offsets.

        A space next to a visible ASCII character always starts a new token. Texts are split at
        those spaces, so each distinct word is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        is_visible = np.concatenate(([False], (data > 32) & (data < 127), [False]))
        is_boundary = np.append((data == 32) & (is_visible[:-2] | is_visible[2:]), True)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache = _load_tokenizer(self.ranks_file)
        encoded = [
            cache[word] for word in words.dictionary.to_numpy(zero_copy_only=False)
        ]
        id_bytes, byte_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        id_offsets = (
            byte_offsets[np.searchsorted(word_offsets, offsets)]
            // self.id_type.itemsize
        )
        ids = np.insert(id_bytes.view(self.id_type), id_offsets[1:], self.end_id)
        return ids, id_offsets + np.arange(len(id_offsets))


def _select_uint_dtype(max_value: int) -> np.dtype:
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


class TokenIdCache(dict[bytes, bytes]):
    """Maps words to serialized token ids, encoding on a cache miss.

    Only the first words seen are cached, since these tend to include the common ones.
    """

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding
        self._code = _select_uint_dtype(encoding.n_vocab).char

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encoding.encode_ordinary(word.decode(errors="replace"))
        id_bytes = array(self._code, ids).tobytes()
        if len(self) < MAX_CACHED_WORDS and len(word) <= MAX_CACHED_WORD_LENGTH:
            self[word] = id_bytes
        return id_bytes


@lru_cache(1)
def _load_tokenizer(ranks_file: bytes) -> TokenIdCache:
    """Build the tokenizer once per process."""
    lines = map(bytes.split, ranks_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return TokenIdCache(
        tiktoken.Encoding(
            "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
    )


class CapacitySegmentTree:
    """A segment tree for looking up open sequences by remaining capacity.

    A leaf stores its capacity if any sequence has exactly that much left, and each internal node
    stores the maximum of its children, so the best fit is found in logarithmic time.
    """

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._sequences: defaultdict[int, list[int]] = defaultdict(list)

    def put(self, remaining: int, sequence_index: int) -> None:
        """Insert a sequence with the given remaining capacity."""
        self._sequences[remaining].append(sequence_index)
        self._set(remaining, remaining)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best fit for ``length`` as (remaining capacity, index), or None if none fits."""
        if self._tree[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        remaining = node - self._leaves
        sequence_index = self._sequences[remaining].pop()
        if not self._sequences[remaining]:
            self._set(remaining, 0)
        return remaining, sequence_index

    def _set(self, remaining: int, value: int) -> None:
        node = self._leaves + remaining
        while node and self._tree[node] != value:
            self._tree[node] = value
            value = max(value, self._tree[node ^ 1])
            node //= 2


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack lengths from 1 to ``capacity`` and return the item indices in each bin.

    Items of equal length are packed in input order.
    """
    tree, bins = CapacitySegmentTree(capacity), []
    for index in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        remaining, bin_index = tree.take(lengths[index]) or (capacity, len(bins))
        if bin_index == len(bins):
            bins.append([])
        bins[bin_index].append(index)
        tree.put(remaining - lengths[index], bin_index)
    return bins


def pack_documents(
    docs: DataFrame,
    tokenizer: ByteBpe,
    length: int = 2048,
    folder: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    pack_bytes: int = 16 << 20,
) -> DataFrame:
    """Return one row per packed sequence of ``length`` token ids.

    ``input_ids`` and ``position_ids`` are little-endian 16-bit integers, or 32-bit where needed.
    Positions restart at 0 in each segment and are 0 in the padding. ``cu_seqlens`` holds the
    segment offsets. Segment i is chunk ``pieces[i]`` of document ``doc_ids[i]``, and a document's
    chunks, in order, decode to its exact text followed by EOS. ``matrix`` and ``row`` identify the
    sequence. If ``folder`` is set to a new shared directory, evaluating the result also writes
    ``<matrix>.npy`` (token ids) and ``<matrix>.npz`` (``position_ids`` and ``cu_seqlens``) there
    for each matrix.

    Null or empty text produces only the EOS token. Duplicate rows and rows with a null id are
    packed normally, empty input returns no sequences, and other columns are ignored. The result
    does not depend on how the input is partitioned.
    """
    if length < 1:
        raise ValueError("the length of a sequence must be positive")
    if folder and files.list_names(docs.sparkSession, folder):
        raise ValueError(f"{folder} is not empty")
    prepare_workers(docs.sparkSession)
    texts = docs.select(col(id_column).cast("long"), col(text_column).cast("string"))
    texts = texts.toDF("doc_id", "text")
    total_bytes = compute_metric(texts, F.sum(zeroifnull(octet_length("text")) + 64))
    chunks = texts.mapInArrow(
        partial(_tokenize_and_chunk, tokenizer, length), CHUNK_SCHEMA
    )
    chunk_hash = xxhash64("doc_id", "piece", "ids")
    bucketed = chunks.withColumn("ticket", chunk_hash).withColumn(
        "pack", pmod("ticket", lit(max(1, math.ceil(total_bytes / pack_bytes))))
    )
    sorted_chunks = bucketed.repartition("pack").sortWithinPartitions("pack", "ticket")
    pack_partition = partial(
        _pack_batches, tokenizer.end_id, length, folder, pack_bytes
    )
    return sorted_chunks.select(*DocumentChunk._fields).mapInArrow(
        pack_partition, from_arrow_schema(SEQUENCE_SCHEMA)
    )


class DocumentChunk(NamedTuple):
    """A slice of a document's token ids, no longer than one sequence."""

    pack: int
    doc_id: int | None
    piece: int
    ids: bytes


def _tokenize_and_chunk(
    tokenizer: ByteBpe, length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_offset = 0
        for texts in text_slices(batch["text"]):
            ids, offsets = tokenizer.encode(texts)
            chunk_counts = -(-np.diff(offsets) // length)
            doc_indices = np.repeat(np.arange(len(texts)), chunk_counts)
            chunk_indices = concat_ranges(0, chunk_counts)
            chunk_offsets = np.append(
                offsets[doc_indices] + chunk_indices * length, len(ids)
            )
            columns = batch["doc_id"].take(
                row_offset + doc_indices
            ), chunk_indices.astype(np.int32)
            yield pa.record_batch(
                [*columns, to_binary_array(ids, chunk_offsets)],
                DocumentChunk._fields[1:],
            )
            row_offset += len(texts)


def _pack_batches(
    end_id: int,
    length: int,
    folder: str | None,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build one matrix per pack, or several if duplicate rows have made the pack oversized."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for pack_id, chunks in groupby(map(DocumentChunk._make, rows), attrgetter("pack")):
        for batch_index, chunk_batch in enumerate(_batch_chunks(chunks, 2 * limit)):
            yield _build_packed_matrix(
                f"pack-{pack_id:06}-{batch_index}", chunk_batch, end_id, length, folder
            )


def _batch_chunks(
    chunks: Iterable[DocumentChunk], limit: int
) -> Iterator[list[DocumentChunk]]:
    batch, batch_bytes = [], 0
    for chunk in chunks:
        if batch_bytes >= limit:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(chunk)
        batch_bytes += len(chunk.ids) + 64
    yield batch


def _build_packed_matrix(
    name: str, chunks: list[DocumentChunk], end_id: int, length: int, folder: str | None
) -> pa.RecordBatch:
    chunk_tokens = [
        np.frombuffer(chunk.ids, _select_uint_dtype(end_id)) for chunk in chunks
    ]
    bins = best_fit_decreasing([len(tokens) for tokens in chunk_tokens], length)
    ids = np.full((len(bins), length), end_id, _select_uint_dtype(end_id))
    positions = np.zeros(ids.shape, _select_uint_dtype(length - 1))
    position_range = np.arange(length)
    offsets = [[0] for _ in bins]
    for row, chunk_indices in enumerate(bins):
        for index in chunk_indices:
            start = offsets[row][-1]
            size = len(chunk_tokens[index])
            ids[row, start : start + size] = chunk_tokens[index]
            positions[row, start : start + size] = position_range[:size]
            offsets[row].append(start + size)
    if folder:
        _save_matrix(f"{folder}/{name}", ids, positions, offsets)
    row_offsets = np.arange(len(bins) + 1) * length
    columns = [
        [name] * len(bins),
        range(len(bins)),
        to_binary_array(ids.ravel(), row_offsets),
        to_binary_array(positions.ravel(), row_offsets),
        offsets,
        [[chunks[index].doc_id for index in chunk_indices] for chunk_indices in bins],
        [[chunks[index].piece for index in chunk_indices] for chunk_indices in bins],
    ]
    return pa.record_batch(columns, schema=SEQUENCE_SCHEMA)


def _save_matrix(
    stem: str, ids: np.ndarray, positions: np.ndarray, offsets: list[list[int]]
) -> None:
    """Write a matrix's .npy and .npz files, padding each ``cu_seqlens`` row with its last value."""
    cu_seqlens = np.zeros((len(offsets), max(map(len, offsets))), np.int32)
    for row, values in zip(cu_seqlens, offsets):
        row[: len(values)], row[len(values) :] = values, values[-1]
    npz_buffer = io.BytesIO()
    np.savez_compressed(npz_buffer, position_ids=positions, cu_seqlens=cu_seqlens)
    with task_files.creating(f"{stem}.npz") as stream:
        stream.write(npz_buffer.getbuffer())
    with task_files.creating(f"{stem}.npy") as stream:
        np.save(stream, ids)
