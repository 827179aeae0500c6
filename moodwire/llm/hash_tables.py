"""Aggregation of counts by key in Spark, into sorted hash arrays that workers memory-map.

Tasks pre-aggregate their rows and shuffle them as compressed columnar blocks, one per hash range.
A key is shuffled once per task regardless of its frequency, and shards are evenly sized.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id

from moodwire.limits import ConfigurableLimit
from moodwire.llm import task_files
from moodwire.llm.arrays import (
    mark_run_starts,
    distinct,
    hash_columns,
    downcast_integers,
    lengths_to_offsets,
    iter_run_slices,
    stable_argsort,
)

BLOCK_SCHEMA = "route INT, block BINARY"
# A task aggregates its buffer whenever it reaches this many rows.
MAX_BUFFERED_ROWS = 3 << 19
# Cap the fan-out of each shuffle at 2^n to keep blocks large. More shards need more shuffle rounds.
FAN_OUT_BITS = ConfigurableLimit("spark.moodwire.countFanOutBits", 10)
MAX_TASKS = 1 << 15
MAX_MAPPED_SHARDS = 1 << 12


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the leading bits of 64-bit hashes, or 0 if ``bits`` is 0."""
    return (hashes >> np.uint64(1) >> np.uint64(63 - bits)).view(np.int64)


@dataclass(frozen=True)
class Counts:
    """A columnar batch of non-negative integers: key columns, and value columns to sum per key."""

    keys: Sequence[np.ndarray]
    values: Sequence[np.ndarray]

    def __len__(self) -> int:
        return len(self.keys[0])

    def take(self, rows: np.ndarray | slice) -> "Counts":
        """Select rows."""
        return Counts(
            [key[rows] for key in self.keys], [value[rows] for value in self.values]
        )

    @classmethod
    def total(cls, parts: Sequence["Counts"]) -> "Counts":
        """Sum the values per key and return the rows sorted by key hash."""
        keys = [
            np.concatenate(column) for column in zip(*(part.keys for part in parts))
        ]
        hashes = hash_columns(keys)
        order = stable_argsort(hashes)
        run_starts = np.flatnonzero(mark_run_starts(hashes[order]))
        offsets = np.append(run_starts, len(order))
        first_indices = order[run_starts]
        sums = [
            downcast_integers(
                np.diff(lengths_to_offsets(np.concatenate(column)[order])[offsets])
            )
            for column in zip(*(part.values for part in parts))
        ]
        return cls([key[first_indices] for key in keys], sums)

    def blocks(self, route_bits: int) -> pa.RecordBatch:
        """Serialize the rows into one compressed block per hash prefix of ``route_bits`` bits."""
        routes = top_bits(hash_columns(self.keys), route_bits)
        compressor = zstandard.ZstdCompressor(level=1)
        runs = list(iter_run_slices(routes))
        return pa.record_batch(
            {
                "route": pa.array([routes[run.start] for run in runs], pa.int32()),
                "block": pa.array(
                    [self.take(run)._pack(compressor) for run in runs], "binary"
                ),
            }
        )

    def _pack(self, compressor: zstandard.ZstdCompressor) -> bytes:
        """Sort and delta-encode the first key, then compress each byte plane separately."""
        rows = self.take(stable_argsort(self.keys[0]))
        deltas = np.diff(rows.keys[0], prepend=np.uint8(0))
        columns = [
            downcast_integers(column)
            for column in (deltas, *rows.keys[1:], *rows.values)
        ]
        chunks = [
            bytes(
                [len(self.keys), len(columns), *(column.itemsize for column in columns)]
            )
        ]
        stream = compressor.compressobj(sum(column.nbytes for column in columns))
        for column in columns:
            for plane in column.view(np.uint8).reshape(len(column), -1).T:
                chunks.append(stream.compress(plane.copy()))
                chunks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*chunks, stream.flush()])

    @classmethod
    def unpack(cls, block: bytes) -> "Counts":
        """Deserialize the rows of one compressed block."""
        n_keys, widths = block[0], block[2 : 2 + block[1]]
        content = np.frombuffer(
            zstandard.decompress(block[2 + len(widths) :]), np.uint8
        )
        planes = iter(content.reshape(sum(widths), -1))
        columns = []
        for width in widths:
            stacked = np.stack([next(planes) for _ in range(width)], axis=1)
            columns.append(stacked.view(f"<u{width}").ravel())
        columns[0] = downcast_integers(np.cumsum(columns[0], dtype=np.uint64))
        return cls(columns[:n_keys], columns[n_keys:])


def iter_partial_sums(parts: Iterable[Counts]) -> Iterator[Counts]:
    """Partially aggregate a stream of counts in chunks that fit in memory."""
    buffer, n_rows = [], 0
    for part in parts:
        buffer.append(part)
        n_rows += len(part)
        if n_rows >= MAX_BUFFERED_ROWS:
            yield Counts.total(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield Counts.total(buffer)


def _group_by_route(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Counts]]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["route"].to_pylist(), batch["block"])
    )
    for route, group in groupby(rows, itemgetter(0)):
        yield route, iter_partial_sums(
            Counts.unpack(block.as_py()) for _, block in group if block.is_valid
        )


def _repartition_blocks(
    bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for _, parts in _group_by_route(batches):
        yield from (part.blocks(bits) for part in parts)


@dataclass(frozen=True)
class HashTable:
    """A read-only map from hashes to ``width`` integers, sharded across 2^``shard_bits`` files.

    A hash's leading bits select the shard and the next bits select a bucket in its directory, so
    only the following ``residue_bits`` are stored, in ascending order. With 32 bits, absent keys
    give two false positives per billion lookups. Value rows are dictionary-encoded.
    """

    folder: str
    shard_bits: int
    width: int
    residue_bits: int = 32
    fan_out_bits: int = FAN_OUT_BITS.default

    @staticmethod
    def bits_for(max_keys: int, keys_per_shard: int) -> int:
        """Compute ``shard_bits`` for a table with at most ``max_keys`` keys."""
        return math.ceil(math.log2(max(1, max_keys / keys_per_shard)))

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return 1 << self.shard_bits

    def routed(self, parts: Iterable[Counts]) -> Iterator[pa.RecordBatch]:
        """Pre-aggregate a task's rows and serialize them into blocks for ``gather``."""
        return (
            part.blocks(min(self.shard_bits, self.fan_out_bits))
            for part in iter_partial_sums(parts)
        )

    def gather(
        self,
        blocks: DataFrame,
        finalize: Callable[[int, Counts], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        """Aggregate the blocks per shard. ``finalize`` writes a shard and may emit more blocks."""
        n_tasks = min(self.shards, MAX_TASKS)
        for routed_bits in range(self.fan_out_bits, self.shard_bits, self.fan_out_bits):
            # A retried task may split its rows into different blocks, so they all share one salt.
            salted = blocks.withColumn(
                "lane", spark_partition_id() % max(1, n_tasks >> routed_bits)
            )
            shuffled = salted.repartition(
                n_tasks, "route", "lane"
            ).sortWithinPartitions("route")
            next_bits = min(self.shard_bits, routed_bits + self.fan_out_bits)
            blocks = shuffled.mapInArrow(
                partial(_repartition_blocks, next_bits), BLOCK_SCHEMA
            )

        def aggregate_shards(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, parts in _group_by_route(batches):
                total = next(parts, None)
                for part in parts:
                    total = Counts.total([total, part])
                if total is None:
                    empty = np.zeros(0, np.uint8)
                    self.write_shard(shard, Counts([empty], [empty] * self.width))
                else:
                    yield from finalize(shard, total)

        shard_ids = blocks.sparkSession.range(self.shards, numPartitions=1)
        markers = shard_ids.select(col("id").cast("int"), lit(None).cast("binary"))
        shuffled = (
            blocks.union(markers)
            .repartitionById(n_tasks, "route")
            .sortWithinPartitions("route")
        )
        return shuffled.mapInArrow(aggregate_shards, BLOCK_SCHEMA)

    def write_shard(self, shard: int, counts: Counts) -> None:
        """Write one shard's aggregated counts, which must be sorted by key hash."""
        bucket_bits = (len(counts) >> 3).bit_length()
        buckets, residues = self._split(hash_columns(counts.keys), bucket_bits)
        first_indices, codes = distinct(hash_columns(counts.values))
        arrays = [
            downcast_integers(
                lengths_to_offsets(np.bincount(buckets, minlength=1 << bucket_bits))
            ),
            residues,
            downcast_integers(codes),
            *(downcast_integers(value[first_indices]) for value in counts.values),
        ]
        names = [
            "directory",
            "residues",
            "codes",
            *(f"value_{i}" for i in range(self.width)),
        ]
        list_arrays = [
            pa.ListArray.from_arrays([0, len(array)], array) for array in arrays
        ]
        batch = pa.record_batch(list_arrays, names)
        with task_files.creating(self._path(shard)) as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write_batch(batch)

    def read_shard(self, shard: int) -> list[np.ndarray]:
        """Return zero-copy views of a shard's directory, residues, codes and value columns."""
        batch = pa.ipc.open_file(task_files.read_buffer(self._path(shard))).get_batch(0)
        return [column.values.to_numpy() for column in batch.columns]

    def reader(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up one row of values per hash, with zeros if absent."""
        cache_size = MAX_MAPPED_SHARDS if task_files.is_mounted(self.folder) else 1
        read_shard = lru_cache(cache_size)(self.read_shard)

        def look_up(hashes: np.ndarray) -> np.ndarray:
            first_indices, inverse = distinct(hashes)
            unique_hashes = hashes[first_indices]
            shard_ids = top_bits(unique_hashes, self.shard_bits)
            result = np.zeros((len(unique_hashes), self.width), np.int64)
            for run in iter_run_slices(shard_ids):
                directory, residues, codes, *values = read_shard(
                    int(shard_ids[run.start])
                )
                matched, rows = self._search(unique_hashes[run], directory, residues)
                value_indices = codes[rows].astype(np.intp)
                for column, value in zip(result[run].T, values):
                    column[matched] = value[value_indices]
            return result.take(inverse, axis=0)

        return look_up

    def _search(
        self, hashes: np.ndarray, directory: np.ndarray, stored: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search all buckets at once. Return the matched hashes' indices and shard rows."""
        buckets, residues = self._split(hashes, (len(directory) - 1).bit_length() - 1)
        rows = directory[buckets].astype(np.intp)
        ends = directory[buckets + 1]
        for bit in reversed(range(int((ends - rows).max()).bit_length())):
            probe = rows + ((1 << bit) - 1)
            rows += ((probe < ends) & (stored.take(probe, mode="clip") < residues)) * (
                1 << bit
            )
        in_bounds = np.flatnonzero(rows < ends)
        matched = in_bounds[stored[rows[in_bounds]] == residues[in_bounds]]
        return matched, rows[matched]

    def _split(
        self, hashes: np.ndarray, bucket_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        suffixes = hashes << np.uint64(self.shard_bits)
        residues = (
            suffixes << np.uint64(bucket_bits) >> np.uint64(64 - self.residue_bits)
        )
        return top_bits(suffixes, bucket_bits), residues.astype(
            f"u{self.residue_bits // 8}"
        )

    def _path(self, shard: int) -> str:
        return f"{self.folder}/{shard:06}.arrow"
