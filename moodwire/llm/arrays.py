"""Array helpers for work inside tasks: ragged arrays, hashing, and words of Arrow texts."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
WHITE_SPACE = b" \t\n\x0b\x0c\r"
# Odd multipliers with well-spread bits: the golden ratio, and those of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# BYTE_MASKS[n] keeps the first n of eight bytes.
BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Longer spans are rare among words, and are hashed one by one.
SHORT_SPAN = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each row of some equally long integer columns."""
    state = GOLDEN_RATIO_64
    for column in columns:
        state = mix64(state + column.astype(np.uint64, copy=False))
    return state


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Give the bounds of runs of these lengths that are laid end to end."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length)."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each row that differs from the one before."""
    marks = np.zeros(len(columns[0]), bool)
    marks[:1] = True
    for column in columns:
        marks[1:] |= column[1:] != column[:-1]
    return marks


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Do a stable ``argsort`` of non-negative integers.

    Sorting values is several times faster than sorting indices, so each index rides in the low
    bits of its key. Keys too wide for that come out nearly sorted, and are then put right.
    """
    index_bits = len(keys).bit_length()
    dropped = max(0, int(keys.max(initial=0)).bit_length() + index_bits - 64)
    packed = keys.astype(np.uint64, copy=False) >> np.uint64(dropped)
    packed <<= np.uint64(index_bits)
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= np.uint64((1 << index_bits) - 1)
    order = packed.view(np.int64)
    if dropped:
        nearly = keys[order]
        if (nearly[1:] < nearly[:-1]).any():
            return order[np.argsort(nearly, kind="stable")]
    return order


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Give the first row of each distinct key, in key order, and each row's place among those."""
    order = stable_argsort(keys)
    new = mark_run_starts(keys[order])
    places = np.empty(len(keys), np.int64)
    places[order] = np.cumsum(new) - 1
    return order[new], places


def downcast_integers(values: np.ndarray) -> np.ndarray:
    """Hold non-negative integers in the smallest type that fits them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def iter_run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """Cut rows into runs of equal ones."""
    bounds = [*np.flatnonzero(mark_run_starts(*columns)).tolist(), len(columns[0])]
    return map(slice, bounds, bounds[1:])


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs that outweigh the limit by less than their last row."""
    return iter_run_slices(lengths_to_offsets(weights)[:-1] // limit)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut texts into runs of about ``limit`` bytes, so that work arrays stay small.

    A null becomes an empty text, and no text is cut.
    """
    for part in bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 16, limit
    ):
        yield texts[part].fill_null("")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View strings or binaries without nulls as their bytes end to end, and each one's bounds."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Give each run of values, between neighbouring bounds, as one binary."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each position, and the end, as the number that its next eight bytes spell."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Cut batches that are sorted by integer keys anew, so that no key spans two tables."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(
            mark_run_starts(*(batch[key].to_numpy() for key in keys))
        )
        if len(starts) > 1:
            yield pa.Table.from_batches([*held, batch[: starts[-1]]]).combine_chunks()
            held = [batch[starts[-1] :]]
        elif len(starts):
            same = all(
                part[key][0] == batch[key][0] for part in held[:1] for key in keys
            )
            if not same:
                yield pa.Table.from_batches(held).combine_chunks()
            held = [*held, batch] if same else [batch]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


@dataclass(frozen=True)
class Words:
    """The words of some texts, as spans of their bytes. ``bounds`` delimits each text's words."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Lower-case A to Z in texts without nulls, and split them at spaces and other bytes."""
        spaced = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        data, text_bounds = flatten_bytes(pc.ascii_lower(spaced))
        in_word = bytes(byte not in separators + b" " for byte in range(256))
        inside = np.frombuffer((b" " + data.tobytes()).translate(in_word), bool)
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts = np.ascontiguousarray(edges[::2])
        return cls(
            data, starts, edges[1::2] - starts, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Hash each whole word to 64 bits."""
        eights = sliding_uint64_view(self.data)
        starts = self.starts
        lengths = self.lengths
        head = eights[starts] & BYTE_MASKS[np.minimum(lengths, 8)]
        state = mix64(head + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        longer = np.flatnonzero(lengths > 8)
        for done in range(8, SHORT_SPAN, 8):
            rest = lengths[longer] - done
            part = eights[starts[longer] + done] & BYTE_MASKS[np.minimum(rest, 8)]
            state[longer] = mix64(state[longer] + part)
            longer = longer[rest > 8]
        for word in longer:
            state[word] = xxhash.xxh3_64_intdigest(
                self.data[starts[word] :][: lengths[word]]
            )
        return state
