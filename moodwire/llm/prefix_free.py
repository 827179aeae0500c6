"""Suffix sorting for highly repetitive strings using prefix-free parsing.

Based on Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). A trigger is a window
whose rolling hash is 0. Each phrase spans from one trigger through the next, so no phrase suffix
longer than a trigger is a proper prefix of another. Two suffixes can therefore be compared by the
suffixes of their first phrases, with ties broken by the rest of their parses. Only the distinct
phrases and the parse need sorting, and both are small when the input is repetitive.
"""

from dataclasses import dataclass

import numpy as np

from moodwire.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    to_binary_array,
    mark_run_starts,
    sliding_uint64_view,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
)

TRIGGER_BYTES = 4
# On average, one in 2^TRIGGER_BITS windows is a trigger.
TRIGGER_BITS = 4


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the inverse suffix array of concatenated strings delimited by ``offsets``.

    Suffixes end at string boundaries. Ranks start at 1, and equal suffixes share a rank. Uses
    prefix doubling, skipping suffixes whose rank is already final.
    """
    size = len(symbols)
    bits = (int(symbols.max(initial=0)) + 1).bit_length()
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(size)
    prefix_length = max(1, (64 - size.bit_length()) // bits)
    padded = np.concatenate(
        (symbols.astype(np.int64) + 1, np.zeros(prefix_length, np.int64))
    )
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys <<= bits
        keys |= padded[shift : shift + size] * (suffix_lengths > shift)
    ranks = np.ones(size, np.int64)
    active = np.arange(size)
    while len(active):
        order = stable_argsort(keys)
        active, is_run_start, indices = (
            active[order],
            mark_run_starts(keys[order]),
            np.arange(len(active)),
        )
        old_ranks = ranks[active]
        tie_start = np.maximum.accumulate(indices * mark_run_starts(old_ranks))
        ranks[active] = (
            old_ranks + np.maximum.accumulate(indices * is_run_start) - tie_start
        )
        is_unique = is_run_start & np.append(is_run_start[1:], True)
        active = active[~is_unique & (suffix_lengths[active] >= prefix_length)]
        next_ranks = ranks.take(active + prefix_length, mode="clip") * (
            suffix_lengths[active] > prefix_length
        )
        keys = ranks[active] * (size + 1) + next_ranks
        prefix_length *= 2
    return ranks


@dataclass(frozen=True)
class Parsing:
    """Strings encoded as a phrase dictionary and a parse (the sequence of phrase ids)."""

    dictionary: np.ndarray
    entry_bounds: np.ndarray
    parse: np.ndarray
    parse_bounds: np.ndarray
    phrase_bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> "Parsing":
        """Parse concatenated, non-empty byte strings delimited by ``offsets``."""
        hashes = (
            sliding_uint64_view(data) & BYTE_MASKS[TRIGGER_BYTES]
        ) * GOLDEN_RATIO_64
        is_start = hashes >> np.uint64(64 - TRIGGER_BITS) == 0
        for shift in range(1, TRIGGER_BYTES):
            is_start[np.maximum(offsets - shift, 0)] = False
        is_start[offsets] = True
        phrase_bounds = np.flatnonzero(is_start)
        parse_bounds = np.searchsorted(phrase_bounds, offsets)
        lengths = np.diff(phrase_bounds) + TRIGGER_BYTES
        lengths[parse_bounds[1:] - 1] -= TRIGGER_BYTES
        phrases = to_binary_array(
            data[concat_ranges(phrase_bounds[:-1], lengths)],
            lengths_to_offsets(lengths),
        )
        encoded = phrases.dictionary_encode()
        parse = encoded.indices.to_numpy()
        return cls(
            *flatten_bytes(encoded.dictionary), parse, parse_bounds, phrase_bounds
        )

    def sorted_suffixes(self, positions: np.ndarray) -> np.ndarray:
        """Stably sort ``positions`` by the suffix starting at each position."""
        dictionary_ranks = suffix_ranks(self.dictionary, self.entry_bounds)
        entry_starts = self.entry_bounds[self.parse]
        next_parse_ranks = np.roll(
            suffix_ranks(dictionary_ranks[entry_starts], self.parse_bounds), -1
        )
        next_parse_ranks[self.parse_bounds[1:] - 1] = 0
        phrases = np.repeat(np.arange(len(self.parse)), np.diff(self.phrase_bounds))[
            positions
        ]
        phrase_suffix_ranks = dictionary_ranks[
            entry_starts[phrases] + positions - self.phrase_bounds[phrases]
        ]
        return positions[
            stable_argsort(
                phrase_suffix_ranks * (len(self.parse) + 1) + next_parse_ranks[phrases]
            )
        ]


def find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> np.ndarray:
    """Return the first position of each distinct substring of ``length`` >= 8 bytes, ascending."""
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    sorted_starts = Parsing.of(data, offsets).sorted_suffixes(starts)
    windows = np.ascontiguousarray(sliding_uint64_view(data))
    duplicates = np.arange(1, len(sorted_starts))
    for shift in (length - 8, *range(0, length - 8, 8)):
        shifted = windows[shift:]
        duplicates = duplicates[
            shifted[sorted_starts[duplicates]] == shifted[sorted_starts[duplicates - 1]]
        ]
    run_starts = np.delete(np.arange(len(sorted_starts)), duplicates)
    return np.sort(np.minimum.reduceat(sorted_starts, run_starts))
