"""Text shingling and SetSketch similarity estimation.

Based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). A register
encodes the minimum of a set's exponentially distributed hash values, quantized to a power of
``BASE``. The element-wise maximum of two sketches is the sketch of the union, and the probability
that two registers match is at least the Jaccard similarity.
"""

import math

import numpy as np
import pyarrow as pa

from moodwire.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    mark_run_starts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# With a base this close to 1, registers of unrelated sets collide only about 1 time in 4,000.
BASE = 1.001
# Exponential distribution rate, chosen so registers fit 16 bits for set sizes from 1 to billions.
RATE = 32.0
# False negative probability for a pair at the threshold, per filter before the exact check.
MISS_PROBABILITY = 1e-6
SIMILARITY_GRID = np.linspace(0, 1, 51)[:, None]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

    A text with fewer than ``width`` words has one shingle, and a text without words has none.
    """
    words = Words.of(texts)
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = mark_run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Return a row of 16-bit registers per set of well-mixed hashes, all zero for an empty set."""
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    seeds = (elements >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers = mix64(
        np.arange(num_registers, dtype=np.uint64) + GOLDEN_RATIO_64
    ).astype(np.uint32) | np.uint32(1)
    min_hashes = np.empty((num_registers, len(non_empty)), np.uint32)
    hashes = np.empty_like(seeds)
    for register, multiplier in enumerate(multipliers):
        np.minimum.reduceat(
            np.multiply(seeds, multiplier, out=hashes), starts, out=min_hashes[register]
        )
    exponential = -np.log1p(min_hashes.T / -float(1 << 32)) / RATE
    sketches = np.zeros((len(offsets) - 1, num_registers), np.uint16)
    sketches[non_empty] = np.floor(1 - np.log(exponential) / math.log(BASE))
    return sketches


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def choose_band_width(num_registers: int, threshold: float) -> int:
    """Choose the widest LSH band for which a pair at the threshold almost certainly collides."""
    widths = range(1, num_registers + 1)
    valid_widths = (
        n
        for n in widths
        if (1 - threshold**n) ** (num_registers // n) <= MISS_PROBABILITY
    )
    return max(valid_widths, default=1)


def log_likelihood(
    similarity: np.ndarray | float,
    num_greater: np.ndarray,
    num_less: np.ndarray,
    num_equal: np.ndarray,
    size_fraction: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood of a similarity given two sketches' register comparison counts.

    ``size_fraction`` is the first set's size divided by the sum of both sizes.
    """

    def probability_greater(fraction: np.ndarray) -> np.ndarray:
        exclusive = np.maximum(fraction - (1 - fraction) * similarity, 1e-12)
        return -np.log1p(-exclusive * (BASE - 1) / BASE) / math.log(BASE)

    p_greater = probability_greater(size_fraction)
    p_less = probability_greater(1 - size_fraction)
    p_equal = np.maximum(1 - p_greater - p_less, 1e-12)
    return (
        num_greater * np.log(p_greater)
        + num_less * np.log(p_less)
        + num_equal * np.log(p_equal)
    )


def estimate_similarities(
    sketch: np.ndarray,
    size: int,
    other_sketches: np.ndarray,
    other_sizes: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood similarity to each other set, and a mask of possible matches.

    A pair is rejected only if ``threshold`` is ``1 / MISS_PROBABILITY`` times less likely than a
    lower similarity.
    """
    num_greater = (sketch > other_sketches).sum(axis=1)
    num_less = (sketch < other_sketches).sum(axis=1)
    observed = (
        num_greater,
        num_less,
        len(sketch) - num_greater - num_less,
        size / (size + other_sizes),
    )
    grid = SIMILARITY_GRID * (
        np.minimum(size, other_sizes) / np.maximum(size, other_sizes)
    )
    log_likelihoods = log_likelihood(grid, *observed)
    estimate = grid[log_likelihoods.argmax(axis=0), np.arange(len(other_sizes))]
    log_ratio = log_likelihood(threshold, *observed) - log_likelihoods.max(axis=0)
    return estimate, (estimate >= threshold) | (log_ratio >= math.log(MISS_PROBABILITY))
