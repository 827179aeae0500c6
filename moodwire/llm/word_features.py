"""Feature extraction for text classification: whole words and bags of character n-grams."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from moodwire.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_RATIO_64,
    Words,
    to_binary_array,
    distinct,
    sliding_uint64_view,
    flatten_bytes,
    hash_columns,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    stable_argsort,
    text_slices,
)

SEPARATORS = bytes(range(33)) + string.punctuation.encode()
# Character n-gram lengths in bytes. Words are padded with a space on each side.
GRAM_BYTES = range(3, 9)
# Minimum G statistic and class rate ratio for a feature to be considered discriminative.
LEAST_SIGNIFICANCE, LEAST_RATIO = 18.0, 4.0
# Maximum number of features selected from the words, and from each batch of n-grams.
MAX_DISCRIMINATIVE_FEATURES = 1 << 12
STRIPES, COMMON_WORDS = 7, 128
FILTER_BITS = 18


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded texts: ``numbers`` holds the word ids and ``bounds`` the text offsets."""

    numbers: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts on whitespace and ASCII punctuation."""
        chunks = [cls._of_slice(chunk) for chunk in text_slices(texts)] or [
            cls._of_slice(texts)
        ]
        if len(chunks) == 1:
            return chunks[0]
        hashes = np.concatenate([chunk.hashes for chunk in chunks])
        first_idx, word_ids = distinct(hashes)
        offsets, word_ids = lengths_to_offsets(
            [len(chunk.hashes) for chunk in chunks]
        ), word_ids.astype(np.int32)
        return cls(
            np.concatenate(
                [
                    word_ids[offset:][chunk.numbers]
                    for offset, chunk in zip(offsets, chunks)
                ]
            ),
            lengths_to_offsets(
                np.concatenate([np.diff(chunk.bounds) for chunk in chunks])
            ),
            hashes[first_idx],
            pa.concat_arrays([chunk.spellings for chunk in chunks]).take(first_idx),
        )

    @classmethod
    def _of_slice(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts, SEPARATORS)
        hashes = words.hashes()
        first_idx, word_ids = distinct(hashes)
        lengths = words.lengths[first_idx] + 2
        padded = words.data[concat_ranges(words.starts[first_idx] - 1, lengths)]
        offsets = lengths_to_offsets(lengths)
        padded[offsets[:-1]] = padded[offsets[1:] - 1] = ord(" ")
        spellings = to_binary_array(padded, offsets)
        return cls(
            word_ids.astype(np.int32), words.bounds, hashes[first_idx], spellings
        )

    def grams(self, num_stripes: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (n-gram keys, word ids) for the distinct words.

        Identical n-grams are always in the same batch. Increase ``num_stripes`` for smaller batches.
        """
        word_bytes, offsets = flatten_bytes(self.spellings)
        windows = sliding_uint64_view(word_bytes)
        byte_word_ids = np.repeat(
            np.arange(len(self.hashes), dtype=np.int32), np.diff(offsets)
        )
        for stripe in range(num_stripes):
            starts = np.flatnonzero(word_bytes % num_stripes == stripe)
            keys = windows[starts]
            word_ids = byte_word_ids[starts]
            remaining_bytes = np.minimum(offsets[1:][word_ids] - starts, 8).astype(
                np.uint8
            )
            for length in GRAM_BYTES:
                in_bounds = remaining_bytes >= length
                yield keys[in_bounds] & BYTE_MASKS[length], word_ids[in_bounds]


@dataclass(frozen=True)
class Vocabulary:
    """Sorted feature keys, each with the log ratio of its rates in the two classes."""

    keys: np.ndarray
    evidence: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input indices and feature ids of the keys found in the vocabulary."""
        candidate_idx = np.flatnonzero(self._filter.take(_hash_to_slots(keys)))
        feature_ids = np.searchsorted(self.keys, keys[candidate_idx])
        is_match = self.keys.take(feature_ids, mode="clip") == keys[candidate_idx]
        return candidate_idx[is_match], feature_ids[is_match]

    @cached_property
    def _filter(self) -> np.ndarray:
        return np.bincount(_hash_to_slots(self.keys), minlength=1 << FILTER_BITS) > 0


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * GOLDEN_RATIO_64 >> np.uint64(64 - FILTER_BITS)).view(np.int64)


@dataclass(frozen=True)
class Bags:
    """The feature ids of each distinct word, for a single vocabulary."""

    features: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_words(cls, tokens: Tokens, vocabulary: Vocabulary) -> "Bags":
        """Build bags of whole-word features."""
        word_ids, feature_ids = vocabulary.find(tokens.hashes)
        return cls(
            feature_ids,
            lengths_to_offsets(np.bincount(word_ids, minlength=len(tokens.hashes))),
        )

    @classmethod
    def of_grams(cls, tokens: Tokens, vocabulary: Vocabulary) -> "Bags":
        """Build bags of character n-gram features."""
        matches = []
        for keys, word_ids in tokens.grams():
            match_idx, feature_ids = vocabulary.find(keys)
            matches.append((word_ids[match_idx], feature_ids))
        word_ids, feature_ids = map(np.concatenate, zip(*matches))
        counts = np.bincount(word_ids, minlength=len(tokens.hashes))
        return cls(feature_ids[stable_argsort(word_ids)], lengths_to_offsets(counts))

    def pairs(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices into ``word_ids``, feature ids) for all features of the given words."""
        counts = self.bounds[word_ids + 1] - self.bounds[word_ids]
        row_idx = np.repeat(np.arange(len(word_ids)), counts)
        return row_idx, self.features[concat_ranges(self.bounds[word_ids], counts)]

    def sums(self, vectors: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Sum the feature vectors of each word."""
        row_idx, feature_ids = self.pairs(word_ids)
        sums = np.zeros((len(word_ids), *vectors.shape[1:]), vectors.dtype)
        np.add.at(sums, row_idx, vectors[feature_ids])
        return sums


def build_vocabularies(
    tokens: Tokens, labels: np.ndarray
) -> tuple[Vocabulary, Vocabulary]:
    """Build vocabularies of discriminative words and n-grams, plus common words for context.

    Including every rare word would make the network overfit its training texts.
    """
    counts = np.stack(
        [
            _count_independent_occurrences(tokens, labels == label)
            for label in (False, True)
        ]
    )
    class_priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    common_ids = np.argsort(-counts.sum(axis=0), kind="stable")[:COMMON_WORDS]
    selected, log_ratios = _select_discriminative_features(
        counts, class_priors, also=common_ids
    )
    word_vocabulary = Vocabulary(tokens.hashes[selected], log_ratios)
    ngram_batches = []
    for keys, word_ids in tokens.grams(STRIPES):
        first_idx, ngram_ids = distinct(mix64(keys))
        ngram_counts = np.stack(
            [np.bincount(ngram_ids, row[word_ids]) for row in counts]
        )
        selected, log_ratios = _select_discriminative_features(
            ngram_counts, class_priors, also=common_ids[:0]
        )
        ngram_batches.append((keys[first_idx[selected]], log_ratios))
    keys, log_ratios = map(np.concatenate, zip(*ngram_batches))
    return word_vocabulary, Vocabulary(np.sort(keys), log_ratios[np.argsort(keys)])


def _count_independent_occurrences(tokens: Tokens, text_mask: np.ndarray) -> np.ndarray:
    """Count words in the selected texts, at most once per trigram context and once per text.

    This keeps duplicated text from inflating the counts.
    """
    lengths = np.diff(tokens.bounds)
    word_ids = tokens.numbers[np.repeat(text_mask, lengths)]
    text_ids = np.repeat(np.flatnonzero(text_mask).astype(np.int32), lengths[text_mask])
    unique_idx = distinct(
        hash_columns(np.roll(word_ids, shift) for shift in (1, 0, -1))
    )[0]
    unique_idx = unique_idx[
        distinct(hash_columns([text_ids[unique_idx], word_ids[unique_idx]]))[0]
    ]
    return np.bincount(word_ids[unique_idx], minlength=len(tokens.hashes))


def _select_discriminative_features(
    counts: np.ndarray, class_priors: np.ndarray, also: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features that a G-test finds overrepresented in class 1, plus those in ``also``."""
    candidates = np.flatnonzero(
        -2 * np.log(class_priors[1]) * counts[1] >= LEAST_SIGNIFICANCE
    )
    observed = counts[:, candidates]
    expected = class_priors * observed.sum(axis=0)
    g_statistic = 2 * (observed * np.log(np.maximum(observed, 1e-9) / expected)).sum(
        axis=0
    )
    negative_rate, positive_rate = observed / class_priors + 1
    ratio = positive_rate / negative_rate
    significant = np.flatnonzero(
        (g_statistic >= LEAST_SIGNIFICANCE) & (ratio >= LEAST_RATIO)
    )
    significant = significant[
        np.argsort(-g_statistic[significant], kind="stable")[
            :MAX_DISCRIMINATIVE_FEATURES
        ]
    ]
    selected = np.union1d(candidates[significant], also)
    log_ratios = np.zeros(len(selected), np.float32)
    log_ratios[np.searchsorted(selected, candidates[significant])] = np.log(
        ratio[significant]
    )
    return selected, log_ratios
