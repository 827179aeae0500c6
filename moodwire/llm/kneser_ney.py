"""An interpolated, modified Kneser-Ney n-gram model for perplexity scoring.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling"
(1998). Spark counts the vocabulary, then the highest-order n-grams. The distinct n-grams of each
order provide the continuation counts and context totals for the next lower order. No pruning is
applied. Each order is stored as sorted hash arrays that scoring tasks memory-map, so scoring
requires no shuffle.

Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended to each text.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length

from moodwire.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    mix64,
    downcast_integers,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from moodwire.llm.frames import (
    eager_shuffle_cleanup,
    prepare_workers,
    make_temporary_aliases,
)
from moodwire.llm.hash_tables import BLOCK_SCHEMA, FAN_OUT_BITS, Counts, HashTable
from moodwire.sources import files
from moodwire.sources.workspace import compute_metric, new_folder

# Token IDs. Unknown tokens map to 0; known tokens are numbered by descending frequency.
START, FIRST_TOKEN = 1, 2
END_HASH = 0
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]
SLICE_BYTES = 3 << 20
# Estimated bytes of text per distinct token, used to size the vocabulary table.
BYTES_PER_NEW_TOKEN = 16
SCORE_SCHEMA = "n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE, perplexity DOUBLE"

Reader = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """Storage location and corpus-level statistics of an n-gram model.

    Each order's table maps an n-gram to its count: the raw count at the highest order or at the
    start of a text, otherwise the continuation count (the number of distinct preceding tokens).
    Lower-order tables also store statistics for the n-gram as a context: the total count of its
    successors and how many have counts of 1, 2 and 3+. ``empty_context`` holds the same four
    statistics for unigrams.
    """

    folder: str
    order: int
    fan_out_bits: int
    vocabulary_bits: int
    ngram_bits: int = 0
    tokens: int = 0
    distinct_tokens: int = 0
    discounts: tuple[list[float], ...] = ()
    empty_context: tuple[int, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load a model saved by ``train_ngram_model``."""
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        return cls(**{**metadata, "folder": folder})

    @property
    def vocabulary(self) -> HashTable:
        """The hash table mapping each token to its count and ID."""
        return self._table("vocabulary", self.vocabulary_bits, width=2, residue_bits=64)

    def table(self, order: int) -> HashTable:
        """Return the hash table of n-gram statistics for the given order."""
        bits = self.vocabulary_bits if order == 1 else self.ngram_bits
        return self._table(
            f"order-{order}", bits, width=1 if order == self.order else 5
        )

    def _table(self, name: str, bits: int, **layout: int) -> HashTable:
        return HashTable(
            f"{self.folder}/{name}", bits, fan_out_bits=self.fan_out_bits, **layout
        )


def train_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    text_column: str = "text",
    keys_per_shard: int = 1 << 20,
) -> NgramModel:
    """Count all texts into a new shared folder, by default one below ``spark.checkpoint.dir``.

    A null text is an empty one, which gives just its end mark. Repeated rows all count. Without
    rows, the model knows no token and gives every text the probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(col(text_column).cast("string").alias("text"))
    folder = folder or new_folder(spark, "ngram-model")
    if files.list_names(spark, folder):
        raise ValueError(f"{folder} is not empty")
    vocabulary_capacity = (
        compute_metric(texts, F.sum(octet_length("text"))) // BYTES_PER_NEW_TOKEN
    )
    vocabulary_bits = HashTable.bits_for(vocabulary_capacity, keys_per_shard)
    model = NgramModel(folder, order, FAN_OUT_BITS.of(spark), vocabulary_bits)
    with eager_shuffle_cleanup(spark):
        blocks = texts.mapInArrow(partial(_count_tokens, model), BLOCK_SCHEMA)
        model.vocabulary.gather(blocks, partial(_store_tokens, model)).count()
        num_tokens, *counts_of_counts = _compute_count_stats(spark, model.vocabulary)
        ngram_bits = HashTable.bits_for(num_tokens, keys_per_shard)
        model = replace(
            model,
            ngram_bits=ngram_bits,
            tokens=num_tokens,
            distinct_tokens=sum(counts_of_counts),
        )
        blocks = texts.mapInArrow(partial(_count_ngrams, model), BLOCK_SCHEMA)
        for length in range(order, 0, -1):
            blocks = model.table(length).gather(
                blocks, partial(_store_ngrams, model, length)
            )
        blocks.count()
    count_stats = [
        _compute_count_stats(spark, model.table(length))
        for length in range(1, order + 1)
    ]
    total, n1, n2, *n3_plus = count_stats[0]
    model = replace(
        model,
        discounts=tuple(estimate_discounts(*stats[1:5]) for stats in count_stats),
        empty_context=(total, n1, n2, sum(n3_plus)),
    )
    files.write_text(spark, f"{folder}/model.json", json.dumps(asdict(model)))
    return model


def score_texts(
    docs: DataFrame, model: NgramModel, text_column: str = "text"
) -> DataFrame:
    """Add each text's total log10 probability as ``score`` and its per-token ``perplexity``.

    Also adds ``n_tokens``, ``n_known`` and ``base_score``, the log10 probability under a unigram
    baseline with add-0.5 smoothing, which the model should outperform. All out-of-vocabulary tokens
    share one extra vocabulary entry. Null texts are treated as empty. Rows are scored
    independently, and existing columns with the same names as the outputs are replaced.
    """
    prepare_workers(docs.sparkSession)
    score_columns = [column.split()[0] for column in SCORE_SCHEMA.split(", ")]

    @arrow_udf(SCORE_SCHEMA)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = [model.table(length).reader() for length in range(1, model.order + 1)]
        vocabulary = model.vocabulary.reader()
        for texts in batches:
            for chunk in text_slices(texts, SLICE_BYTES):
                yield pa.StructArray.from_arrays(
                    _score(model, vocabulary, tables, chunk), score_columns
                )

    aliased_columns, restored_columns = make_temporary_aliases(
        docs, replaced=score_columns
    )
    scored = docs.select(
        *aliased_columns, score_batches(col(text_column).cast("string")).alias("scores")
    )
    return scored.select(*restored_columns, "scores.*")


def estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate an order's three discounts from the number of n-grams with counts 1 through 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes and the token count per text, including end tokens."""
    words = Words.of(texts)
    return np.insert(words.hashes(), words.bounds[1:], END_HASH), words.counts + 1


def _pad_sequences(
    token_ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start tokens. Return the sequence and its non-padding positions."""
    positions = concat_ranges(
        lengths_to_offsets(lengths + order - 1)[:-1] + order - 1, lengths
    )
    sequence = np.full(positions[-1] + 1, START, np.uint64)
    sequence[positions] = token_ids
    return sequence, positions


def _count_tokens(
    model: NgramModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def count_chunk_tokens(texts: pa.Array) -> Counts:
        hashes, counts = np.unique(_tokens(texts)[0], return_counts=True)
        return Counts([hashes], [counts])

    chunks = (chunk for batch in batches for chunk in text_slices(batch["text"]))
    return model.vocabulary.routed(map(count_chunk_tokens, chunks))


def _store_tokens(
    model: NgramModel, shard: int, totals: Counts
) -> list[pa.RecordBatch]:
    """Write a vocabulary shard, assigning IDs by descending frequency so n-grams compress well."""
    (counts,) = totals.values
    ranks = np.argsort(np.argsort(-counts.astype(np.int64), kind="stable"))
    token_ids = FIRST_TOKEN + ranks * model.vocabulary.shards + shard
    model.vocabulary.write_shard(shard, Counts(totals.keys, [counts, token_ids]))
    return []


def _count_ngrams(
    model: NgramModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = model.vocabulary.reader()

    def extract_ngrams(texts: pa.Array) -> Counts:
        hashes, lengths = _tokens(texts)
        sequence, positions = _pad_sequences(
            vocabulary(mix64(hashes + GOLDEN_RATIO_64))[:, 1], lengths, model.order
        )
        sequence = downcast_integers(sequence)
        ngrams = [
            sequence[positions - offset] for offset in reversed(range(model.order))
        ]
        return Counts(ngrams, [np.ones(len(positions), np.uint8)])

    chunks = (
        chunk for batch in batches for chunk in text_slices(batch["text"], SLICE_BYTES)
    )
    return model.table(model.order).routed(map(extract_ngrams, chunks))


def _store_ngrams(
    model: NgramModel, length: int, shard: int, totals: Counts
) -> Iterable[pa.RecordBatch]:
    """Write an n-gram shard and return its partial counts for the next lower order."""
    if length == 1:
        model.table(1).write_shard(shard, totals)
        return []
    # An n-gram with two start tokens is just a padded shorter n-gram, which gets its raw count.
    model.table(length).write_shard(shard, totals.take(totals.keys[1] != START))
    observed = Counts(totals.keys, totals.values[:1]).take(totals.values[0] > 0)
    is_full_length = observed.keys[1] != START
    zeros = np.zeros(len(observed), np.uint8)
    suffixes = Counts(
        observed.keys[1:],
        [np.where(is_full_length, 1, observed.values[0]), *[zeros] * 4],
    )
    observed = observed.take(is_full_length)
    (count,) = observed.values
    count_indicators = [
        mask.view(np.uint8) for mask in (count == 1, count == 2, count > 2)
    ]
    contexts = Counts(
        observed.keys[:-1], [zeros[is_full_length], count, *count_indicators]
    )
    return model.table(length - 1).routed([suffixes, contexts])


def _compute_count_stats(spark: SparkSession, table: HashTable) -> list[int]:
    """Return a table's total count and the number of entries with counts of 1, 2, 3, 4 and 5+."""

    def compute_shard_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            _, _, codes, counts, *_ = table.read_shard(shard)
            frequencies, capped = np.bincount(codes, minlength=len(counts)), np.minimum(
                counts, 5
            )
            stats = [
                frequencies @ counts.astype(np.int64),
                *(frequencies @ (capped == n) for n in range(1, 6)),
            ]
            yield pa.record_batch({"kind": range(6), "figure": stats})

    shard_stats = spark.range(table.shards).mapInArrow(
        compute_shard_stats, "kind BIGINT, figure BIGINT"
    )
    return [
        value
        for _, value in sorted(shard_stats.groupBy("kind").sum("figure").collect())
    ]


def _score(
    model: NgramModel, vocabulary: Reader, tables: list[Reader], texts: pa.Array
) -> list[np.ndarray]:
    hashes, lengths = _tokens(texts)
    token_counts, token_ids = vocabulary(mix64(hashes + GOLDEN_RATIO_64)).T
    sequence, positions = _pad_sequences(token_ids, lengths, model.order)
    probs = np.full(len(positions), 1 / (model.distinct_tokens + 1))
    context_stats, ngram_hashes = np.array([model.empty_context]), np.full(
        len(sequence), GOLDEN_RATIO_64
    )
    for lookup, discounts in zip(tables, model.discounts):
        ngram_hashes = mix64(np.roll(ngram_hashes, 1) + sequence)
        ngram_stats = lookup(ngram_hashes)
        count = ngram_stats[positions, 0]
        total = context_stats[:, 0]
        discounted_count = count - np.array([0.0, *discounts])[np.minimum(count, 3)]
        backoff_mass = sum(
            discount * n for discount, n in zip(discounts, context_stats[:, 1:].T)
        )
        probs = np.where(
            total > 0,
            (discounted_count + backoff_mass * probs) / np.maximum(total, 1),
            probs,
        )
        context_stats = ngram_stats.take(positions - 1, axis=0)[:, 1:]
    unigram_probs = (token_counts + 0.5) / (
        model.tokens + 0.5 * (model.distinct_tokens + 1)
    )
    token_metrics = (
        (token_counts > 0).astype(np.int64),
        np.log10(unigram_probs),
        np.log10(probs),
    )
    offsets = lengths_to_offsets(lengths)[:-1]
    n_known, base_score, score = (
        np.add.reduceat(values, offsets) for values in token_metrics
    )
    return [lengths, n_known, base_score, score, 10 ** (-score / lengths)]
