import math
from collections import Counter, defaultdict

import pytest

from moodwire.llm import hash_tables
from moodwire.llm.kneser_ney import (
    NgramModel,
    estimate_discounts,
    score_texts,
    train_ngram_model,
)
from moodwire.llm.queries import language_model_scores
from moodwire.session import session_settings
from tests.llm.corpus import documents, stored, text

START, END = object(), object()


def tokens(content):
    return [*(content or "").encode().lower().split(), END]


class ReferenceKneserNey:
    """Recursive reference implementation of modified Kneser-Ney smoothing over token tuples."""

    def __init__(self, texts, order):
        raw_counts = Counter()
        for sequence in ((START, *tokens(content)) for content in texts):
            for end in range(2, len(sequence) + 1):
                raw_counts.update(
                    sequence[start:end] for start in range(max(0, end - order), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.order = order
        self.followers = defaultdict(dict)
        counts_of_counts = Counter()
        for ngram, count in raw_counts.items():
            count = (
                count
                if len(ngram) == order or ngram[0] is START
                else continuation_counts[ngram]
            )
            self.followers[ngram[:-1]][ngram[-1]] = count
            counts_of_counts[len(ngram), count] += 1
        self.discounts = [
            [
                0,
                *estimate_discounts(
                    *(counts_of_counts[length, count] for count in (1, 2, 3, 4))
                ),
            ]
            for length in range(1, order + 1)
        ]
        self.sums = {
            context: (
                sum(counts.values()),
                sum(self.cut(context, n) for n in counts.values()),
            )
            for context, counts in self.followers.items()
        }

    def cut(self, context, count):
        return self.discounts[len(context)][min(count, 3)]

    def chance(self, context, token):
        lower_order_prob = (
            self.chance(context[1:], token)
            if context
            else 1 / (len(self.followers[()]) + 1)
        )
        if context not in self.sums:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[context].get(token, 0),
            self.sums[context],
        )
        return (
            count - self.cut(context, count) + discount_mass * lower_order_prob
        ) / total

    def score(self, content):
        sequence = (START, *tokens(content))
        return sum(
            math.log10(
                self.chance(sequence[max(0, i - self.order + 1) : i], sequence[i])
            )
            for i in range(1, len(sequence))
        )


TRAINING = [None, "", " \t", "A b a\nB a b", "A b a\nB a b", "x" * 50_000, "so " * 300]
TRAINING += [text(400, seed) for seed in range(20)] + [
    text(90, 3),
    text(60, 3),
    text(30, 3),
]
UNSEEN = ["never seen", text(200, 99), "b a b", text(30_000, 5)]


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_discounts(100, 50, 30, 15) == pytest.approx([0.5, 1.1, 2.0])
    assert (
        estimate_discounts(100, 0, 30, 15)
        == estimate_discounts(1, 1, 90, 1)
        == [0.5, 1, 1.5]
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNey(TRAINING, 3)
    for context in [(START,), (b"a", b"b"), (b"so", b"so"), (b"new", b"a")]:
        probabilities = [
            model.chance(context, token) for token in [*model.followers[()], "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_model(spark, folder, order):
    train_df = documents(spark, enumerate(TRAINING))
    train_ngram_model(train_df, order, folder, keys_per_shard=2000)
    docs = documents(spark, enumerate(TRAINING + UNSEEN), extra=["score", "scores"])
    reference = ReferenceKneserNey(TRAINING, order)
    rows = score_texts(docs, NgramModel.load(spark, folder)).collect()
    assert len(rows) == len(TRAINING + UNSEEN)
    for row in rows:
        assert row.score == pytest.approx(reference.score(row.text))
        assert row.perplexity == pytest.approx(
            10 ** (-row.score / len(tokens(row.text)))
        )
        assert row.scores == "mine"


def test_multi_stage_shard_fan_out_matches_reference_model(spark):
    train_df = documents(spark, enumerate(TRAINING))
    with session_settings(spark, {hash_tables.FAN_OUT_BITS.setting: "1"}):
        model = train_ngram_model(train_df, 2, keys_per_shard=2000)
    assert model.ngram_bits == 3
    (row,) = score_texts(documents(spark, [(1, UNSEEN[1])]), model).collect()
    assert row.score == pytest.approx(ReferenceKneserNey(TRAINING, 2).score(UNSEEN[1]))


def test_empty_model_assigns_zero_log_probability(spark):
    model = train_ngram_model(documents(spark, []))
    (row,) = score_texts(documents(spark, [(None, "a b")]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)
    assert score_texts(documents(spark, []), model).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_tables):
    tokens_by_doc = {
        row["doc_id"]: tokens(row["text"]) for row in stored(medium_tables, "documents")
    }
    rows = language_model_scores(spark, medium_tables).collect()
    counts = Counter(
        token for row in rows if not row.held_out for token in tokens_by_doc[row.doc_id]
    )
    smoothed_total = counts.total() + (len(counts) + 1) / 2
    assert len(rows) == len(tokens_by_doc)
    for row in rows:
        frequencies = [counts[token] for token in tokens_by_doc[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies)
        )
    assert {row.train_tokens for row in rows} == {counts.total()}
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
