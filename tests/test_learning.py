"""Test trained models against closed-form solutions, Python references and held-out data."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from math import prod
from random import Random

import numpy as np
import pytest

from moodwire.learning import (
    cross_validation,
    evaluation,
    lexicon_weights,
    popularity,
    themes,
)
from moodwire.learning.dirichlet import expected_counts, predict_topic
from moodwire.learning.sentence_model import (
    LearnedScorer,
    train_and_test,
    train_sentence_classifier,
    train_sentence_model,
)
from moodwire.limits import FITTED_WORDS
from moodwire.session import session_settings
from moodwire.streaming.scoring import stream_learned_scoring
from tests.support import by_hand
from tests.support.rows import (
    LEXICON,
    SENTIMENT_TEXTS,
    post,
    stored,
    table,
    collect_tuples,
)

CLASSES = range(5)


def read_valid_labeled_sentences(data_dir):
    rows = stored(data_dir, "labeled_sentences")
    return [
        (row["sentence_id"], by_hand.live_text(row["text"]), row["label"])
        for row in rows
        if row["text"] is not None and row["label"] in CLASSES
    ]


def read_lexicon_weights(data_dir):
    return {row["word"]: row["weight"] for row in stored(data_dir, "lexicon")}


def fit_naive_bayes(train_rows, smoothing):
    """Fit multinomial naive Bayes using exact fractions and return a prediction function."""
    class_counts = Counter()
    word_counts = defaultdict(Counter)
    for _, text, label in train_rows:
        class_counts[label] += 1
        word_counts[label].update(by_hand.tokens(text))
    vocabulary = set().union(*word_counts.values())

    def unnormalized_posterior(words, label):
        total = word_counts[label].total() + smoothing * len(vocabulary)
        factors = (
            Fraction(word_counts[label][w] + smoothing, total) ** n
            for w, n in words.items()
        )
        return class_counts[label] * prod(factors)

    def predict(text):
        words = Counter(word for word in by_hand.tokens(text) if word in vocabulary)
        return max(CLASSES, key=lambda label: unnormalized_posterior(words, label))

    return predict


def fit_ridge_weights(examples):
    doc_freq = Counter(
        word for _, text, _ in examples for word in set(by_hand.tokens(text))
    )
    word_index = {
        word: n for n, word in enumerate(w for w, freq in doc_freq.items() if freq >= 5)
    }
    x = np.zeros((len(examples), len(word_index)))
    for row, (_, text, _) in enumerate(examples):
        for word, sign in by_hand.signed_tokens(text):
            if word in word_index:
                x[row, word_index[word]] += sign
    targets = np.array([label - 2 for _, _, label in examples])
    weights = np.linalg.solve(x.T @ x + 10 * np.eye(len(word_index)), x.T @ targets)
    return dict(zip(word_index, weights)), doc_freq


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_cross_validation_matches_per_fold_training(spark, data_dir):
    examples = read_valid_labeled_sentences(data_dir)
    expected = []
    for smoothing in (1, 3, 10):
        for fold in range(5):
            predict = fit_naive_bayes(
                [row for row in examples if row[0] % 5 != fold], smoothing
            )
            is_correct = [
                predict(text) == label for n, text, label in examples if n % 5 == fold
            ]
            expected.append((smoothing, fold, len(is_correct), sum(is_correct)))
    assert (
        collect_tuples(cross_validation.cross_validate_classifier(spark, data_dir))
        == expected
    )


def test_fold_without_training_rows_predicts_lowest_class(spark):
    labeled_df = table(
        spark, "labeled_sentences", [(5, "a", 0), (10, "b", 3), (-5, "", 0)]
    )
    assert collect_tuples(
        cross_validation.cross_validate_smoothing(labeled_df, [1])
    ) == [(1, 0, 3, 2)]


def test_learned_weights_match_closed_form_ridge_solution(spark, data_dir):
    weights, doc_freq = fit_ridge_weights(read_valid_labeled_sentences(data_dir))
    lexicon = read_lexicon_weights(data_dir)
    actual = collect_tuples(lexicon_weights.learn_lexicon_weights(spark, data_dir))
    expected = [(word, doc_freq[word], lexicon.get(word)) for word in sorted(weights)]
    assert [row[:3] for row in actual] == expected
    assert {row[0]: row[3] for row in actual} == pytest.approx(weights, abs=0.002)


def test_blockwise_fit_converges_to_ridge_solution(spark):
    examples = [
        (n, SENTIMENT_TEXTS[n % 5].split()[0] + " so" * (n % 2), n % 5)
        for n in range(60)
    ]
    with session_settings(spark, {FITTED_WORDS.setting: "3"}):
        actual = lexicon_weights.fit_word_weights(
            table(spark, "labeled_sentences", examples)
        )
    expected, _ = fit_ridge_weights(examples)
    assert dict(collect_tuples(actual, "word", "weight")) == pytest.approx(
        expected, abs=0.002
    )


def test_corrected_shares_match_expectation_maximization(spark, awkward_tables):
    lexicon = read_lexicon_weights(awkward_tables)
    confusion = np.ones((5, 5))
    for _, text, label in read_valid_labeled_sentences(awkward_tables):
        confusion[label, by_hand.sentiment(text, lexicon)] += 1
    confusion /= confusion.sum(axis=1, keepdims=True)
    posts = by_hand.distinct_posts(stored(awkward_tables, "posts"))
    counts = Counter(by_hand.classify(row["text"], lexicon) for row in posts)
    expected = []
    for key_word in ("Corv", "Nuvel"):
        observed = np.array([counts[key_word, c] for c in CLASSES], float)
        observed /= observed.sum()
        priors = np.full(5, 0.2)
        for _ in range(50):
            priors = priors * (confusion @ (observed / (priors @ confusion)))
        expected += [
            (key_word, c, observed[c], pytest.approx(priors[c], rel=1e-9))
            for c in CLASSES
        ]
    assert (
        collect_tuples(evaluation.corrected_sentiment_shares(spark, awkward_tables))
        == expected
    )


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("medium_tables", 0.42), ("large_tables", 0.55)]
)
def test_sentence_model_meets_held_out_accuracy_threshold(
    request, spark, tables, accuracy
):
    data_dir = request.getfixturevalue(tables)
    actual = collect_tuples(train_sentence_classifier(spark, data_dir))
    held_out = sorted(
        (n, label)
        for n, _, label in read_valid_labeled_sentences(data_dir)
        if n % 5 == 0
    )
    assert [row[:2] for row in actual] == held_out
    assert np.mean([label == predicted for _, label, predicted in actual]) >= accuracy


def test_sentence_model_ignores_case_and_held_out_labels(spark, folder):
    train_rows = [
        (5 * n + 1, *[("good", 3), ("not good", 1)][n % 2]) for n in range(21)
    ]
    held_out = [
        (0, "GOOD", 0),
        (5, "good", 0),
        (10, "Not good", 4),
        (15, "", 2),
        (20, "new", 2),
    ]
    invalid_rows = [(2, None, 1), (3, "x", 7), (25, "x", None)]
    labeled_df = table(spark, "labeled_sentences", train_rows + held_out + invalid_rows)
    assert [row[2] for row in collect_tuples(train_and_test(labeled_df, folder))] == [
        3,
        3,
        1,
        3,
        3,
    ]
    assert collect_tuples(spark.read.parquet(f"{folder}/unusable")) == invalid_rows


@pytest.mark.parametrize(
    ("tables", "agreement"), [("awkward_tables", 0), ("medium_tables", 0.45)]
)
def test_learned_scorer_scores_streaming_records(request, spark, tables, agreement):
    data_dir = request.getfixturevalue(tables)
    lexicon = read_lexicon_weights(data_dir)
    texts = {
        (row["partition_no"], row["log_offset"]): by_hand.live_text(parsed[1])
        for row in stored(data_dir, "topic_records")
        if (parsed := by_hand.live_view(row["value"]))
    }
    actual = collect_tuples(stream_learned_scoring(spark, data_dir))
    expected = sorted((*key, by_hand.key_word(text)) for key, text in texts.items())
    assert [row[:3] for row in actual] == expected
    sentiment_by_sentence = {None: 0}
    for *key, _, sentiment in actual:
        sentence = by_hand.deciding_sentence(texts[tuple(key)])
        assert (
            sentiment_by_sentence.setdefault(sentence, sentiment)
            == sentiment
            in CLASSES
        )
    matches_lexicon = [
        row[3] == by_hand.sentiment(texts[row[:2]], lexicon) for row in actual
    ]
    assert np.mean(matches_lexicon) >= agreement


@pytest.mark.parametrize(
    ("tables", "ranked"), [("awkward_tables", 0), ("medium_tables", 0.8)]
)
def test_popularity_model_meets_auc_threshold(request, spark, tables, ranked):
    data_dir = request.getfixturevalue(tables)
    actual = collect_tuples(popularity.predict_popular_posts(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (row["post_id"], row["favorite_count"] >= 10)
        for row in by_hand.distinct_posts(stored(data_dir, "posts"))
        if row["post_id"] % 5 == 0
        if row["repost_of_id"] is None and row["favorite_count"] is not None
    )
    _, is_popular, probabilities = map(np.array, zip(*actual))
    assert ((0 <= probabilities) & (probabilities <= 1)).all()
    pair_signs = np.sign(
        np.subtract.outer(probabilities[is_popular], probabilities[~is_popular])
    )
    assert (pair_signs.mean() + 1) / 2 >= ranked


def test_topic_model_recovers_synthetic_topics(spark, classifier):
    rng = Random(8)
    topics = {
        "bad": ["tram", "bus", "fare", "road"],
        "good": ["exam", "pupil", "desk", "book"],
    }
    texts = [
        " ".join(["the", sentiment_word, *rng.sample(words, 3)])
        for _ in range(100)
        for sentiment_word, words in topics.items()
    ]
    posts = table(
        spark, "posts", [post(*row) for row in enumerate([*texts, "", "the", None])] * 2
    )
    settings = themes.TopicModelSettings(themes=2, shown_words=4, iterations=10)
    lexicon = table(spark, "lexicon", LEXICON.items())
    sentiment_by_topic = themes.aggregate_sentiment_by_topic(
        posts, classifier, lexicon, settings
    )
    actual = collect_tuples(
        sentiment_by_topic, "top_words", "posts", "negative", "positive"
    )
    assert {
        frozenset((words or "").split()): tuple(counts) for words, *counts in actual
    } == {
        frozenset(topics["bad"]): (100, 100, 0),
        frozenset(topics["good"]): (100, 0, 100),
        frozenset(): (2, 1, 0),
    }


def test_topic_counts_sum_to_distinct_post_count(spark, awkward_tables):
    counts = collect_tuples(themes.discover_topics(spark, awkward_tables), "posts")
    assert sum(n for (n,) in counts) == len(
        by_hand.distinct_posts(stored(awkward_tables, "posts"))
    )


def test_posts_with_only_singleton_words_are_assigned_topics(spark, classifier):
    posts = table(spark, "posts", [post(n, f"rare{n} odd{n}") for n in range(30)])
    settings = themes.TopicModelSettings(themes=2, iterations=2)
    actual = themes.aggregate_sentiment_by_topic(
        posts, classifier, table(spark, "lexicon", []), settings
    )
    assert (
        sum(
            count
            for topic, count in collect_tuples(actual, "topic", "posts")
            if topic is not None
        )
        == 30
    )


def test_topic_model_is_independent_of_input_order(spark, classifier):
    rng = Random(3)
    texts = [" ".join(f"word{rng.randrange(60)}" for _ in range(5)) for _ in range(200)]
    settings = themes.TopicModelSettings(themes=3, iterations=2)

    def collect_topic_sentiment(ordered_texts):
        posts = table(spark, "posts", [post(*row) for row in enumerate(ordered_texts)])
        return collect_tuples(
            themes.aggregate_sentiment_by_topic(
                posts, classifier, table(spark, "lexicon", []), settings
            )
        )

    assert collect_topic_sentiment(texts) == collect_topic_sentiment(reversed(texts))


def test_batched_inference_matches_per_document_inference(spark):
    rng = np.random.default_rng(5)
    model = rng.gamma(0.5, 20, (4, 300)) + 0.01
    documents = [
        rng.integers(300, size=size).tolist() for size in [*range(40), 1, 0, 900]
    ]
    digamma = np.vectorize(
        lambda x: (math.lgamma(x + 1e-5) - math.lgamma(x - 1e-5)) / 2e-5
    )
    weights = np.exp(digamma(model) - digamma(model.sum(axis=1, keepdims=True)))
    reference_counts = np.zeros_like(model)
    reference_topics = []
    for words in documents:
        gamma, prev_gamma = np.ones(4), np.zeros(4)
        while True:
            responsibilities = weights[:, words] * np.exp(digamma(gamma))[:, None]
            responsibilities /= responsibilities.sum(axis=0)
            if abs(gamma - prev_gamma).mean() <= 1e-3:
                break
            gamma, prev_gamma = responsibilities.sum(axis=1) + 1 / 4, gamma
        np.add.at(reference_counts.T, words, responsibilities.T)
        reference_topics.append(gamma.argmax() if words else None)

    df = table(spark, "number INT, words ARRAY<INT>", enumerate(documents)).repartition(
        2
    )
    actual_counts = expected_counts(df.select("words"), model)
    assert actual_counts == pytest.approx(reference_counts, abs=0.005)
    assert actual_counts.sum() == pytest.approx(sum(map(len, documents)))
    predictions = df.select("number", predict_topic(df.words, model))
    assert collect_tuples(predictions) == list(enumerate(reference_topics))


def test_sentence_model_contains_only_training_words_and_classes(spark, folder):
    labeled_df = table(
        spark,
        "labeled_sentences",
        [(1, "fine fine", 3), (2, "not fine", 1), (3, "", 1)],
    )
    train_sentence_model(labeled_df, folder)
    words = spark.read.parquet(f"{folder}/words")
    negative = [0, 1, 0, 0, 0]
    assert collect_tuples(words) == [
        ("fine", [0, 0, 0, 1, 0]),
        ("not", negative),
        ("not:fine", negative),
    ]
    unseen_df = table(spark, "sentence STRING", [("a",)])
    assert collect_tuples(LearnedScorer(spark, folder).score(unseen_df)) == [("a", 1)]


def test_popularity_model_trained_on_single_class_is_constant(
    spark, classifier, folder
):
    posts = table(spark, "posts", [post(n, "x", favorite_count=50) for n in range(2)])
    examples = popularity.build_popularity_examples(posts, classifier)
    popularity.train_popularity_model(examples, folder)
    assert (
        collect_tuples(popularity.predict_popularity(examples, folder), "probability")
        == [(1.0,)] * 2
    )
