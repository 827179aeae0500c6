"""Tests for sentiment classification with each type of scorer."""

from collections import Counter

import pytest

from moodwire.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from moodwire.operators.classifier import PostClassifier
from moodwire.operators.scorers import LexiconScorer, PythonModelScorer, WordModelScorer
from moodwire.session import session_settings
from moodwire.streaming.windows import HourlyCountsJob
from tests.support import by_hand, odd_tables
from tests.support.rows import LEXICON, FileStreamSource, post, table, collect_tuples


def classes(spark, classifier, texts, *columns):
    classified_df = classifier.classify(
        table(spark, "number INT, text STRING", enumerate(texts))
    )
    results = collect_tuples(classified_df, "number", "sentiment", *columns)
    return [row[1:] if columns else row[1] for row in results]


def test_longest_sentence_determines_sentiment(spark, classifier):
    expected = {
        "": 0,
        " http://t.example/great": 0,
        "spoke today": 2,
        "terrible, awful": 0,
        "not good": 1,
        "NEVER, bad": 3,
        "not very good": 3,
        "great, love it": 4,
        "Awful. This one is good.": 3,
        "so bad. a good.": 1,
        "bad day. good 😀😀": 3,
        "It is not. Good for all of us": 3,
        None: None,
    }
    assert dict(zip(expected, classes(spark, classifier, expected))) == expected


def test_scores_map_to_five_classes(spark):
    scores = range(-5, 6)
    lexicon_df = table(spark, "lexicon", [(f"w{score + 5}", score) for score in scores])
    texts = [f"w{score + 5}" for score in scores]
    actual = classes(spark, PostClassifier(LexiconScorer(lexicon_df)), texts)
    assert actual == [0, 0, 1, 1, 1, 2, 3, 3, 3, 4, 4]


def test_scores_beyond_32_bits_do_not_overflow(spark):
    scorer = LexiconScorer(table(spark, "lexicon", [("x", -(2**31))]))
    assert classes(spark, PostClassifier(scorer), ["no x no x"], "score") == [
        (4, 2**32)
    ]


def test_reclassifying_overwrites_score_and_sentiment(spark, classifier):
    classified_df = classifier.classify(table(spark, "text STRING", [("good",)]))
    reclassifier = PostClassifier(
        LexiconScorer(table(spark, "lexicon", [("good", -1)]))
    )
    assert collect_tuples(
        reclassifier.classify(classified_df), "score", "sentiment"
    ) == [(-1, 1)]


def test_empty_text_class_is_configurable(spark, classifier):
    assert classes(
        spark, PostClassifier(classifier.scorer, empty_class=2), ["", "bad"]
    ) == [2, 1]


@pytest.mark.parametrize("broadcast_rows", ["1000", "2"])
def test_classification_is_independent_of_broadcast_threshold(spark, broadcast_rows):
    settings = {BROADCAST_ROWS.setting: broadcast_rows, HOT_KEY_ROWS.setting: "500"}
    with session_settings(spark, settings):
        classifier = PostClassifier(
            LexiconScorer(table(spark, "lexicon", LEXICON.items()))
        )
        actual = classes(spark, classifier, odd_tables.TEXTS)
    assert actual == [by_hand.classify(text, LEXICON)[1] for text in odd_tables.TEXTS]


def test_scores_stream_with_lexicon_too_large_to_broadcast(spark, tmp_path, folder):
    texts = odd_tables.TEXTS * 30
    settings = {
        BROADCAST_ROWS.setting: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        classifier = PostClassifier(
            LexiconScorer(table(spark, "lexicon", LEXICON.items()))
        )
        job = HourlyCountsJob(spark, folder, classifier)
        FileStreamSource(spark, tmp_path, "posts").feed(
            job, *(post(*row) for row in enumerate(texts))
        )
    expected = Counter(by_hand.classify(text, LEXICON) for text in texts)
    assert {row[1:3]: row[3] for row in collect_tuples(job.read())} == expected


@pytest.mark.parametrize("broadcast_rows", ["1000", "1"])
def test_word_model_predicts_highest_scoring_class(spark, broadcast_rows):
    weights_df = table(
        spark, "model_weights", [("up", 0, 0, 0, 5, 5), ("down", 1, 4, 0, 0, -2)]
    )
    texts = ["up", "not down down up", "unknown", "...", ""]
    with session_settings(spark, {BROADCAST_ROWS.setting: broadcast_rows}):
        actual = classes(
            spark, PostClassifier(WordModelScorer(weights_df)), texts, "margin"
        )
    assert actual == [(3, 0), (1, 3), (2, None), (2, None), (0, None)]


def test_scores_with_custom_python_model(spark):
    scorer = PythonModelScorer(
        lambda: lambda sentences: [len(text) % 5 for text in sentences]
    )
    assert classes(spark, PostClassifier(scorer), ["abc", "a. abcd", "abc", ""]) == [
        3,
        4,
        3,
        0,
    ]


def test_python_model_scorer_rejects_out_of_range_class(spark):
    scorer = PythonModelScorer(lambda: lambda sentences: [5] * len(sentences))
    with pytest.raises(Exception, match="outside 0 to 4"):
        classes(spark, PostClassifier(scorer), ["abc"])
