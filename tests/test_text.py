"""Test text cleaning, tokenization and labelling. All inputs, even malformed ones, are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import size, struct

from moodwire.functions import text
from moodwire.functions.keywords import DEFAULT_KEYWORDS, Keywords
from tests.support import by_hand
from tests.support.rows import apply_column_function

CHARACTERS = " \t\n\x0b\f\r\x85\u2028\xa0\u0301.!?#,\"'’_-aZ9é😀𝐀İΣ"
TEXT_FRAGMENTS = [*CHARACTERS, "http", "://", "corv", ". "]
text_batches = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=60, max_size=120
)


@pytest.mark.parametrize(
    ("raw", "live", "exported"),
    [
        ("a http://t.example/x b", "a   b", "a b"),
        ("a http b c", "a   c", "a c"),
        ("httpd rocks", "  rocks", " rocks"),
        ("ends http", "ends http", "ends http"),
        ("http\nnext", "http\nnext", "http next"),
        ("HTTP://X y", "HTTP://X y", "HTTP://X y"),
        ("http://t.example/x", " ", ""),
        ("ht#tp://x y", "ht#tp://x y", "http://x y"),
        ("a\x0bb\xa0 \xa0", "a\x0bb\xa0 \xa0", "a b\xa0 \xa0"),
        ('#Corv, "great"\n\nwin', '#Corv, "great"\n\nwin', "Corv   great  win"),
        (None, None, None),
    ],
)
def test_live_and_export_text_cleaning(spark, raw, live, exported):
    assert apply_column_function(spark, text.blank_links, [raw]) == [live]
    assert apply_column_function(spark, text.clean_for_export, [raw]) == [exported]


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=text_batches)
def test_column_functions_match_python_reference(spark, texts):
    function_pairs = [
        (text.blank_links, by_hand.live_text),
        (text.clean_for_export, by_hand.export_text),
        (text.sentences, by_hand.sentences),
        (text.tokens, by_hand.tokens),
        (text.utf16_length, lambda raw: len(raw.encode("utf-16-le")) // 2),
        (
            lambda col: text.mentions(col, "corv"),
            lambda raw: by_hand.mentions(raw, "corv"),
        ),
    ]
    actual = apply_column_function(
        spark,
        lambda col: struct(*(spark_fn(col) for spark_fn, _ in function_pairs)),
        texts,
    )
    assert list(map(list, actual)) == [
        [reference_fn(raw) for _, reference_fn in function_pairs] for raw in texts
    ]


def test_very_long_texts_are_not_truncated(spark):
    texts = ["a." * 300_000 + " end", " " * 300_000 + "x", "word " * 100_000]
    assert apply_column_function(
        spark, lambda col: size(text.sentences(col)), texts
    ) == [2, 1, 1]
    assert apply_column_function(spark, lambda col: size(text.tokens(col)), texts) == [
        300_001,
        1,
        100_000,
    ]


def test_hashtags_ignore_hash_sign_after_word_character(spark):
    actual = apply_column_function(
        spark, text.hashtags, ["#One #one ##two a#no #a#no 𝐀#no 😀#yes #_ # x"]
    )
    assert actual == [["one", "two", "a", "yes", "_"]]


def test_linked_hosts_keep_www_prefix_and_truncated_names(spark):
    raw = "HTTPS://WWW.A-b.example/x http://cut. ftp://no.example http://cut…"
    assert apply_column_function(spark, text.linked_hosts, [raw]) == [
        ["www.a-b.example", "cut"]
    ]


def test_mentions_escape_regex_metacharacters(spark):
    texts = ["I use C++.", "axb", "a.b", "c++x", r"\E( x"]
    actual = apply_column_function(
        spark, lambda col: text.mentions(col, "c++", "a.b", r"\E("), texts
    )
    assert actual == [True, False, True, False, True]


def test_label_falls_back_to_last_keyword(spark):
    texts = ["my CORVette", "Nuvel and Corv", "neither", ""]
    assert apply_column_function(spark, DEFAULT_KEYWORDS.label, texts) == [
        "Corv",
        "Corv",
        "Nuvel",
        "Nuvel",
    ]
    keywords = Keywords(("Tea", "Coffee", "Other"))
    assert apply_column_function(
        spark, keywords.label, ["coffee or tea", "coffee", "milk"]
    ) == list(keywords.names)


def test_stored_label_must_equal_keyword_ignoring_case(spark):
    labels = ["cORV", "Corvette", " Corv", "", None]
    assert (
        apply_column_function(spark, DEFAULT_KEYWORDS.bucket, labels)
        == ["Corv"] + ["Nuvel"] * 4
    )


@pytest.mark.parametrize("names", [("One",), ("a", "A"), ("a,b", "c"), ("", "c")])
def test_rejects_invalid_keywords(names):
    with pytest.raises(ValueError, match="keyword"):
        Keywords(names)
