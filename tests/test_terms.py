"""Test inline and join-based matching of user-defined rules against a brute-force reference."""

import pytest

from moodwire.limits import BROADCAST_ROWS, INLINE_RULES
from moodwire.operators.terms import TermMatcher, label_posts
from moodwire.session import session_settings
from tests.support import by_hand
from tests.support.odd_tables import RULES, TEXTS
from tests.support.rows import post, table, collect_tuples

ALL_TEXTS = [*TEXTS, "😀", "😀😀 taxes", "syntax cut", "TAX CUT", "axb", "c+"]


@pytest.fixture(params=["1000", "2"], ids=["few rules", "many rules"])
def rules(request, spark):
    limits = dict.fromkeys(
        [INLINE_RULES.setting, BROADCAST_ROWS.setting], request.param
    )
    with session_settings(
        spark, {**limits, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield table(spark, "keyword_rules", RULES)


@pytest.fixture
def posts(spark):
    return table(
        spark, "posts", [post(*row) for row in enumerate([*ALL_TEXTS, None])] * 2
    )


def test_mentions_match_whole_words(posts, rules):
    mentions_df = TermMatcher(rules).mentions(posts)
    assert set(collect_tuples(mentions_df, "post_id", "term", "label")) == {
        (post_id, term.lower(), label)
        for post_id, text in enumerate(ALL_TEXTS)
        for _, term, label in RULES
        if by_hand.mentions(text, term)
    }


def test_label_posts_uses_first_matching_rule(posts, rules):
    def find_first_matching_rule(text):
        normalized_text = by_hand.live_text(text).lower()
        matches = [
            (rule_id, label)
            for rule_id, term, label in RULES
            if term and term.lower() in normalized_text
        ]
        return min(matches, default=(None, "Other"))

    expected = [
        (post_id, *find_first_matching_rule(text))
        for post_id, text in enumerate(ALL_TEXTS)
    ]
    assert (
        collect_tuples(label_posts(posts, rules), "post_id", "rule_id", "key_word")
        == expected
    )


def test_label_posts_uses_default_when_rules_are_empty(spark, posts):
    labeled_df = label_posts(posts, table(spark, "keyword_rules", []), default="None")
    assert set(collect_tuples(labeled_df, "rule_id", "key_word")) == {(None, "None")}
