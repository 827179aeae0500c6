"""Test reports against hand-computed results on small inputs, including thresholds and ties."""

from datetime import date
from itertools import count, permutations

import pytest

from moodwire.catalog import get_named_queries
from tests.support.rows import (
    LEXICON,
    at,
    delete_notice,
    feed_line,
    message,
    post,
    record,
    collect_tuples,
    write_tables,
)

SATURDAY, SUNDAY, MONDAY = (date(2024, 9, day) for day in (7, 8, 9))
RULES = [(2, "tax", "Tax"), (1, "bus", "Bus"), (3, "vat", "Tax")]
NINE_WORDS = "one two three four five six seven eight nine"
POST_IDS = count(1000)


@pytest.fixture
def report(spark, tmp_path):
    """Run a named query on the given rows. Each post is written twice to verify deduplication."""

    def run_query(query_name, posts=(), **extra_tables):
        base_tables = {
            "lexicon": LEXICON.items(),
            "keyword_rules": RULES,
            "posts": [*posts, *posts],
        }
        return collect_tuples(
            get_named_queries()[query_name](
                spark, write_tables(tmp_path, **base_tables, **extra_tables)
            )
        )

    return run_query


def make_posts(text, num_posts=1, timestamp=None, **columns):
    return [
        post(next(POST_IDS), text, timestamp or at(), **columns)
        for _ in range(num_posts)
    ]


def test_trailing_24h_window_includes_empty_hours(report):
    posts = (
        make_posts("bad", 3)
        + make_posts("good", 1, at(hours=23, minutes=59))
        + make_posts("x", 1, at(hours=24))
    )
    assert report(
        "hourly_sentiment_trend", posts + make_posts("bad", created_at=None)
    ) == [
        ("Nuvel", at(), 3, 3, 0, -1.0, 3, -1.0),
        ("Nuvel", at(hours=23), 1, 0, 1, 1.0, 4, -0.5),
        ("Nuvel", at(hours=24), 1, 0, 0, 0.0, 2, 0.5),
    ]


def test_burst_requires_full_baseline_five_posts_and_three_times_mean(report):
    # Hour 24 is exactly at the threshold (3 * 48 / 24). Hour 23 lacks a full baseline; hour 26 has too few posts.
    posts_per_hour = {0: 39, 23: 9, 24: 6, 25: 6, 26: 4, 27: 5}
    posts = [
        row
        for hour, n in posts_per_hour.items()
        for row in make_posts("bad", n, at(hours=hour))
    ]
    assert report("volume_bursts", posts) == [
        ("Nuvel", at(hours=24), 2, 12, 12, 0, at(hours=24)),
        ("Nuvel", at(hours=27), 1, 5, 5, 0, at(hours=27)),
    ]


def test_tied_labels_share_rank_and_missing_day_counts_as_zero(report):
    posts = (
        make_posts("tax", 2)
        + make_posts("tax bus", 2)
        + make_posts("x")
        + make_posts("vat", 1, at(days=2))
    )
    assert report("daily_share_of_voice", posts) == [
        (SATURDAY, "Bus", 2, 0.4, 1, 2),
        (SATURDAY, "Other", 1, 0.2, 3, 1),
        (SATURDAY, "Tax", 2, 0.4, 1, 2),
        (MONDAY, "Tax", 1, 1.0, 1, 1),
    ]


def test_campaign_requires_ten_tokens_and_three_authors(report):
    campaign_text = f"{NINE_WORDS} ten"
    variants = [
        campaign_text,
        f"{campaign_text.upper()}! http://a.example",
        campaign_text.replace(" ", ", "),
    ]
    posts = [post(n, text, at(hours=n), user_id=n) for n, text in enumerate(variants)]
    for user_id in (1, 2, 3):
        posts += make_posts(NINE_WORDS, user_id=user_id)
        posts += make_posts(
            f"{campaign_text} more",
            2,
            user_id=user_id,
            repost_of_id=5 if user_id == 3 else None,
        )
    assert report("copy_paste_campaigns", posts) == [
        (0, campaign_text, 3, 3, at(), at(hours=2))
    ]


def test_campaigns_with_shared_author_form_one_ring(report):
    campaigns = {"a": (5, 6, 7), "b": (2, 3, 7), "c": (8, 9, 10)}
    posts = [
        row
        for word, user_ids in campaigns.items()
        for user_id in user_ids
        for row in make_posts(f"{NINE_WORDS} {word}", user_id=user_id)
    ]
    large_ring = [(user_id, 2, 5, 1 + (user_id == 7)) for user_id in (2, 3, 5, 6, 7)]
    assert report("copy_paste_rings", posts) == large_ring + [
        (user_id, 8, 3, 1) for user_id in (8, 9, 10)
    ]


def test_trending_hashtags_rank_by_smoothed_growth_then_name(report):
    posts = (
        make_posts("#b #A #a")
        + make_posts("#a #c", 1, at(days=1))
        + make_posts("#b", 3, at(days=1))
    )
    assert report("trending_hashtags", posts) == [
        (SATURDAY, 1, "a", 1, 0, 6 / 5),
        (SATURDAY, 2, "b", 1, 0, 6 / 5),
        (SUNDAY, 1, "b", 3, 1, 8 / 6),
        (SUNDAY, 2, "c", 1, 0, 6 / 5),
    ]


def test_hashtag_pair_requires_two_posts(report):
    posts = (
        make_posts("#b #a #a", 2)
        + make_posts("#a #c")
        + make_posts("#c")
        + make_posts("no#tag")
    )
    assert report("hashtag_pairs", posts) == [("a", "b", 2, 3, 2, 2 * 4 / (3 * 2))]


def test_post_counts_once_per_hashtag_and_per_host(report):
    text = "bad #Go #go http://A.example/#no https://a.example"
    posts = make_posts(text, 2) + make_posts(
        "good #go http://www.a.example", user_id=None
    )
    assert report("hashtag_sentiment", posts) == [("go", "Nuvel", 3, 1, 2, 1)]
    assert report("linked_host_sentiment", posts) == [
        ("a.example", "Nuvel", 2, 1, 2, 0),
        ("www.a.example", "Nuvel", 1, 0, 0, 1),
    ]


def test_author_has_one_stance_and_vote_regardless_of_post_count(report):
    posts = (
        make_posts("Corv bad", 6)
        + make_posts("Corv good", user_id=2)
        + make_posts("Corv good", user_id=3)
    )
    posts += make_posts("good", user_id=3)
    assert report("author_stance", posts) == [
        (1, 6, 0, -6, 0, "Nuvel"),
        (2, 1, 0, 1, 0, "Corv"),
        (3, 1, 1, 1, 1, "Undecided"),
    ]
    assert report("one_author_one_vote", posts)[0] == (
        SATURDAY,
        "Corv",
        3,
        2,
        1,
        1 / 3,
        -0.5,
        0.75,
    )


def test_weeks_start_on_monday_and_inactive_weeks_have_no_stance(report):
    posts = make_posts("Corv good", 1, at(days=2, microseconds=-1)) + make_posts(
        "good", 1, at(days=2)
    )
    posts += make_posts("Corv good", user_id=2) + make_posts(
        "x", 1, at(days=8, hours=23), user_id=2
    )
    posts += make_posts("Corv good", user_id=3) + make_posts(
        "good", 1, at(days=9), user_id=3
    )
    assert report("weekly_stance_shifts", posts) == [
        (MONDAY, "Corv", "Nuvel", 1, 0.5),
        (MONDAY, "Corv", "Undecided", 1, 0.5),
    ]


def test_place_rollup_separates_same_named_regions_and_includes_nulls(report):
    posts = make_posts("x") + make_posts(
        "bad", place={"country": "A", "region": "North"}
    )
    posts += make_posts("good", place={"country": "B", "region": "North"})
    assert [row[1:] for row in report("sentiment_by_place", posts)] == [
        ("all", None, None, 3, 1, 1),
        ("country", None, None, 1, 0, 0),
        ("country", "A", None, 1, 1, 0),
        ("country", "B", None, 1, 0, 1),
        ("region", None, None, 1, 0, 0),
        ("region", "A", "North", 1, 1, 0),
        ("region", "B", "North", 1, 0, 1),
    ]


def test_issues_match_whole_words_and_count_once_per_post(report):
    assert report(
        "issue_sentiment",
        make_posts("bad tax, VAT and bus") + make_posts("good taxi bus"),
    ) == [
        ("Bus", "Nuvel", 2, 1, 1, 0.0),
        ("Tax", "Nuvel", 1, 1, 0, -1.0),
    ]


def test_sentence_sentiment_is_attributed_to_mentioned_targets(report):
    posts = make_posts(
        "Corv is bad. Corv and Nuvel are good. Corv, bad! A corvette."
    ) + make_posts("")
    assert report("sentiment_by_named_target", posts) == [
        ("Corv", 1, 2, 0, 2, 1),
        ("Corv", 3, 1, 1, 0, 1),
        ("Nuvel", 3, 1, 1, 0, 1),
    ]
    assert report("longest_vs_whole_text", posts) == [
        ("Corv", 3, 1, 1, 0),
        ("Nuvel", 0, 2, 1, 1),
    ]


def test_fallback_label_applies_to_posts_without_keywords(report):
    posts = (
        make_posts("corvette")
        + make_posts("Corv, Nuvel")
        + make_posts("bad Nuvel")
        + make_posts("good", 3)
    )
    assert report("fallback_label_audit", posts) == [
        ("Corv", "both", 1, 0, 0, 0.5),
        ("Corv", "neither", 1, 0, 0, 0.5),
        ("Nuvel", "neither", 3, 0, 3, 0.75),
        ("Nuvel", "nuvel_only", 1, 1, 0, 0.25),
    ]


def test_thread_traversal_includes_posts_with_null_text(report):
    posts = [post(1, "bad", reply_to_id=99), post(2, "good", reply_to_id=1, user_id=2)]
    posts += [
        post(3, None, reply_to_id=1),
        post(4, "bad", reply_to_id=3),
        post(5, "alone"),
    ]
    assert report("reply_thread_sentiment", posts) == [(1, 4, 2, 2, 2, 1, 1)]
    assert report("reply_sentiment_transitions", posts) == [("Nuvel", 1, 3, 1, 1.0)]


def test_reach_uses_max_follower_count_per_reposter(report):
    posts = [
        post(1, "Corv bad"),
        post(2, None),
        *make_posts(None, repost_of_id=2, followers_count=-1),
    ]
    for hour, (user_id, followers) in enumerate(
        [(7, 10), (7, 30), (8, 5), (None, 900)]
    ):
        author = {"user_id": user_id, "followers_count": followers}
        posts += make_posts("x", 1, at(hours=hour), repost_of_id=1, **author)
    assert report("repost_amplification", posts) == [
        (1, "Corv", 1, 4, 2, 35, at(), at(hours=3)),
        (2, None, None, 1, 1, 0, at(), at()),
    ]


def test_top_posts_are_limited_to_ten_and_break_ties_by_lowest_id(report):
    posts = [post(n, "x", favorite_count=n // 11, retweet_count=-5) for n in range(12)]
    top_posts = report(
        "top_posts_by_engagement",
        posts + make_posts("x", repost_of_id=1, favorite_count=9),
    )
    assert [row[3] for row in top_posts] == [11, *range(9)]


def test_detects_synthetic_repost_communities(report):
    communities = {"Corv good": range(5), "Corv bad": range(10, 15)}
    posts = make_posts("x", user_id=4, repost_of_user_id=10)
    for text, user_ids in communities.items():
        for reposter_id, author_id in permutations(user_ids, 2):
            posts += make_posts(text, user_id=reposter_id, repost_of_user_id=author_id)
    actual = [
        row[1:] for row in report("repost_communities", posts) if row[1] == "Corv"
    ]
    assert sorted(actual) == [
        ("Corv", 5, 5, 20, 0, 20, 1.0),
        ("Corv", 5, 5, 20, 20, 0, -1.0),
    ]


def test_detects_offset_gaps_per_partition(report):
    rows = [record(n, None) for n in (5, 6, 8, 200_000)] + [
        record(7, None, partition=1)
    ]
    assert report("topic_offset_gaps", topic_records=rows) == [
        (0, 7, 7, 1, at(seconds=8)),
        (0, 9, 199_999, 199_991, at(seconds=200_000)),
    ]


def test_limit_notices_are_cumulative(report):
    values = [
        message(1, "x"),
        message(1, "x"),
        '{"limit":{"track":3}}',
        '{"limit":{"track":2}}',
    ]
    lines = [feed_line(*indexed_value) for indexed_value in enumerate(values)]
    assert report("feed_coverage", feed_lines=lines) == [(1, 4, 1, 3, 0.25)]


def test_redelivery_audit_compares_content_and_ignores_json_formatting(report):
    rows = [
        record(0, message(1, "x")),
        record(1, ' {"text":"x","id_str":"1"}', partition=1),
    ]
    rows += [record(2, message(1, "x", retweet_count=1)), record(3, delete_notice(1))]
    assert report("redelivery_audit", topic_records=rows) == [
        ("1", 3, 2, 2, at(), at(seconds=2))
    ]
    assert report("message_quality_by_day", topic_records=rows) == [
        (SATURDAY, "delete_notice", 1, 0.25),
        (SATURDAY, "detail_only", 1, 0.25),
        (SATURDAY, "post", 2, 0.5),
    ]


def test_delays_round_down_and_one_hour_threshold_is_exclusive(report):
    creation_times = [
        at(microseconds=1),
        at(),
        at(hours=-1),
        at(hours=-1, milliseconds=-1),
        None,
    ]
    posts = [
        row
        for created_at in creation_times
        for row in make_posts(None, created_at=created_at)
    ]
    assert report("arrival_delay_profile", posts) == [
        (SATURDAY, 5, 1, 1, 1, 0, *[3_600_001] * 2)
    ]
