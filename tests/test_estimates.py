"""Tests comparing sketch and sample estimates with exact values computed in pure Python."""

from collections import Counter, defaultdict
from random import Random

import pytest

from moodwire.plans import authors, engagement, sampling, wording
from moodwire.plans.seen_ids import SeenIdsBloomFilter, approx_seen_ids
from moodwire.sources.tables import read_table
from tests.support import by_hand, odd_tables
from tests.support.rows import (
    LEXICON,
    SENTIMENT_TEXTS,
    at,
    message,
    post,
    record,
    table,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def posts():
    """Generate enough posts, authors and rare words to make sketches inexact, plus edge cases."""
    rng = Random(6)

    def random_text():
        words = (f"w{int(rng.paretovariate(0.15))}" for _ in range(5))
        keyword = rng.choices(["Corv", "Nuvel"], [3, 1])[0]
        return " ".join(
            [keyword, *rng.choices(SENTIMENT_TEXTS, [1, 3, 5, 2, 1]), *words]
        )

    rows = [
        post(
            10_000 + n,
            random_text(),
            at(days=rng.choice([0, 1, 6, 7])),
            user_id=n % 19_000,
        )
        for n in range(30_000)
    ]
    return rows + [rows[0]] * 15_000 + odd_tables.build()["posts"]


@pytest.fixture(scope="module")
def data_dir(spark, posts, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("estimates"), posts=posts, lexicon=LEXICON.items()
    )


@pytest.fixture(scope="module")
def classified(posts):
    return [
        (row, *by_hand.classify(row["text"], LEXICON))
        for row in by_hand.distinct_posts(posts)
    ]


def test_approx_distinct_authors_is_within_five_percent(spark, data_dir, classified):
    users = defaultdict(list)
    for row, keyword, _ in classified:
        if row["user_id"] is not None and row["created_at"]:
            users[row["created_at"].date(), keyword].append(row["user_id"])
    actual = collect_tuples(authors.approx_distinct_authors(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in users.items()
    )
    for day, keyword, _, daily, weekly in actual:
        week_ids = [
            ids
            for (d, k), ids in users.items()
            if k == keyword and 0 <= (day - d).days < 7
        ]
        assert daily == pytest.approx(len(set(users[day, keyword])), rel=0.05, abs=2)
        assert weekly == pytest.approx(len(set().union(*week_ids)), rel=0.05, abs=2)


def test_approx_frequent_tokens_finds_all_heavy_hitters(spark, data_dir, classified):
    exact_counts = defaultdict(Counter)
    for row, keyword, _ in classified:
        exact_counts[keyword].update(by_hand.tokens(by_hand.live_text(row["text"])))
    actual = collect_tuples(wording.approx_frequent_tokens(spark, data_dir))
    for keyword, token, count, total in actual:
        assert total == exact_counts[keyword].total()
        assert exact_counts[keyword][token] >= 0.004 * total
        assert count == pytest.approx(exact_counts[keyword][token], abs=0.001 * total)
    for keyword, counts in exact_counts.items():
        min_count = 0.005 * counts.total()
        heavy_hitters = {
            (keyword, token) for token, count in counts.items() if count >= min_count
        }
        assert heavy_hitters <= {row[:2] for row in actual}


def test_like_quantiles_are_within_rank_error_bound(spark, tmp_path):
    rng = Random(7)
    groups = {
        0: [int(rng.paretovariate(0.7)) % 10**6 - 3 for _ in range(60_000)],
        1: [5],
    }
    lines = [
        f"Corv,x,{n},0,{c}" for c, likes in groups.items() for n in [*likes, "n/a"]
    ] + [None]
    data_dir = write_tables(
        tmp_path, export_lines=[(1, *line) for line in enumerate(lines, 2)]
    )
    actual = collect_tuples(engagement.approx_engagement_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [("Corv", 0, 60_000), ("Corv", 1, 1)]
    for _, sentiment, group_size, *estimates in actual:
        likes = groups[sentiment]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in likes
            assert (
                sum(n < estimate for n in likes) <= (quantile + 0.002) * group_size + 1
            )
            assert (
                sum(n <= estimate for n in likes) >= (quantile - 0.002) * group_size - 1
            )


def test_review_sample_is_stratified_by_keyword_and_sentiment(
    spark, data_dir, classified
):
    strata = defaultdict(set)
    for row, *stratum in classified:
        strata[tuple(stratum)].add((row["post_id"], row["text"]))
    actual = collect_tuples(sampling.review_sample(spark, data_dir))
    assert [row[:4] for row in actual] == [
        (*stratum, slot, len(members))
        for stratum, members in sorted(strata.items())
        for slot in range(1, min(20, len(members)) + 1)
    ]
    assert all(row[4:] in strata[row[:2]] for row in actual)
    assert len({row[4] for row in actual}) == len(actual)


def test_sample_depends_on_seed_not_partitioning_or_duplicates(
    spark, classifier, awkward_tables
):
    posts_df = read_table(spark, awkward_tables, "posts")
    baseline = collect_tuples(sampling.sample_per_class(posts_df, classifier, size=3))
    duplicated_df = posts_df.union(posts_df).repartition(5)
    assert (
        collect_tuples(sampling.sample_per_class(duplicated_df, classifier, 3))
        == baseline
    )
    assert (
        collect_tuples(sampling.sample_per_class(posts_df, classifier, 3, seed=1))
        != baseline
    )


def test_sampled_shares_are_within_tolerance_and_exact_if_fully_sampled(
    spark, data_dir, classified
):
    totals = Counter(keyword for _, keyword, _ in classified)
    class_counts = Counter(row[1:] for row in classified)
    assert totals["Nuvel"] < 10_000 < totals["Corv"]
    actual = collect_tuples(sampling.sampled_sentiment_shares(spark, data_dir))
    assert len(actual) == 10
    for keyword, sentiment, population_size, sample_size, share in actual:
        assert (population_size, sample_size) == (
            totals[keyword],
            min(totals[keyword], 10_000),
        )
        tolerance = 0.025 if sample_size < population_size else 0
        assert (
            abs(share - class_counts[keyword, sentiment] / population_size) <= tolerance
        )


DAILY_IDS = [range(3000), [*range(2500, 6000)] * 2, [0, 1], range(5000, 20_000)]


def make_deliveries(*days):
    ids = [(day, post_id) for day in days for post_id in DAILY_IDS[day]]
    rows = [
        record(n, message(post_id, "x"), at(days=day))
        for n, (day, post_id) in enumerate(ids)
    ]
    return [*rows, record(-1, None, at(days=50))]


def assert_no_false_negatives(report):
    seen_ids = set()
    for ids, (_, num_distinct, num_flagged) in zip(
        map(set, DAILY_IDS), report, strict=True
    ):
        num_seen = len(ids & seen_ids)
        assert num_distinct == len(ids)
        assert num_seen <= num_flagged <= num_seen + 0.01 * (num_distinct - num_seen)
        assert seen_ids or not num_flagged
        seen_ids |= ids


def test_seen_ids_are_flagged_across_days_in_single_run(spark, tmp_path):
    data_dir = write_tables(tmp_path, topic_records=make_deliveries(0, 1, 2, 3))
    assert_no_false_negatives(collect_tuples(approx_seen_ids(spark, data_dir)))


def test_incremental_loads_check_ids_against_persisted_bloom_filter(spark, folder):
    def load(*days):
        records_df = table(spark, "topic_records", make_deliveries(*days))
        return SeenIdsBloomFilter(spark, folder).check_and_add(records_df)

    assert_no_false_negatives(
        collect_tuples(load(0)) + collect_tuples(load(1, 2)) + collect_tuples(load(3))
    )
    with pytest.raises(ValueError, match="added already"):
        load(2)
