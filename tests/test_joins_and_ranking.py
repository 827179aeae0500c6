"""Tests for joins, ranking and offset gap detection, with a focus on data skew."""

import math
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, when

from moodwire.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from moodwire.operators.joins import Salting, broadcast_if_small, salted_join
from moodwire.operators.ranking import nearest_rank, values_at_ranks
from moodwire.plans.engagement import rank_by_engagement
from moodwire.plans.feed_health import find_offset_gaps
from moodwire.session import session_settings
from tests.support.rows import SENTIMENT_TEXTS, at, post, record, table, collect_tuples


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 50 > 0, col("id") % 500)
    with session_settings(spark, {HOT_KEY_ROWS.setting: "100"}):
        yield spark.range(3000).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    dim_df = spark.range(100).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    assert collect_tuples(salted_join(skewed, dim_df, "key", how)) == collect_tuples(
        skewed.join(dim_df, "key", how)
    )


def test_salt_buckets_stay_within_row_limit(skewed):
    salting = Salting.measure(skewed, "key")
    bucket_counts = salting.scatter(skewed).groupBy(salting.columns).count()
    assert salting.hot == (7,)
    assert max(count for (count,) in collect_tuples(bucket_counts, "count")) <= 100


def test_broadcast_if_small_respects_row_threshold(spark):
    small_df = spark.range(10)
    large_df = spark.range(11)
    with session_settings(spark, {BROADCAST_ROWS.setting: "10"}):
        assert broadcast_if_small(small_df) is not small_df
        assert broadcast_if_small(large_df) is large_df


def test_percentiles_are_exact(spark):
    rng = Random(1)
    groups = {
        "wide": [int(rng.gauss(0, 1) * 10 ** rng.randrange(15)) for _ in range(999)],
        "narrow": [10**12 + rng.randrange(50) for _ in range(200)],
        "tied": [0] * 100 + [1],
        "single": [-5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    counts = (
        table(spark, "name STRING, value BIGINT", rows).groupBy("name", "value").count()
    )
    actual = values_at_ranks(
        counts, ["name"], "value", a=nearest_rank(50), b=nearest_rank(99)
    )
    assert collect_tuples(actual) == [
        (
            name,
            *(sorted(values)[math.ceil(len(values) * p / 100) - 1] for p in (50, 99)),
        )
        for name, values in sorted(groups.items())
    ]


@pytest.mark.parametrize(
    "rare_text", ["Corv bad", None], ids=["a group is unpopular", "none is"]
)
def test_top_posts_are_exact_with_full_or_partial_scoring(spark, classifier, rare_text):
    texts = [
        f"{name} {phrase}" for name in ("Corv", "Nuvel") for phrase in SENTIMENT_TEXTS
    ]
    likes = {n: 0 if texts[n % 10] == rare_text else n // 20 for n in range(1000)}
    posts = [post(n, texts[n % 10], favorite_count=likes[n]) for n in likes]
    actual = rank_by_engagement(table(spark, "posts", posts * 2), classifier, size=2)
    groups = (
        sorted(range(start, 1000, 10), key=lambda n: -likes[n]) for start in range(10)
    )
    assert [row[3] for row in collect_tuples(actual)] == [
        n for group in groups for n in group[:2]
    ]


def test_finds_offset_gaps_within_and_across_blocks(spark):
    offsets = sorted(Random(2).sample(range(200), 90))
    records = table(
        spark, "topic_records", [record(offset, None) for offset in offsets]
    )
    assert collect_tuples(find_offset_gaps(records, block_bits=2)) == [
        (0, low + 1, high - 1, high - low - 1, at(seconds=high))
        for low, high in pairwise(offsets)
        if high - low > 1
    ]
