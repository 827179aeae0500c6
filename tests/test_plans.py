"""Tests for physical plan properties that determine job performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from moodwire.operators.exports import parse_export_lines
from moodwire.operators.ranking import top_per_group
from moodwire.plans import (
    authors,
    breakdowns,
    feed_health,
    replies,
    report,
    reposts,
    scorer_audits,
    trends,
    wording,
)
from moodwire.sources.tables import read_table, scan_table, split_into_loads, table_path
from moodwire.streaming.live_counts import live_counts


@pytest.fixture
def scan(spark, small_tables):
    return lambda name: scan_table(spark, table_path(small_tables, name), name)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_live_counts_parse_once_and_shuffle_only_counts(scan, plan_of, classifier):
    plan = plan_of(live_counts(scan("topic_records"), classifier))
    assert plan.count("from_json") == 1
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_sentiment_filter_does_not_recompute_scores(scan, plan_of, classifier):
    classified_df = classifier.classify(scan("posts")).select("post_id", "sentiment")
    filtered_df = classified_df.filter(col("sentiment") < 2)
    assert plan_of(filtered_df).count("regexp_extract_all") == 2


def test_texts_are_scored_before_deduplication_shuffle(scan, plan_of, classifier):
    classified_df = classifier.classify_posts(scan("posts")).select(
        "key_word", "sentiment"
    )
    after_shuffle, before_shuffle = plan_of(classified_df).split("Exchange")
    assert "text" not in after_shuffle
    assert "Sort" not in after_shuffle + before_shuffle
    assert "ReadSchema: struct<post_id:bigint,text:string>" in before_shuffle


@pytest.mark.parametrize(
    "job",
    [
        authors.author_profiles,
        authors.stance_shifts,
        breakdowns.by_hashtag,
        breakdowns.by_named_target,
        breakdowns.by_place,
        trends.bursts,
        trends.hourly_trend,
        wording.telling_phrases,
        wording.word_contributions,
    ],
)
def test_reports_use_single_scan_without_joins_or_python_udfs(
    scan, plan_of, classifier, job
):
    plan = plan_of(job(scan("posts"), classifier))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Join|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        breakdowns.by_named_target,
        replies.reply_transitions,
        reposts.amplification,
        scorer_audits.longest_against_whole,
    ],
)
def test_text_columns_are_not_shuffled(scan, classifier, capsys, monkeypatch, job):
    monkeypatch.setattr(replies, "materialize", lambda df: df)
    job(scan("posts"), classifier).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs
    assert not re.search(r"\b(text|cleaned|sentence|tokens)#", " ".join(shuffle_inputs))


def test_report_validates_and_counts_in_one_pass(scan, plan_of):
    plan = plan_of(report.file_histograms(parse_export_lines(scan("export_lines"))))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_top_per_group_limits_rows_before_shuffle(scan, plan_of):
    plan = plan_of(top_per_group(scan("posts"), ["lang"], ["post_id"], 10))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


def test_offset_gaps_prune_payload_column(scan, plan_of):
    assert "binary" not in plan_of(feed_health.find_offset_gaps(scan("topic_records")))


def test_read_table_repartitions_only_underpartitioned_tables(
    spark, plan_of, small_tables, large_tables
):
    assert "Exchange" not in plan_of(read_table(spark, small_tables, "posts"))
    assert "Exchange" not in plan_of(
        read_table(spark, large_tables, "engagement_updates")
    )
    partition_ids = (
        read_table(spark, large_tables, "posts").select(spark_partition_id()).distinct()
    )
    assert 2 * partition_ids.count() > min(spark.sparkContext.defaultParallelism, 32)


def test_load_filter_is_pushed_down_to_scan(scan, plan_of):
    first_load, *_ = split_into_loads(scan("topic_records"), "appended_at")
    assert "LessThanOrEqual(appended_at" in plan_of(first_load)
