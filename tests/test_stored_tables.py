"""Test incrementally maintained tables with out-of-order, replayed and interrupted loads."""

from datetime import date

import pytest

from moodwire.plans.counts import DailyCounts, backfill
from moodwire.plans.export_table import load_exports
from moodwire.plans.rescoring import ScoreStore
from moodwire.plans.stored_posts import Engagement, ActivePosts, TypedPosts
from tests.support.rows import (
    LEXICON,
    at,
    delete_notice,
    message,
    post,
    record,
    table,
    collect_tuples,
)

DAYS = [date(2024, 9, day) for day in (7, 8, 9)]


def test_upsert_takes_entire_row_from_latest_delivery(spark, folder):
    older_load = [
        record(0, message(1, "old", favorite_count=5)),
        record(1, delete_notice(1)),
    ]
    newer_load = [record(2, message(1, "new", reply_count=3, user={"id": 8}))]
    typed_posts = TypedPosts(spark, folder)
    for load in (older_load, newer_load, older_load):
        typed_posts.add(table(spark, "topic_records", load))
    assert collect_tuples(typed_posts.read()) == [
        (1, None, 8, "new", None, None, 3, at(seconds=2))
    ]
    quarantined = collect_tuples(
        typed_posts.quarantine.read(), "partition_no", "log_offset", "value"
    )
    assert quarantined == [(0, 1, delete_notice(1).encode())]


def test_tombstone_prevents_reinserting_deleted_post(spark, folder, classifier):
    active_posts = ActivePosts(spark, folder, classifier)
    loads = [
        [
            record(5, message(1, "bad")),
            record(6, delete_notice(2)),
            record(7, message(3, "bad")),
        ],
        [
            record(8, delete_notice(1)),
            record(9, message(2, "x")),
            record(0, message(3, "good")),
        ],
    ]
    for load in (*loads, loads[0]):
        active_posts.add(table(spark, "topic_records", load))
    assert collect_tuples(active_posts.read()) == [(3, "Nuvel", 3)]
    assert collect_tuples(active_posts.table.read().filter("deleted")) == [
        (1, None, True),
        (2, None, True),
    ]
    active_posts.table.compact()
    on_disk_df = spark.read.parquet(f"{folder}/table", recursiveFileLookup=True)
    assert collect_tuples(on_disk_df, "id", "delivery.sentiment") == [
        (1, None),
        (2, None),
        (3, 3),
    ]


def test_stale_engagement_update_does_not_overwrite_newer_values(spark, folder):
    engagement = Engagement(spark, folder)
    engagement.add(
        table(spark, "engagement_updates", [(1, at(hours=2), 3), (2, at(), None, None)])
    )
    engagement.add_posts(
        table(spark, "posts", [post(1, None, favorite_count=9, retweet_count=4)])
    )
    engagement.add(
        table(spark, "engagement_updates", [(1, at(hours=1), 50), (1, at(hours=2), 2)])
    )
    assert collect_tuples(engagement.read()) == [
        (1, 3, 4, at(hours=2), True),
        (2, None, None, at(), False),
    ]


def test_backfill_overwrites_only_recomputed_days(spark, folder, classifier):
    def make_records_df(text, days):
        rows = [record(day, message(1, text), at(days=day)) for day in days]
        return table(spark, "topic_records", rows)

    backfill(make_records_df("bad", [0, 1, 2]), classifier, folder)
    counts_df = backfill(
        make_records_df("good", [0, 1]), classifier, folder, DAYS[1], DAYS[2]
    )
    assert collect_tuples(counts_df) == [
        (day, "Nuvel", sentiment, 1) for day, sentiment in zip(DAYS, (1, 3, 1))
    ]


def test_interrupted_incremental_load_can_be_retried(
    spark, folder, classifier, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    daily_counts = DailyCounts(spark, folder, classifier)
    daily_counts.add(
        table(spark, "posts", [post(1, "bad"), post(2, "bad", at(days=1))])
    )
    unaffected_files = daily_counts.table.read([str(DAYS[1])]).inputFiles()
    incremental_df = table(
        spark, "posts", [post(1, "bad"), post(3, "bad", received_at=at(days=5))]
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_counts.table, "merge", raise_interrupted)
        daily_counts.add(incremental_df)
    daily_counts.add(incremental_df)
    assert collect_tuples(daily_counts.read()) == [
        (DAYS[0], "Nuvel", 1, 2, 1),
        (DAYS[1], "Nuvel", 1, 1, 0),
    ]
    assert daily_counts.table.read([str(DAYS[1])]).inputFiles() == unaffected_files


def test_load_exports_is_idempotent(spark, folder):
    lines = ["header", "corv,,7,n/a,3,extra", None, "Corv,cut", "Corv,x,1,1,5"]
    lines_df = table(
        spark, "export_lines", [(9, *line) for line in enumerate(lines, 1)]
    )
    for _ in range(2):
        assert collect_tuples(load_exports(lines_df, folder)) == [
            (9, 2, "Corv", "", 7, None, 3)
        ]
    quarantine_df = spark.read.parquet(f"{folder}/quarantine", recursiveFileLookup=True)
    expected_reasons = [(3, "null line"), (4, "too few fields"), (5, "invalid class")]
    assert collect_tuples(quarantine_df, "line_no", "reason") == expected_reasons


def test_lexicon_edits_update_stored_scores(spark, folder):
    store = ScoreStore(spark, folder)
    store.use_lexicon(table(spark, "lexicon", LEXICON.items()))
    store.add(table(spark, "posts", [post(1, "good"), post(2, "bad")]))
    store.add(table(spark, "posts", [post(2, "bad"), post(3, "not meh"), post(4, "")]))
    edits = [
        (2, "good", 3),
        (1, "good", -5),
        (3, "bad", None),
        (4, "meh", -1),
        (5, "x", None),
    ]
    changes_df = store.apply_edits(table(spark, "lexicon_edits", edits))
    assert collect_tuples(changes_df) == [(2, "Nuvel", 1, 2), (3, "Nuvel", 2, 3)]
    scores = collect_tuples(store.scores.read(), "post_id", "score", "sentiment")
    assert scores == [(1, 3, 3), (2, 0, 2), (3, 1, 3), (4, None, 0)]
    assert "bad" not in dict(collect_tuples(store.lexicon.read()))
