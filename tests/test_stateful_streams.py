"""What the stateful jobs write batch by batch. Each batch is a new start from the checkpoint."""

import re
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from moodwire.functions.keywords import Keywords
from moodwire.functions.times import HOUR
from moodwire.streaming.alerts import AlertRule, AlertsJob
from moodwire.streaming.archive import (
    ArchiveJob,
    WatermarkDedupJob,
    stream_dedup_within_horizon,
)
from moodwire.streaming.distinct_counts import DistinctCountsJob
from moodwire.streaming.results import LatestCountsJob
from moodwire.streaming.rising import RisingPostsJob
from moodwire.streaming.routing import RoutingJob
from moodwire.streaming.run import DRAIN, checkpoint_path
from moodwire.streaming.scoring import ScoringJob
from moodwire.streaming.sessions import SessionsJob
from moodwire.streaming.windows import HourlyCountsJob, SlidingSentimentJob
from tests.support import by_hand
from tests.support.rows import (
    FileStreamSource,
    at,
    delete_notice,
    feed_line,
    lose_last_commit,
    message,
    post,
    record,
    stored,
    table,
    collect_tuples,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "topic_records")


@pytest.fixture
def posts(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "posts")


@pytest.fixture
def feed_both(spark, tmp_path, posts):
    readings = FileStreamSource(spark, tmp_path, "engagement_updates")

    def feed(job, new_posts, new_readings):
        for inbox, rows in ((posts, new_posts), (readings, new_readings)):
            if rows is not None:
                inbox.add(*rows)
        running = job.start(posts.stream, readings.stream, DRAIN)
        running.awaitTermination()
        return running

    return feed


@pytest.fixture
def crash(folder):
    return lambda: lose_last_commit(checkpoint_path(folder))


def test_the_archive_gets_every_record_once(spark, topic, folder, crash):
    job = ArchiveJob(spark, folder)
    topic.feed(job, record(3, None), record(4, "é"))
    crash()
    topic.feed(job, record(9, "é", at(days=1)))
    assert collect_tuples(job.positions()) == [(0, 3, 3, 10, 1, 4)]
    assert {day.name for day in Path(folder).glob("day=*")} == {
        "day=2024-09-07",
        "day=2024-09-08",
    }


def test_ids_are_remembered_for_the_horizon_and_then_forgotten(
    spark, topic, folder, crash
):
    job = WatermarkDedupJob(spark, folder)
    one, two = message(1, "x"), message(2, "x")
    topic.feed(job, record(0, one, at(minutes=59)), record(1, one, at(minutes=60)))
    crash()
    topic.feed(job, record(2, one, at(minutes=119)), record(3, two, at(hours=9)))
    topic.feed(job, record(4, two, at(hours=9)))
    remembered = spark.read.format("statestore").load(checkpoint_path(folder))
    assert set(collect_tuples(remembered, "key.id_str")) == {("2",)}
    topic.feed(
        job, record(5, one, at(hours=10)), record(6, message(3, "very late"), at())
    )
    assert collect_tuples(job.passed.read(), "log_offset") == [(0,), (3,), (5,), (6,)]


def test_no_id_is_lost_or_passed_twice_within_an_hour(spark, awkward_tables):
    deliveries = defaultdict(list)
    for row in stored(awkward_tables, "topic_records"):
        if view := by_hand.detail_view(row["value"]):
            deliveries[view[0]].append(row["appended_at"])
    passed = dict(collect_tuples(stream_dedup_within_horizon(spark, awkward_tables)))
    assert passed.keys() == deliveries.keys()
    for id_str, times in deliveries.items():
        assert (
            1 <= passed[id_str] <= 1 + sum(time > min(times) + HOUR for time in times)
        )


def test_totals_fall_when_a_post_is_deleted(spark, topic, folder, classifier, crash):
    job = DistinctCountsJob(spark, folder, classifier, honour_deletes=True)
    first = [
        message(1, "Corv bad"),
        message(1, "other"),
        message(2, "good"),
        delete_notice(3),
    ]
    second = [
        delete_notice(1),
        delete_notice(1),
        message(2, "other"),
        message(3, "Corv bad"),
    ]
    topic.feed(job, *(record(offset, value) for offset, value in enumerate(first)))
    topic.feed(job, *(record(offset, value) for offset, value in enumerate(second, 10)))
    crash()
    topic.feed(job, record(20, message(1, "Corv bad")), record(21, delete_notice(3)))
    assert collect_tuples(job.totals.updates()) == [
        (0, "Corv", 1, 1, 0),
        (0, "Nuvel", 3, 1, 0),
        (1, "Corv", 1, 0, 2),
    ]
    assert collect_tuples(job.totals.read()) == [("Corv", 1, 0, 2), ("Nuvel", 3, 1, 0)]


def test_a_post_is_withdrawn_from_where_it_was_counted(
    spark, topic, folder, classifier
):
    job = DistinctCountsJob(spark, folder, classifier, honour_deletes=True)
    topic.feed(job, record(5, message(1, "good")))
    topic.feed(job, record(0, message(1, "Corv bad")))
    topic.feed(job, record(1, delete_notice(1)))
    assert collect_tuples(job.totals.read()) == [("Nuvel", 3, 0, 1)]
    # State that holds no time cannot be upset by a clock that is set back.
    state = spark.read.format("statestore").load(checkpoint_path(folder))
    assert "timestamp" not in state.schema.simpleString()


@pytest.mark.parametrize(
    ("make_job", "columns", "expected"),
    [
        (HourlyCountsJob, ("hour_start", "count"), [(at(), 3), (at(days=5), 1)]),
        (SessionsJob, ("last_at", "posts"), [(at(minutes=50), 3), (at(days=5), 1)]),
        (
            partial(AlertsJob, rule=AlertRule(3)),
            ("opened_hour", "peak_share"),
            [(at(), 2 / 3)],
        ),
    ],
    ids=["hourly", "sessions", "alerts"],
)
def test_a_post_days_out_of_order_counts_once(
    spark, posts, folder, classifier, make_job, columns, expected
):
    job = make_job(spark, folder, classifier)
    late = post(4, "bad", at(minutes=25))
    posts.feed(
        job, post(1, "bad"), post(2, "x", at(minutes=50)), post(3, "x", at(days=5))
    )
    posts.feed(job, late, post(1, "bad"))
    posts.feed(job, late)
    assert collect_tuples(job.read().groupBy(columns[0]).sum(columns[1])) == expected


def test_scored_records_and_their_totals_stay_in_step(
    spark, topic, folder, classifier, crash
):
    job = ScoringJob(spark, folder, classifier)
    topic.feed(job, record(0, message(1, "Corv bad")), record(1, "{}"))
    crash()
    topic.feed(job, record(2, message(1, "Corv bad")))
    assert collect_tuples(job.scored.read()) == [(0, 0, "Corv", 1), (0, 2, "Corv", 1)]
    assert collect_tuples(job.totals.read()) == [("Corv", 1, 2)]


def test_late_posts_are_set_aside(spark, posts, folder, classifier, crash):
    job = HourlyCountsJob(spark, folder, classifier)
    on_time = post(1, "good", received_at=at(hours=1))
    posts.feed(job, on_time, on_time, post(2, "good", created_at=None))
    assert collect_tuples(job.read()) == [(at(), "Nuvel", 3, 1, 0)]
    crash()
    posts.feed(job, on_time, post(3, "good", received_at=at(hours=1, microseconds=1)))
    assert collect_tuples(job.read()) == [(at(), "Nuvel", 3, 1, 1)]
    assert collect_tuples(job.late_posts.read(), "post_id") == [(3,)]


def test_only_changed_windows_are_written(spark, topic, folder, classifier):
    job = SlidingSentimentJob(spark, folder, classifier, step=timedelta(minutes=30))
    topic.feed(
        job, record(0, message(1, "bad"), at()), record(1, message(2, "x"), at(days=5))
    )
    topic.feed(job, record(2, message(3, "good"), at(minutes=30)))
    assert collect_tuples(job.updates.read_batch(1)) == [
        (at(), "Nuvel", 2, 1, 1, 0.0),
        (at(minutes=30), "Nuvel", 1, 0, 1, 1.0),
    ]
    assert job.read().count() == 5


def test_a_session_spans_restarts_and_is_written_when_over(
    spark, posts, folder, classifier, crash
):
    job = SessionsJob(spark, folder, classifier)
    apart = at(minutes=60, microseconds=1)
    posts.feed(job, post(1, "bad"))
    posts.feed(
        job, post(1, "bad"), post(2, "good", at(minutes=30)), post(3, "x", apart)
    )
    assert collect_tuples(job.closed.read()) == []
    crash()
    posts.feed(job, post(4, "x", at(hours=5), user_id=2))
    assert collect_tuples(job.closed.read()) == [
        (1, at(), at(minutes=30), 2, 1, 1),
        (1, apart, apart, 1, 0, 0),
    ]
    assert collect_tuples(job.open.read(), "user_id") == [(2,)]


def test_a_batch_of_sessions_is_cached_and_summed_up_once(
    spark, posts, folder, classifier, monkeypatch
):
    frame, calls = type(posts.stream), []

    def noting(method):
        return lambda rows: calls.append(method.__name__) or method(rows)

    for name in ("persist", "count", "collect"):
        monkeypatch.setattr(frame, name, noting(getattr(frame, name)))
    ran = posts.feed(SessionsJob(spark, folder, classifier), post(1, "bad"))
    assert calls == ["persist", "collect"]
    assert "rocksdbSstFileSize" in ran.lastProgress.stateOperators[0].customMetrics


def test_sessions_skip_nulls_and_copies_and_outlast_empty_batches(
    spark, posts, folder, classifier, crash
):
    job = SessionsJob(spark, folder, classifier)
    posts.feed(job, post(1, None), post(2, "bad", user_id=None))
    assert collect_tuples(job.read()) == []
    usable = post(3, "good"), post(None, "bad"), post(4, "", at(minutes=1))
    posts.feed(job, *usable, *usable)
    crash()
    posts.add()
    posts.feed(job)
    posts.feed(job, *usable)
    assert collect_tuples(job.read()) == [(1, at(), at(minutes=1), 3, 2, 1)]


def test_each_alert_opens_and_closes_once(spark, posts, folder, classifier, crash):
    def hour(number, *texts, first=0):
        numbered = enumerate(texts, number * 10 + first)
        return [post(post_id, text, at(hours=number)) for post_id, text in numbered]

    job = AlertsJob(spark, folder, classifier, AlertRule(min_posts=2))
    posts.feed(
        job, *hour(0, "bad", "bad", "x"), *hour(1, "good"), *hour(3, "bad", "bad")
    )
    assert collect_tuples(job.events.read(), "hour", "event") == [(at(), "opened")]
    crash()
    posts.feed(job, *hour(3, "x", "x", first=2), *hour(4, "bad", "bad"))
    job.finish()
    assert collect_tuples(job.events.read(), "hour", "event") == [
        (at(), "opened"),
        (at(hours=3), "closed"),
        (at(hours=4), "opened"),
    ]
    assert collect_tuples(job.read()) == [
        ("Nuvel", at(), at(hours=3), 2 / 3),
        ("Nuvel", at(hours=4), None, 1.0),
    ]


def test_readings_match_an_earlier_or_later_post(
    spark, posts, tmp_path, classifier, crash
):
    job = RisingPostsJob(spark, str(tmp_path / "output"), classifier)
    readings = FileStreamSource(spark, tmp_path, "engagement_updates")
    posts.add(post(1, "good"), post(3, "x"))
    readings.add((2, at(hours=6), 100), (2, at(hours=7), 500), (3, at(), 99))
    job.start(posts.stream, readings.stream, DRAIN).awaitTermination()
    assert collect_tuples(job.read()) == []
    waiting_files = job.waiting.read().inputFiles()
    crash()
    posts.add(post(2, "bad", received_at=at(days=30)))
    readings.add((1, at(hours=2), 120), (1, at(hours=1), 110), (1, at(seconds=-1), 900))
    job.start(posts.stream, readings.stream, DRAIN).awaitTermination()
    assert collect_tuples(job.read()) == [
        (1, "Nuvel", 3, at(hours=1), 120),
        (2, "Nuvel", 1, at(hours=6), 100),
    ]
    assert collect_tuples(job.waiting.read()) == [
        (2, at(hours=6), 100),
        (2, at(hours=7), 500),
    ]
    assert set(waiting_files) < set(job.waiting.read().inputFiles())


def test_posts_are_read_once_and_only_new_ones_call_up_waiting_readings(
    spark, feed_both, folder, classifier, monkeypatch
):
    job = RisingPostsJob(spark, folder, classifier)
    ran = feed_both(job, [post(number, "good") for number in range(5)], [])
    assert ran.lastProgress.numInputRows == 5
    monkeypatch.setattr(job.waiting, "read", None)
    feed_both(job, [post(9, "never liked")], [(1, at(), 100)])
    assert collect_tuples(job.read()) == [(1, "Nuvel", 3, at(), 100)]


def test_rising_posts_with_nulls_and_differing_copies(
    spark, feed_both, folder, classifier
):
    job = RisingPostsJob(
        spark, folder, replace(classifier, keywords=Keywords(("Tea", "Coffee")))
    )
    unusable = [post(None, "good"), post(1, None), post(2, "good", created_at=None)]
    copies = [
        post(3, "tea is bad"),
        post(3, "great, love it"),
        post(4, ""),
        post(4, ""),
    ]
    readings = [(post_id, at(), 100) for post_id in (None, 1, 2, 3, 4, 4)]
    feed_both(job, unusable + copies, [*readings, (3, None, 900), (3, at(), None)])
    feed_both(job, [], [])
    feed_both(job, [post(1, "great, love it")], [])
    assert collect_tuples(job.read()) == [
        (1, "Coffee", 4, at(), 100),
        (3, "Tea", 1, at(), 100),
        (4, "Coffee", 0, at(), 100),
    ]


def test_either_stream_may_be_idle_for_a_batch(spark, feed_both, folder, classifier):
    job = RisingPostsJob(spark, folder, classifier)
    feed_both(job, [post(1, "good")], None)
    feed_both(job, None, [(1, at(), 100), (2, at(), 200)])
    feed_both(job, [post(2, "bad")], None)
    assert collect_tuples(job.read()) == [
        (1, "Nuvel", 3, at(), 100),
        (2, "Nuvel", 1, at(), 200),
    ]


def test_a_clock_that_is_set_back_loses_no_match(
    spark, feed_both, folder, classifier, crash
):
    job = RisingPostsJob(spark, folder, classifier)
    feed_both(job, [post(1, "good")], [(2, at(), 100)])
    # The first batch is repeated with a made-up time, centuries ahead of the second.
    crash()
    offsets = Path(checkpoint_path(folder), "offsets", "0")
    offsets.write_text(
        re.sub(r'("batchTimestampMs":\d+)', r"\g<1>0", offsets.read_text())
    )
    offsets.with_name(".0.crc").unlink(missing_ok=True)
    feed_both(job, [post(2, "bad")], [(1, at(), 100)])
    assert collect_tuples(job.read(), "post_id", "sentiment") == [(1, 3), (2, 1)]


def test_replayed_totals_do_not_set_the_table_back(spark, tmp_path, folder, crash):
    job = LatestCountsJob(spark, folder)
    messages = FileStreamSource(spark, tmp_path, "count_messages")
    messages.feed(job, (1, at(hours=2), "Corv,1,5"), (1, at(), "Corv,9,1"))
    crash()
    messages.feed(
        job, (1, at(hours=3), "Corv,1,4"), (1, at(hours=1), "Corv,1,5"), (1, at(), None)
    )
    assert collect_tuples(job.read()) == [(1, "Corv", 1, 5, at(hours=1))]
    assert collect_tuples(job.quarantine.read(), "value") == [(None,), ("Corv,9,1",)]


def test_each_label_has_its_own_output(spark, tmp_path, folder, crash):
    terms = [(1, "tax", "Tax"), (2, "vat", "Tax"), (3, "vat", "../a")]
    rules = table(spark, "keyword_rules", terms)
    job = RoutingJob(spark, folder, rules)
    feed = FileStreamSource(spark, tmp_path, "feed_lines")
    feed.feed(
        job, feed_line(1, message(1, "tax and VAT")), feed_line(2, message(2, "taxi"))
    )
    crash()
    feed.feed(job, feed_line(3, message(1, "tax")))
    assert collect_tuples(job.read(), "label", "line_id") == [
        ("../a", 1),
        ("Tax", 1),
        ("Tax", 3),
    ]
    assert len(list(Path(folder).glob("output=*"))) == 2
