"""Tests for the ingest, live counts, export and report jobs, including chaining and recovery."""

from collections import Counter
from pathlib import Path

import pytest

from moodwire.functions.formats import EXPORT_HEADER
from moodwire.plans.report import RefusedFilesError, run_folder_report, run_report
from moodwire.session import session_settings
from moodwire.sources.csv_files import read_numbered_lines
from moodwire.sources.topics import FolderTopic
from moodwire.streaming import steps
from moodwire.streaming.chains import FeedCountsChain, run_feed_report
from moodwire.streaming.export import ExportJob
from moodwire.streaming.ingest import IngestJob
from moodwire.streaming.live_counts import ConsoleCountsJob, PublishedCountsJob
from moodwire.streaming.run import DRAIN, checkpoint_path
from tests.support import by_hand
from tests.support.rows import (
    FileStreamSource,
    at,
    feed_line,
    lose_last_commit,
    message,
    record,
    stored,
    table,
    collect_tuples,
)


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "topic_records")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "feed_lines")


def published(spark, topic):
    records = topic.read(spark).collect()
    assert all(row.msg_key is None for row in records)
    return sorted(row.value.decode() for row in records)


def test_ingest_publishes_tracked_lines_exactly_once(spark, feed, folder):
    job = IngestJob(
        FolderTopic(f"{folder}/topic"), checkpoint_path(folder), terms=("tea",)
    )
    first, second = f" {message(1, 'Tea!')}\r\n", message(2, "#tea")
    feed.feed(
        job, feed_line(1, first), feed_line(2, first), feed_line(3, message(3, "team"))
    )
    lose_last_commit(job.checkpoint)
    feed.feed(job, feed_line(4, second), feed_line(5, None))
    assert published(spark, job.topic) == [first, first, second]


def test_console_sink_emits_only_updated_totals(spark, topic, folder, classifier):
    job = ConsoleCountsJob(classifier, folder)
    topic.feed(job, record(0, message(1, "Corv bad")), record(1, message(2, "good")))
    second_query = topic.feed(
        job, record(2, message(1, "Corv bad")), record(3, "not json")
    )
    assert second_query.lastProgress.sink.numOutputRows == 1
    assert "Console" in second_query.lastProgress.sink.description
    assert collect_tuples(job.read(spark)) == [("Corv", 1, 2), ("Nuvel", 3, 1)]


def test_published_totals_recover_after_crash(spark, topic, folder, classifier):
    job = PublishedCountsJob(
        classifier, FolderTopic(f"{folder}/results"), checkpoint_path(folder)
    )
    negative = message(1, "Corv bad")
    positive = message(2, "good")
    topic.feed(job, record(0, negative), record(1, positive), record(2, positive))
    topic.feed(job, record(3, negative), record(4, negative))
    lose_last_commit(job.checkpoint)
    topic.feed(job, record(5, positive))
    duplicates = ["Corv,1,3"] * 2
    assert published(spark, job.topic) == [
        "Corv,1,1",
        *duplicates,
        "Nuvel,3,2",
        "Nuvel,3,3",
    ]
    assert collect_tuples(job.read(spark)) == [("Corv", 1, 3), ("Nuvel", 3, 3)]


def test_export_keeps_first_valid_record_per_id(spark, topic, folder, classifier):
    topic.feed(
        ExportJob(spark, folder, classifier),
        record(0, message(1, "later partition"), at(), partition=1),
        record(
            5, message(1, ' #Corv, "bad" ', favorite_count=7, retweet_count="2"), at()
        ),
        record(6, message(2, None)),
        record(7, message(3, "http://t.example")),
    )
    lose_last_commit(checkpoint_path(folder))
    job = ExportJob(spark, folder, classifier)
    topic.feed(
        job,
        record(8, message(1, "again"), at(days=9)),
        record(9, message(2, "a \\ good")),
    )
    files = [path.read_text().splitlines() for path in Path(folder).rglob("*.csv")]
    assert {lines[0] for lines in files} == {EXPORT_HEADER}
    assert sorted(line for lines in files for line in lines[1:]) == [
        "Corv, Corv   bad  ,7,2,1",
        "Nuvel,,,,0",
        "Nuvel,a \\ good,,,3",
    ]
    assert ("Nuvel", "", None, None, 0) in collect_tuples(job.read())


def test_export_stores_only_ids_in_rocksdb_state(spark, topic, folder, classifier):
    original_settings = spark.conf.getAll
    query = topic.feed(
        ExportJob(spark, folder, classifier), record(0, message(1, "some text"))
    )
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    state_df = spark.read.format("statestore").load(checkpoint_path(folder))
    assert collect_tuples(state_df, "key.*", "value.*") == [("1", 1)]
    assert spark.conf.getAll == original_settings


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 400)]
    (tmp_path / "a.csv").write_text("\r\n".join(lines) + "\r\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = read_numbered_lines(spark, str(tmp_path))
    assert collect_tuples(lines_df, "line_no", "line") == list(enumerate(lines, 1))


@pytest.fixture
def export_lines(spark):
    valid = [
        "Corv, a ,1,0,0",
        "CORV,c,0,0,2",
        "corv,d,0,0,4",
        "Nuvel,,0,0,1",
        "Corvette,e,0,0,3",
    ]
    files = [valid, ["Corv,fine,0,0,1", "Corv,bad class,0,0,5"]]
    rows = [
        (file_id, n, line)
        for file_id in (0, 1)
        for n, line in enumerate(files[file_id], 2)
    ]
    return table(spark, "export_lines", rows)


def test_report_prints_rejected_files(export_lines, folder, capsys):
    run_report(export_lines, folder)
    assert capsys.readouterr().out.splitlines() == [
        "==========Report==========",
        "There are 3 tweets about Corv, 1 are negative, 1 are positive",
        "There are 2 tweets about Nuvel, 1 are negative, 1 are positive",
        "Refused file 1: line 3 is bad. "
        f"All 1 refused files are listed in {folder}/batch-000000000",
    ]


def test_report_writes_full_rejected_file_list_to_given_path(spark, folder):
    run_report(
        table(spark, "export_lines", [(file_id, 2, None) for file_id in range(30)]),
        folder,
    )
    rejected_df = spark.read.csv(folder, header=True, recursiveFileLookup=True)
    assert collect_tuples(rejected_df) == sorted(
        (str(file_id), "2") for file_id in range(30)
    )


def test_folder_report_skips_headers_and_detects_invalid_lines_across_splits(
    spark, tmp_path
):
    valid = ["Corv,a,0,0,1"] * 100
    (tmp_path / "a.csv").write_text("\n".join(valid))
    (tmp_path / "b.csv").write_text(
        "\n".join([EXPORT_HEADER, *valid, "", *valid, "cut"])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        totals_df = run_folder_report(spark, str(tmp_path), f"{tmp_path}/_refused")
    assert collect_tuples(totals_df) == [("Corv", 99, 99, 0), ("Nuvel", 0, 0, 0)]
    rejected_csv = "".join(
        path.read_text() for path in tmp_path.glob("_refused/*/*.csv")
    )
    assert rejected_csv.endswith("b.csv,102\n")


def test_strict_report_raises_on_invalid_line(export_lines, folder, capsys):
    with pytest.raises(RefusedFilesError, match="file 1: line 3"):
        run_report(export_lines, folder, strict=True)
    assert capsys.readouterr().out == ""


def test_feed_report_processes_input_incrementally(feed, folder, classifier):
    feed.add(
        feed_line(1, message(1, "bad http://t.example/corv")),
        feed_line(2, message(2, "x")),
    )
    totals_df = run_feed_report(feed.stream, folder, classifier)
    assert collect_tuples(totals_df) == [("Corv", 0, 0, 0), ("Nuvel", 1, 1, 0)]
    feed.add(
        feed_line(3, message(1, "Corv bad")), feed_line(4, message(4, "Corv good"))
    )
    for _ in range(2):
        totals_df = run_feed_report(feed.stream, folder, classifier)
        assert collect_tuples(totals_df) == [("Corv", 1, 0, 1), ("Nuvel", 1, 1, 0)]


def test_counts_job_catches_up_on_ingested_backlog(spark, feed, folder, classifier):
    chain = FeedCountsChain(folder, classifier)
    for line_id in range(2):
        feed.feed(chain.ingest, feed_line(line_id, message(1, "Corv bad")))
    feed.add(
        feed_line(2, message(2, "Nuvel good")), feed_line(3, message(3, "untracked"))
    )
    for query in chain.start(feed.stream, DRAIN):
        query.awaitTermination()
    assert collect_tuples(chain.counts.read(spark)) == [("Corv", 1, 2), ("Nuvel", 3, 1)]


def test_bounded_batches_cover_all_topic_records(spark, awkward_tables):
    sizes = [
        size
        for _, size in collect_tuples(
            steps.source_bounded_batches(spark, awkward_tables)
        )
    ]
    assert sum(sizes) == len(stored(awkward_tables, "topic_records"))
    assert max(sizes) < sum(sizes) / 4 + 1


def test_running_counts_increase_monotonically_to_final_totals(spark, awkward_tables):
    lexicon = {row["word"]: row["weight"] for row in stored(awkward_tables, "lexicon")}
    posts = (
        by_hand.live_view(row["value"])
        for row in stored(awkward_tables, "topic_records")
    )
    totals = {}
    for _, keyword, sentiment, count in collect_tuples(
        steps.stream_running_counts(spark, awkward_tables)
    ):
        assert count > totals.get((keyword, sentiment), 0)
        totals[keyword, sentiment] = count
    assert totals == Counter(
        by_hand.classify(post[1], lexicon) for post in posts if post
    )
