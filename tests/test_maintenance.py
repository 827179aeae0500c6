"""Hand-computed test cases for lag, reconciliation, schema drift, post recovery and compaction."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import day, input_file_name, regexp_extract

from moodwire.plans import job_health, texts
from moodwire.plans.originals import recover_originals
from moodwire.plans.schema_drift import field_usage
from moodwire.sources import files
from moodwire.sources.progress import SavedProgress
from moodwire.sources.topics import FolderTopic
from moodwire.streaming.archive import ArchiveJob
from moodwire.streaming.compaction import CompactedArchive, compact_topic_archive
from moodwire.streaming.live_counts import PublishedCountsJob
from moodwire.streaming.run import DRAIN
from tests.support.rows import (
    LEXICON,
    FileStreamSource,
    at,
    delete_notice,
    message,
    record,
    table,
    collect_tuples,
    write_tables,
)


def test_consumer_lag_uses_latest_saved_offset_and_counts_records(spark, tmp_path):
    records = [record(offset, None) for offset in (10, 11, 1024, 5000)]
    saved_offsets = [
        (1, 0, at(), 5000),
        (1, 0, at(hours=1), 11),
        (1, 0, at(hours=2), None),
    ]
    saved_offsets += [
        (2, 0, at(), None),
        (3, 0, at(), 9000),
        (3, 0, at(), 12),
        (3, 7, at(), 4),
    ]
    data_dir = write_tables(
        tmp_path, topic_records=records, saved_offsets=saved_offsets
    )
    assert collect_tuples(job_health.consumer_lag_by_partition(spark, data_dir)) == [
        (1, 0, 11, 5001, 4990, 3, at(seconds=11)),
        (2, 0, None, 5001, 4991, 4, at(seconds=10)),
        (3, 0, 9000, 5001, 0, 0, None),
        (3, 7, 4, None, None, 0, None),
    ]


def test_reconciliation_recounts_run_up_to_last_saved_offset(spark, tmp_path):
    post_texts = ["Corv bad", "Corv bad", "good", "x", "Corv bad"]
    published = [
        (1, at(), "Corv,1,2"),
        (1, at(), "Nuvel,2,1"),
        (1, at(hours=2), "Nuvel,3,1"),
    ]
    data_dir = write_tables(
        tmp_path,
        lexicon=LEXICON.items(),
        topic_records=[
            record(n, message(7, text)) for n, text in enumerate(post_texts)
        ],
        saved_offsets=[(1, 0, at(), 1), (1, 0, at(hours=1), 4), (2, 0, at(), 1)],
        run_messages=[*published, (1, at(), "nuvel,3,1"), (3, at(), "Corv,1,1")],
    )
    actual = collect_tuples(job_health.reconcile_published_counts(spark, data_dir))
    assert len(actual) == 10
    assert [row for row in actual if row[3] or row[4]] == [
        (1, "Corv", 1, 2, 1, 1, "overcounted"),
        (1, "Nuvel", 2, 1, 1, 0, "ok"),
        (1, "Nuvel", 3, 0, 1, -1, "lost"),
    ]


def test_stopped_job_reports_lag_and_reconciles(spark, tmp_path, folder, classifier):
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    job = PublishedCountsJob(
        classifier, FolderTopic(f"{folder}/results"), f"{folder}/_checkpoint"
    )
    topic.feed(job, record(0, message(1, "bad")), record(1, message(2, "bad")))
    topic.add(record(5, message(3, "bad")), record(2, None, partition=1))
    records = FolderTopic(str(topic.path)).read(spark)
    progress = SavedProgress(spark, job.checkpoint)
    assert collect_tuples(
        job_health.consumer_lag(progress.positions(records), records)
    ) == [
        (0, 5, 6, 1, 1, at(seconds=5)),
        (1, None, 3, 1, 1, at(seconds=2)),
    ]
    actual = job_health.reconcile_job(
        progress, job.topic.read(spark), records, classifier
    )
    assert collect_tuples(actual, "recounted", "status") == [(0, "ok")] * 9 + [
        (2, "ok")
    ]


def test_kafka_offsets_come_from_last_committed_batch(spark, folder):
    # Build a fake checkpoint in the layout that Spark writes for its Kafka source.
    offset_files = {
        f"offsets/{n}": "v1\n{}\n" + json.dumps({"posts": {"0": n + 1}}) for n in (0, 1)
    }
    for name, text in {"metadata": "{}", "commits/0": "v1", **offset_files}.items():
        files.write_text(spark, f"{folder}/{name}", text)
    rows = [record(0, None), record(1, None), record(0, None, partition=1)]
    records = table(spark, "topic_records", rows)
    progress = SavedProgress(spark, folder)
    assert collect_tuples(progress.positions(records)) == [(0, 1), (1, None)]
    assert collect_tuples(
        progress.records_read(records), "partition_no", "log_offset"
    ) == [(0, 0)]


def test_field_usage_finds_nested_fields_and_counts_once_per_record(spark):
    first = [
        '{"a":{"b":{"c":1}},"a.b":{},"n":null}',
        ' {"n":1.0,"l":[{"x":1}]} ',
        "[1]",
        "{} x",
    ]
    second = [
        '{"n":9223372036854775808,"\\u0041":"s","t":true}',
        "{}",
        '{"n":1e2}',
        "{}",
        None,
    ]
    rows = [
        record(0, text, at(days=n))
        for n, batch in enumerate((first, second))
        for text in batch
    ]
    day1, day2 = date(2024, 9, 7), date(2024, 9, 8)
    assert collect_tuples(field_usage(table(spark, "topic_records", rows))) == [
        (day1, "a", "object", 1, 0.5, day1),
        (day1, "a.b", "object", 1, 0.5, day1),
        (day1, "a.b.c", "integer", 1, 0.5, day1),
        (day1, "l", "array", 1, 0.5, day1),
        (day1, "n", "null", 1, 0.5, day1),
        (day1, "n", "number", 1, 0.5, day1),
        (day2, "A", "string", 1, 0.25, day2),
        (day2, "n", "number", 2, 0.5, day1),
        (day2, "t", "boolean", 1, 0.25, day2),
    ]


def test_originals_are_recovered_from_first_repost(spark, classifier, folder):
    def build_repost(post_id, text, original_id, original_text):
        return message(
            post_id, text, retweeted_status={"id": original_id, "text": original_text}
        )

    values = [
        build_repost(10, "RT it is", 1, "it is bad, Corv"),
        build_repost(10, "again", 4, "ignored"),
    ]
    values += [
        build_repost(11, "RT Corv", 1, "edited"),
        build_repost(12, "good", 2, "good"),
        message(2, "x"),
    ]
    values += [build_repost(13, "x", 3, "gone"), delete_notice(3), delete_notice(11)]
    values += [build_repost(14, "x", "5", "quoted id"), build_repost(15, "x", 6, None)]
    records = table(spark, "topic_records", [record(*row) for row in enumerate(values)])
    assert collect_tuples(recover_originals(records, classifier, folder)) == [
        (1, "it is bad, Corv", "Corv", 1, False, 2, 1, 2),
        (2, "good", "Nuvel", 3, True, 1, 0, 0),
    ]


def test_compaction_rewrites_only_affected_days(spark, tmp_path, folder, monkeypatch):
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    job = ArchiveJob(spark, folder)
    repost = message(9, "x", retweeted_status={"id": "1"})
    topic.feed(
        job, record(0, repost), record(1, "{", at(days=1)), record(2, "{}", at(days=2))
    )
    topic.feed(job, record(3, delete_notice(1), at(days=2)))
    archive = CompactedArchive(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(files, "rename", lambda *_: 1 / 0)
        archive.compact()
    assert archive.superseded() == []
    assert archive.compact() == ["2024-09-07", "2024-09-09"]
    for path in archive.superseded():
        Path(path.removeprefix("file:")).unlink()
    assert archive.compact() == []
    assert len(archive.read().inputFiles()) == 3
    topic.feed(job, record(4, '{"id_str":1}', at(days=3)))
    assert archive.compact() == ["2024-09-10"]
    assert collect_tuples(archive.read(), "log_offset", "erased", "value") == [
        (0, True, None),
        (1, False, b"{"),
        (2, False, b"{}"),
        (3, False, delete_notice(1).encode()),
        (4, True, None),
    ]


@pytest.mark.parametrize(
    ("file_records", "large_day_files"), [(100_000, 3), (25_000, 12)]
)
def test_compaction_writes_one_day_per_task_and_splits_large_days(
    spark, tmp_path, folder, file_records, large_day_files
):
    topic = FolderTopic(str(tmp_path / "topic"))
    job = ArchiveJob(spark, folder)
    records = spark.range(300_000, numPartitions=16).selectExpr(
        "id AS log_offset",
        "0L AS partition_no",
        "make_timestamp_ntz(2024, 9, if(id % 30 = 0, 8, 7), 12, 0, 0) AS appended_at",
        f"if(id = 1, '{delete_notice(2)}', to_json(struct(id))) AS value",
    )
    topic.append(records)
    job.start(topic.read_stream(spark).repartition(2), DRAIN).awaitTermination()
    archive = CompactedArchive(spark, folder)
    assert archive.compact(file_records) == ["2024-09-07", "2024-09-08"]

    task_id = regexp_extract(input_file_name(), r"/part-(\d+)", 1)
    counts_by_task = collect_tuples(
        archive.read().groupBy(task_id, day("appended_at")).count()
    )
    assert (
        len({task_id for task_id, _, _ in counts_by_task}) == len(counts_by_task) == 4
    )
    assert max(count for _, _, count in counts_by_task) <= 100_000
    counts_by_file = dict(
        collect_tuples(archive.read().groupBy(input_file_name()).count())
    )
    assert len(counts_by_file) == large_day_files + 1
    assert max(counts_by_file.values()) <= file_records
    assert sum(counts_by_file.values()) == 300_000
    assert collect_tuples(archive.read().filter("erased"), "log_offset", "value") == [
        (2, None)
    ]


def test_compaction_purges_deleted_text_from_all_files(spark, tmp_path):
    values = [message(1, "secret"), message(2, "kept"), delete_notice(1)]
    data_dir = write_tables(
        tmp_path, topic_records=[record(*row) for row in enumerate(values)]
    )
    (path,) = compact_topic_archive(spark, data_dir).inputFiles()
    root = Path(path.removeprefix("file:").partition("/compacted/")[0])
    all_records = spark.read.parquet(*map(str, root.rglob("*.parquet")))
    assert collect_tuples(all_records, "value") == [
        (None,),
        (values[2].encode(),),
        (values[1].encode(),),
    ]


def test_default_scorer_mostly_agrees_with_supplied_lexicon(spark, medium_tables):
    def get_polarities(query):
        scored = collect_tuples(query(spark, medium_tables), "post_id", "sentiment")
        return [(sentiment > 2) - (sentiment < 2) for _, sentiment in scored]

    pairs = list(
        zip(
            get_polarities(texts.score_posts),
            get_polarities(texts.score_with_default_scorer),
            strict=True,
        )
    )
    for polarity in (-1, 0, 1):
        assert pairs.count((polarity, polarity)) >= 0.45 * sum(
            supplied == polarity for supplied, _ in pairs
        )
    non_neutral_matches = [
        supplied == default for supplied, default in pairs if supplied and default
    ]
    assert sum(non_neutral_matches) >= 0.85 * len(non_neutral_matches)
