"""Test file-backed topics and their consumption in bounded, ordered micro-batches."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodwire.sources.topics import FolderTopic
from moodwire.streaming.intake import Batching, drain_tables, start_on_sources
from moodwire.streaming.run import DRAIN, start_foreach_batch
from tests.support.rows import (
    FileStreamSource,
    at,
    post,
    record,
    table,
    collect_tuples,
    write_table,
)


class BatchCollector:
    """Test job that collects one column per micro-batch and can fail once at batch `fail_at`."""

    def __init__(self, folder, column, fail_at=None):
        self._folder = folder
        self._column = column
        self._fail_at = fail_at
        self.batches, self.batches_at_starts = [], []

    def start(self, stream_df, trigger):
        self.batches_at_starts.append(len(self.batches))
        return start_foreach_batch(stream_df, self._note, self._folder, trigger)

    def drain(self, spark, batching, **sources):
        *_, query = start_on_sources(
            self.start, spark, sources, self._folder, batching, DRAIN
        )
        query.awaitTermination()

    def _note(self, batch_df, batch_id):
        if batch_id == self._fail_at:
            self._fail_at = None
            raise RuntimeError("made to fail")
        self.batches.append(
            [value for (value,) in collect_tuples(batch_df, self._column)]
        )


def test_folder_topic_is_compressed_and_read_in_bounded_batches(
    spark, tmp_path, folder
):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.append(
        table(spark, "topic_records", [record(n, "x") for n in range(10)]).coalesce(1)
    )
    job = BatchCollector(folder, "log_offset")
    job.drain(spark, Batching(4), topic_records=topic)
    assert sorted(map(len, job.batches)) == [2, 4, 4]
    file_metadata = pq.read_metadata(next((tmp_path / "topic").glob("*.parquet")))
    assert file_metadata.row_group(0).column(0).compression == "SNAPPY"
    with pytest.raises(ValueError, match="under 4 records"):
        job.drain(spark, Batching(3), topic_records=topic)
    with pytest.raises(ValueError, match="with a batch size"):
        job.drain(spark, Batching(), topic_records=topic)


def test_preserves_order_and_batch_size_limit_across_files_and_failure(
    spark, tmp_path, folder
):
    rows = Random(5).sample([record(n, None, at(hours=n // 30)) for n in range(40)], 40)
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    job = BatchCollector(folder, "log_offset", fail_at=2)
    for part in range(3):
        topic.add(*rows[part::3])
    with pytest.raises(StreamingQueryException, match="made to fail"):
        job.drain(spark, Batching(7, ordered=True), topic_records=str(topic.path))
    topic.add(record(40, None, at(hours=2)))
    job.drain(spark, Batching(7, ordered=True), topic_records=str(topic.path))
    assert [offset for batch in job.batches for offset in batch] == list(range(41))
    assert max(map(len, job.batches)) == 7


def test_reads_restored_file_with_old_modification_time(spark, tmp_path, folder):
    topic = FileStreamSource(spark, tmp_path, "topic_records")
    job = BatchCollector(folder, "log_offset")
    topic.feed(job, record(1, None))
    os.utime(
        write_table(topic.path / "old.parquet", "topic_records", [record(0, None)]),
        (1, 1),
    )
    topic.feed(job)
    assert job.batches == [[1], [0]]


@pytest.mark.parametrize("parts", [1, 5])
def test_drain_tables_restarts_mid_stream_and_reads_each_row_once(
    spark, tmp_path, folder, parts
):
    (tmp_path / "posts.parquet").mkdir()
    for part in range(parts):
        rows = [post(post_id, "x") for post_id in range(part, 20, parts)]
        write_table(tmp_path / "posts.parquet" / f"{part}.parquet", "posts", rows)
    job = BatchCollector(folder, "post_id")
    drain_tables(job.start, spark, str(tmp_path), "posts", ordered=True)
    assert job.batches == [list(range(10)), list(range(10, 20))]
    assert job.batches_at_starts == [0, 1]


@pytest.mark.parametrize("ordered", [True, False])
def test_batch_size_limit_holds_with_duplicate_rows(spark, tmp_path, folder, ordered):
    source_path = write_table(tmp_path / "capture", "posts", [post(1, "x")] * 10)
    job = BatchCollector(folder, "post_id")
    job.drain(spark, Batching(4, ordered), posts=source_path)
    assert sorted(map(len, job.batches)) == [2, 4, 4]
