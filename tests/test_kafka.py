"""Tests for Kafka topics using a fake connector. Broker addresses are placeholders."""

import json
from datetime import UTC
from pathlib import Path
from unittest.mock import Mock
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from moodwire.sources.topics import FolderTopic, KafkaTopic, from_kafka, open_topic
from moodwire.streaming.ingest import IngestJob
from moodwire.streaming.live_counts import PublishedCountsJob
from moodwire.streaming.run import checkpoint_path
from tests.support.rows import (
    FileStreamSource,
    at,
    feed_line,
    message,
    record,
    table,
    collect_tuples,
)

KAFKA_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
APPENDED_AT = at(days=1).replace(tzinfo=UTC)


def stand_in(topics, output_dir):
    """Build a fake Kafka data source that reads `topics` and writes sent rows to `output_dir`."""
    kafka_schema = KAFKA_SCHEMA
    appended_at = APPENDED_AT

    class Reader(SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.name = options["subscribe"]
            self.most = int(options["maxOffsetsPerTrigger"])

        def initialOffset(self):
            return {"offset": 0}

        def read(self, start):
            end = {"offset": min(start["offset"] + self.most, len(topics[self.name]))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            values = list(enumerate(topics[self.name]))[start["offset"] : end["offset"]]
            return iter(
                [
                    (None, text.encode(), self.name, 0, n, appended_at)
                    for n, text in values
                ]
            )

    class Writer(DataSourceStreamWriter):
        def __init__(self, options):
            self.name = options["topic"]

        def write(self, iterator):
            rows = [row.asDict() for row in iterator]
            Path(output_dir, f"{self.name}-{uuid4()}").write_text(json.dumps(rows))
            return WriterCommitMessage()

    class FakeKafkaDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return kafka_schema

        def simpleStreamReader(self, schema):
            return Reader(self.options)

        def streamWriter(self, schema, overwrite):
            return Writer(self.options)

    return FakeKafkaDataSource


def test_open_topic_resolves_kafka_and_folder_addresses():
    assert open_topic("kafka://a:9092,b:9092/posts") == KafkaTopic(
        "a:9092,b:9092", "posts"
    )
    assert open_topic("/data/topic") == FolderTopic("/data/topic")
    with pytest.raises(ValueError, match="servers/topic"):
        open_topic("kafka://a:9092")


def test_kafka_options_use_earliest_offsets_and_idempotent_writes():
    topic = KafkaTopic("a:9092", "posts", {"minPartitions": "64"})
    assert topic.reader_options(100) == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "posts",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "100",
        "minPartitions": "64",
    }
    expected = {
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "topic": "posts",
    }
    assert expected.items() <= topic.writer_options().items()


def test_counts_are_published_in_update_mode_as_single_value_column(
    spark, tmp_path, folder, classifier, monkeypatch
):
    writer, written_dtypes = Mock(), []
    for method in ("outputMode", "format", "options", "option", "trigger"):
        getattr(writer, method).return_value = writer
    records = FileStreamSource(spark, tmp_path, "topic_records").stream
    write_stream_spy = property(lambda df: written_dtypes.append(df.dtypes) or writer)
    monkeypatch.setattr(type(records), "writeStream", write_stream_spy)
    output_topic = KafkaTopic("a:9092", "counts")
    PublishedCountsJob(classifier, output_topic, folder).start(records)
    assert written_dtypes == [[("value", "string")]]
    writer.outputMode.assert_called_once_with("update")
    writer.format.assert_called_once_with("kafka")
    writer.option.assert_called_once_with("checkpointLocation", folder)
    expected = {
        "kafka.bootstrap.servers": "a:9092",
        "topic": "counts",
        "kafka.acks": "all",
    }
    assert expected.items() <= writer.options.call_args.kwargs.items()


def test_from_kafka_converts_rows_to_topic_records(spark):
    actual = from_kafka(
        table(spark, KAFKA_SCHEMA, [(None, b"x", "posts", 3, 9, APPENDED_AT)])
    )
    expected = table(spark, "topic_records", [record(9, "x", at(days=1), partition=3)])
    assert actual.dtypes == expected.dtypes
    assert actual.collect() == expected.collect()


@pytest.fixture
def topic(spark, tmp_path):
    spark.dataSource.register(
        stand_in({"posts": [message(1, "Corv bad")] * 3}, str(tmp_path))
    )
    return KafkaTopic("a:9092", "posts", connector="stand_in")


def test_ingest_sends_values_without_keys(spark, topic, tmp_path, folder):
    lines = [feed_line(1, message(1, "Corv")), feed_line(2, message(2, "untracked"))]
    FileStreamSource(spark, tmp_path, "feed_lines").feed(
        IngestJob(topic, folder), *lines
    )
    sent = [
        row for path in tmp_path.glob("posts-*") for row in json.loads(path.read_text())
    ]
    assert sent == [{"value": message(1, "Corv")}]


def test_live_counts_read_topic_in_bounded_batches(spark, topic, classifier, folder):
    job = PublishedCountsJob(
        classifier, FolderTopic(f"{folder}/results"), checkpoint_path(folder)
    )
    query = job.start(topic.read_stream(spark, batch_records=2))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.topic.read(spark), "value") == [
        (b"Corv,1,2",),
        (b"Corv,1,3",),
    ]
