"""Topics backed by Kafka or by a directory of Parquet files.

Both backends are read with the ``TOPIC_RECORDS`` schema, so jobs are backend-agnostic.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from moodwire.functions.times import from_instant
from moodwire.schemas import DELIVERY_ORDER, TOPIC_RECORDS
from moodwire.sources import files
from moodwire.sources.tables import stream_files

KAFKA_SCHEME = "kafka://"
OFFSETS_PER_BATCH = 1 << 33

# Producer settings: no loss or reordering on retries, and small, compressed batches.
PRODUCER_OPTIONS = {
    "kafka.enable.idempotence": "true",
    "kafka.acks": "all",
    "kafka.retries": "2147483647",
    "kafka.max.in.flight.requests.per.connection": "5",
    "kafka.compression.type": "snappy",
    "kafka.linger.ms": "20",
    "kafka.batch.size": "32768",
}


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` are passed through to the connector, e.g. ``minPartitions`` or security settings.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def reader_options(self, batch_records: int | None = None) -> dict[str, str]:
        """Return the options for subscribing from the earliest offsets."""
        rate_limit = (
            {}
            if batch_records is None
            else {"maxOffsetsPerTrigger": str(batch_records)}
        )
        subscription = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
        }
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def writer_options(self) -> dict[str, str]:
        """Return the options for publishing to this topic."""
        destination = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return {**destination, **PRODUCER_OPTIONS, **self.options}

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        return from_kafka(
            spark.read.load(format=self.connector, **self.reader_options())
        )

    def read_stream(
        self, spark: SparkSession, batch_records: int | None = None
    ) -> DataFrame:
        """Stream from the earliest offsets, with at most ``batch_records`` per micro-batch."""
        options = self.reader_options(batch_records)
        return from_kafka(spark.readStream.load(format=self.connector, **options))

    def writer(self, messages: DataFrame, mode: str = "append") -> DataStreamWriter:
        """Return a stream writer that publishes the ``value`` column without message keys."""
        writer = messages.select("value").writeStream.outputMode(mode)
        return writer.format(self.connector).options(**self.writer_options())


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the ``TOPIC_RECORDS`` schema."""
    return records.select(
        col("offset").alias("log_offset"),
        col("partition").cast("bigint").alias("partition_no"),
        from_instant(col("timestamp")).alias("appended_at"),
        col("key").alias("msg_key"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Snappy-compressed Parquet files of up to ``file_records`` records each."""

    path: str
    file_records: int = 1_000_000

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic."""
        return spark.read.schema(TOPIC_RECORDS).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic from the beginning, with no micro-batch size limit; see ``intake``."""
        return stream_files(spark, self.path, TOPIC_RECORDS)

    def writer(self, messages: DataFrame, mode: str = "append") -> DataStreamWriter:
        """Return a stream writer that publishes the ``value`` column without message keys.

        In append mode, messages that already have ``DELIVERY_ORDER`` columns keep them and are
        published exactly once. Otherwise, offsets are assigned here and delivery is at least once,
        as with Kafka.
        """
        files.make_folder(messages.sparkSession, self.path)
        if mode == "append" and set(DELIVERY_ORDER) <= set(messages.columns):
            return (
                _as_records(messages)
                .writeStream.format("parquet")
                .options(**self._options())
            )

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.append(batch_df.withColumns(_position_in_batch(batch_id)))

        return messages.writeStream.outputMode(mode).foreachBatch(publish_batch)

    def append(self, messages: DataFrame) -> None:
        """Publish a batch of messages that have ``DELIVERY_ORDER`` columns, without keys."""
        _as_records(messages).write.save(
            format="parquet", mode="append", **self._options()
        )

    def _options(self) -> dict[str, str | int]:
        return {
            "path": self.path,
            "compression": "snappy",
            "maxRecordsPerFile": self.file_records,
        }


def _position_in_batch(batch_id: int) -> dict[str, Column]:
    partition_row_index = monotonically_increasing_id() % OFFSETS_PER_BATCH
    return {
        "log_offset": partition_row_index + batch_id * OFFSETS_PER_BATCH,
        "partition_no": spark_partition_id().cast("bigint"),
        "appended_at": from_instant(current_timestamp()),
    }


def _as_records(messages: DataFrame) -> DataFrame:
    null_key = lit(None).cast("binary").alias("msg_key")
    return messages.select(*DELIVERY_ORDER, null_key, col("value").cast("binary"))


Topic = KafkaTopic | FolderTopic


def open_topic(uri: str, kafka_options: Mapping[str, str] | None = None) -> Topic:
    """Return a KafkaTopic for ``kafka://host:port[,host:port]/name``, otherwise a FolderTopic."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(uri)
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}servers/topic, not {uri}")
    return KafkaTopic(servers, name, kafka_options or {})
