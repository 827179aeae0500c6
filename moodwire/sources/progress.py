"""Read-only access to the checkpointed progress of a streaming job that consumes one topic."""

import json
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from moodwire.operators.joins import broadcast_if_small
from moodwire.operators.offsets import POSITION_COLUMNS
from moodwire.schemas import TOPIC_RECORDS
from moodwire.sources import files
from moodwire.sources.tables import empty_table


class SavedProgress:
    """The progress of a stopped or running job as of its last committed batch."""

    def __init__(self, spark: SparkSession, checkpoint: str) -> None:
        self._spark, self._checkpoint = spark, checkpoint
        if not files.exists(spark, f"{checkpoint}/metadata"):
            raise FileNotFoundError(
                f"{checkpoint} is not the checkpoint of a streaming job"
            )
        committed_ids = [
            int(name) for name in files.list_names(spark, f"{checkpoint}/commits")
        ]
        self._offset = {}
        if committed_ids:
            offset_log = files.read_text(
                spark, f"{checkpoint}/offsets/{max(committed_ids)}"
            )
            self._offset = json.loads(offset_log.splitlines()[-1])

    def positions(self, topic: DataFrame) -> DataFrame:
        """Return (partition_no, next_offset) per partition; null if nothing was consumed."""
        if self._last_listing is None:
            partitions = topic.select("partition_no").distinct()
            return partitions.join(self._kafka_positions(), "partition_no", "full")
        consumed = self.records_read(topic).select(
            *POSITION_COLUMNS, lit(True).alias("read")
        )
        all_offsets = topic.select(POSITION_COLUMNS).join(
            consumed, POSITION_COLUMNS, "full"
        )
        first_unread = F.min(when(isnull("read"), col("log_offset")))
        next_offset = coalesce(first_unread, F.max("log_offset") + 1)
        return all_offsets.groupBy("partition_no").agg(
            when(count("read") > 0, next_offset).alias("next_offset")
        )

    def records_read(self, topic: DataFrame) -> DataFrame:
        """Return the records that the job has consumed."""
        if self._last_listing is None:
            joined = topic.join(
                broadcast_if_small(self._kafka_positions()), "partition_no"
            )
            return joined.filter(col("log_offset") < col("next_offset")).select(
                topic.columns
            )
        log = self._spark.read.json(
            f"{self._checkpoint}/sources/0", "path STRING, batchId BIGINT"
        )
        consumed_files = (
            log.filter(col("batchId") <= self._last_listing).select("path").distinct()
        )
        if paths := [unquote(row.path) for row in consumed_files.collect()]:
            return self._spark.read.schema(TOPIC_RECORDS).parquet(*paths)
        return empty_table(self._spark, TOPIC_RECORDS)

    @property
    def _last_listing(self) -> int | None:
        """The file source's log offset, if any. Kafka stores per-partition offsets instead."""
        log_offset = self._offset.get("logOffset")
        return log_offset if isinstance(log_offset, int) else None

    def _kafka_positions(self) -> DataFrame:
        rows = [
            (int(p), offset)
            for topic in self._offset.values()
            for p, offset in topic.items()
        ]
        return self._spark.createDataFrame(
            rows, "partition_no BIGINT, next_offset BIGINT"
        )
