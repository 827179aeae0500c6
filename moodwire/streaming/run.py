"""Start streaming queries with settings tuned to their state size."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from moodwire.session import SHUFFLE_PARTITIONS, session_settings
from moodwire.sources import files
from moodwire.sources.batch_folder import BatchFolder
from moodwire.sources.merged_table import MergedTable
from moodwire.sources.workspace import cached, freeing_stages

BatchHandler = Callable[[DataFrame, int], None]

# Arguments for DataStreamWriter.trigger: run indefinitely, or stop once the backlog is processed.
Trigger = Mapping[str, str | bool]
KEEP_RUNNING: Trigger = MappingProxyType({"processingTime": "0 seconds"})
DRAIN: Trigger = MappingProxyType({"availableNow": True})


@dataclass(frozen=True)
class StateSettings:
    """Per-query SQL settings: ``fixed`` always apply, ``defaults`` only if unset in the session."""

    fixed: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str] = field(default_factory=dict)

    def for_session(self, spark: SparkSession) -> dict[str, str]:
        """Return the settings to apply in this session."""
        unset = {
            k: v for k, v in self.defaults.items() if spark.conf.get(k, None) is None
        }
        return {**unset, **self.fixed}


NO_STATE = StateSettings()

# Low key cardinality: use few partitions, since each state partition writes files in every batch.
SMALL_STATE = StateSettings(fixed={SHUFFLE_PARTITIONS: "4"})

# One key per post: keep state on disk in RocksDB and upload only the changelog after each batch.
LARGE_STATE = StateSettings(
    defaults={
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
)

# Without Hadoop's native library, Spark's default checkpoint file manager spawns several processes
# for each rename on a local disk.
LOCAL_CHECKPOINT = StateSettings(
    defaults={
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        )
    }
)


def checkpoint_path(folder: str) -> str:
    """Return a checkpoint path inside the job's output folder, so the two cannot be mismatched."""
    return f"{folder}/_checkpoint"


def start_writer(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger: Trigger,
    state_settings: StateSettings = NO_STATE,
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint. The settings apply to this query only."""
    settings = state_settings.for_session(spark)
    if files.is_local(spark, checkpoint):
        settings |= LOCAL_CHECKPOINT.for_session(spark)
    with session_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    folder: str,
    trigger: Trigger,
    state_settings: StateSettings = NO_STATE,
) -> StreamingQuery:
    """Start an update-mode query that calls ``handler`` with each micro-batch and its batch id.

    A failed batch is retried, so the handler's writes must be idempotent. Spark commits state only
    for the partitions that are computed; ``with_cached_batch`` and ``skip_if_written`` ensure that
    all of them are.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(
        freeing_stages(handler)
    )
    return start_writer(
        stream.sparkSession, writer, checkpoint_path(folder), trigger, state_settings
    )


def with_cached_batch(
    handler: Callable[..., None], *aggregates: Column
) -> BatchHandler:
    """Cache and materialize each batch for a handler that may read it repeatedly, or not at all.

    ``aggregates`` are computed in the same pass that populates the cache, and their values are
    passed to the handler after the batch id.
    """

    def handle_cached(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            _, *values = batch.agg(count("*"), *aggregates).first()
            handler(batch, batch_id, *values)

    return handle_cached


def skip_if_written(
    output: BatchFolder | MergedTable, write_batch: BatchHandler
) -> BatchHandler:
    """Wrap a single-pass write handler to skip batches that are already in ``output``.

    A skipped batch is still computed so that Spark commits its state.
    """

    def write_once(batch: DataFrame, batch_id: int) -> None:
        if output.has(batch_id):
            batch.count()
        else:
            write_batch(batch, batch_id)

    return write_once
