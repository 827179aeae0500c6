"""Streaming sources with size-limited and optionally ordered micro-batches.

Kafka limits batches by record count. Spark's file source reads only whole files, oldest first, and
input files may be unsorted and of any size. To enforce a batch size, folder input is therefore
rewritten to a spool: a staging folder of suitably sized files.
"""

import math
import re
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodwire.limits import BATCH_RECORDS
from moodwire.schemas import ARRIVAL_ORDER, TABLES
from moodwire.sources import files
from moodwire.sources.batch_folder import BatchFolder
from moodwire.sources.tables import scan_table, stream_files, table_path
from moodwire.sources.topics import FolderTopic, KafkaTopic, Topic
from moodwire.sources.workspace import shared_root
from moodwire.streaming.run import DRAIN, Trigger, start_foreach_batch

JobStarter = Callable[..., StreamingQuery]

# The first batch runs immediately; the long interval keeps a second from being triggered.
FIRST_BATCH_ONLY = {"processingTime": "1000 days"}
# Target files (and so tasks) per batch, adjusted to keep records per file within these bounds.
FILES_PER_BATCH = 8
LEAST_FILE_RECORDS = 2000
MOST_FILE_RECORDS = 1_000_000
# Spark part file names contain the task number, then the file's sequence number within the task.
FILE_NUMBERS = re.compile(r"part-(\d+)-.*[-.]c(\d+)\.")


@dataclass(frozen=True)
class Batching:
    """Micro-batch size and ordering options.

    ``records`` is the maximum batch size; if unset, a batch contains all available data.
    ``ordered`` batches follow arrival order. This requires a sort, so leave it off for jobs whose
    result does not depend on order.
    """

    records: int | None = None
    ordered: bool = False


class Spool:
    """Stages data arriving at ``path`` in ``folder``, as files sized to fit the batch limit.

    The file size is fixed on the first run. A later batch limit below that size is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        folder: str,
        batching: Batching,
    ) -> None:
        self._spark = spark
        self._path = path
        self._table = table
        self._folder = folder
        self._ordered = batching.ordered
        metadata_path = f"{folder}/_file_records"
        if not files.exists(spark, metadata_path):
            with files.atomic_folder(spark, metadata_path) as temp_path:
                files.write_text(
                    spark,
                    temp_path,
                    str(batching.records // _target_file_count(batching.records)),
                )
        self._file_records = int(files.read_text(spark, metadata_path))
        if batching.records < self._file_records:
            raise ValueError(
                f"{folder} cannot give batches of under {self._file_records} records"
            )
        files_per_batch = batching.records // self._file_records
        self.stream = stream_files(spark, folder, TABLES[table], files_per_batch)

    def fill(self, trigger: Trigger = DRAIN, rewinds: int = 0) -> StreamingQuery:
        """Start or resume copying into the spool. With ``DRAIN``, block until it finishes.

        Each new value of ``rewinds`` replays the source path from the beginning.
        """
        source_df = stream_files(self._spark, self._path, TABLES[self._table])
        output = BatchFolder(self._spark, f"{self._folder}/delivery-{rewinds}")
        indexed = source_df.withColumn("row_index", col("_metadata.row_index"))
        copy_query = start_foreach_batch(
            indexed, partial(self._copy, output), output.path, trigger
        )
        if trigger == DRAIN:
            copy_query.awaitTermination()
        return copy_query

    def _copy(self, output: BatchFolder, df: DataFrame, batch_id: int) -> None:
        if self._ordered:
            # Including row_index lets the sort spread heavily duplicated rows across partitions.
            sort_keys = *ARRIVAL_ORDER[self._table], "row_index"
            num_partitions = 1 + df.count() // MOST_FILE_RECORDS
            df = df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
                *sort_keys
            )
        writer = df.drop("row_index").write.option(
            "maxRecordsPerFile", self._file_records
        )

        def write_files(folder: str) -> None:
            writer.parquet(folder)
            if self._ordered:
                self._date_in_order(folder, earlier=output.place(batch_id - 1))

        output.commit(batch_id, write_files)

    def _date_in_order(self, folder: str, earlier: str) -> None:
        """Set file mtimes 1 ms apart and after the previous batch's, regardless of clock skew."""
        spark = self._spark
        start_ms = time.time_ns() // 1_000_000
        if files.exists(spark, f"{earlier}/_next_date"):
            start_ms = max(
                start_ms, int(files.read_text(spark, f"{earlier}/_next_date"))
            )
        file_names = sorted(files.list_names(spark, folder), key=_parse_file_numbers)
        for mtime_ms, name in enumerate(file_names, start_ms):
            files.set_modification_time(spark, f"{folder}/{name}", mtime_ms)
        files.write_text(spark, f"{folder}/_next_date", str(start_ms + len(file_names)))


def _target_file_count(batch_size: int) -> int:
    preferred_count = min(FILES_PER_BATCH, batch_size // LEAST_FILE_RECORDS)
    return max(preferred_count, math.ceil(batch_size / MOST_FILE_RECORDS))


def _parse_file_numbers(name: str) -> tuple[int, ...]:
    return tuple(map(int, FILE_NUMBERS.match(name).groups()))


def start_on_sources(
    start_job: JobStarter,
    spark: SparkSession,
    sources: Mapping[str, Topic | str],
    folder: str,
    batching: Batching,
    trigger: Trigger,
) -> list[StreamingQuery]:
    """Start a job with one topic or folder source per table, creating any spools under ``folder``.

    Returns the spool queries followed by the job's query.
    """
    streams, queries = [], []
    for table, source in sources.items():
        path = source.path if isinstance(source, FolderTopic) else source
        if isinstance(source, KafkaTopic):
            streams.append(source.read_stream(spark, batching.records))
        elif batching.records is None:
            _check_read_mode_unchanged(spark, folder, table, "in place")
            streams.append(stream_files(spark, path, TABLES[table]))
        else:
            _check_read_mode_unchanged(spark, folder, table, "with a batch size")
            spool = Spool(spark, path, table, f"{folder}/_spool/{table}", batching)
            queries.append(spool.fill(trigger))
            streams.append(spool.stream)
    return [*queries, start_job(*streams, trigger=trigger)]


def _check_read_mode_unchanged(
    spark: SparkSession, folder: str, table: str, mode: str
) -> None:
    """Reject switching between direct and spooled reads, which would reprocess all input."""
    metadata_path = f"{folder}/_spool/{table}.way"
    if not files.exists(spark, metadata_path):
        with files.atomic_folder(spark, metadata_path) as temp_path:
            files.write_text(spark, temp_path, mode)
    elif (saved_mode := files.read_text(spark, metadata_path)) != mode:
        raise ValueError(
            f"the job in {folder} began reading {table} {saved_mode}, and must go on so"
        )


@contextmanager
def spooled_tables(
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    batches: int = 2,
    ordered: bool = False,
) -> Iterator[list[Spool]]:
    """Yield one populated spool per table, each sized for roughly ``batches`` batches or more."""
    with files.TempFolder(spark, shared_root(spark), "spool") as folder:
        spools = []
        for table in tables:
            path = table_path(data_dir, table)
            target_size = max(
                1, math.ceil(scan_table(spark, path, table).count() / batches)
            )
            batch_size = min(
                target_size + -target_size % _target_file_count(target_size),
                BATCH_RECORDS.of(spark),
            )
            spool = Spool(
                spark, path, table, f"{folder}/{table}", Batching(batch_size, ordered)
            )
            spool.fill()
            spools.append(spool)
        yield spools


def drain_tables(
    start_job: JobStarter,
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    batches: int = 2,
    ordered: bool = False,
) -> None:
    """Stream the given tables through a job, restarting it after the first batch."""
    with spooled_tables(
        spark, data_dir, *tables, batches=batches, ordered=ordered
    ) as spools:
        streams = [spool.stream for spool in spools]
        streaming_query = start_job(*streams, trigger=FIRST_BATCH_ONLY)
        try:
            while (
                not streaming_query.lastProgress
                and not streaming_query.awaitTermination(0.02)
            ):
                pass
        finally:
            streaming_query.stop()
        start_job(*streams, trigger=DRAIN).awaitTermination()
