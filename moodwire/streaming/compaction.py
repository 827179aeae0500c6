"""Raw archive maintenance: small-file compaction and erasure of deleted posts."""

import math
import posixpath
import re
from collections import Counter
from itertools import accumulate
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
)

from moodwire.catalog import query
from moodwire.operators.joins import broadcast_if_small, salted_join
from moodwire.operators.messages import decode_payload, parse_messages
from moodwire.operators.offsets import POSITION_COLUMNS
from moodwire.schemas import TOPIC_RECORDS
from moodwire.session import session_settings
from moodwire.sources import files
from moodwire.sources.tables import empty_table
from moodwire.sources.versioned_table import VersionedTable
from moodwire.sources.workspace import shared_root, staged
from moodwire.streaming.archive import ArchiveJob
from moodwire.streaming.intake import drain_tables

RECORDS_PER_FILE = 1_000_000
# If the per-file record limit is below this, each task writes multiple files.
RECORDS_PER_TASK = 100_000
# Without concurrent file writers, Spark sorts each task's rows by day, even if it has only one day.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "2"}
REFERENCED_ID_COLUMNS = ("written_id", "written_id_str", "written_repost_of_id")


class CompactedArchive:
    """Compacts the day partitions of an archive that an ``ArchiveJob`` may still be writing to.

    Compacted partitions are stored in a table inside the archive, where each record tracks its
    source file. A single rename both commits the partitions and supersedes those files, so an
    interrupted run neither loses nor duplicates records. Read the archive through this class.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._landing = ArchiveJob(spark, folder)
        self._days = VersionedTable(
            spark, f"{folder}/compacted", "to_date(appended_at)"
        )

    def read(self) -> DataFrame:
        """Read every record once, with its ``erased`` flag and source file (``landed_in``)."""
        raw_files = sorted(self._landed_files() - self._rewritten_files())
        reader = self._spark.read.schema(TOPIC_RECORDS)
        raw = (
            reader.parquet(*raw_files)
            if raw_files
            else empty_table(self._spark, TOPIC_RECORDS)
        )
        file_name = col("_metadata.file_name") if raw_files else lit("")
        df = raw.withColumns({"erased": lit(False), "landed_in": file_name})
        return df.unionByName(self._days.read()) if self._days.next_version() else df

    def compact(self, records_per_file: int = RECORDS_PER_FILE) -> list[str]:
        """Rewrite day partitions with too many files or deleted content, and return those days.

        A record is erased (its value is set to null) if a delete notice from any day references its
        ``id``, its ``id_str`` or the post that it reposts.
        """
        df = self.read()
        day = to_date("appended_at").cast("string")
        ids = parse_messages(df, "deleted_id", *REFERENCED_ID_COLUMNS)
        ids = ids.select(
            *POSITION_COLUMNS, day.alias("day"), "deleted_id", *REFERENCED_ID_COLUMNS
        )
        with staged(ids) as record_ids, staged(
            _find_records_to_erase(record_ids)
        ) as to_erase:
            days = {row.day for row in to_erase.select("day").distinct().collect()}
            record_counts = Counter(dict(record_ids.groupBy("day").count().collect()))
            days |= self._scattered_days(record_counts, records_per_file)
            if not days:
                return []
            flags = broadcast_if_small(
                to_erase.select(*POSITION_COLUMNS, lit(True).alias("doomed"))
            )
            flagged = df.filter(day.isin(*days)).join(flags, POSITION_COLUMNS, "left")
            erased = col("erased") | isnotnull("doomed")
            rewritten = flagged.withColumns(
                {"erased": erased, "value": when(~erased, df.value)}
            )
            day_counts = {date: record_counts[date] for date in sorted(days)}
            repartitioned = _repartition_by_day(
                rewritten.select(df.columns), day, day_counts, records_per_file
            )
            with session_settings(self._spark, UNSORTED_WRITES):
                self._days.replace(
                    repartitioned, file_records=records_per_file, rebalance=False
                )
        return sorted(days)

    def superseded(self) -> list[str]:
        """List obsolete files and folders. Erasure is complete only once they are deleted."""
        existing = [
            path for path in self._rewritten_files() if files.exists(self._spark, path)
        ]
        return sorted(existing) + self._days.outdated_folders()

    def _landed_files(self) -> set[str]:
        return set(map(unquote, self._landing.read().inputFiles()))

    def _rewritten_files(self) -> set[str]:
        if not self._days.next_version():
            return set()
        names = {
            name
            for (name,) in self._days.read().select("landed_in").distinct().collect()
        }
        return {
            path for path in self._landed_files() if posixpath.basename(path) in names
        }

    def _scattered_days(
        self, day_counts: dict[str, int], records_per_file: int
    ) -> set[str]:
        raw_files = self._landed_files() - self._rewritten_files()
        file_counts = Counter(
            re.findall(r"/day=([^/]+)/", path)[-1] for path in raw_files
        )
        compacted_days = self._days.shards()
        return {
            day
            for day, count in file_counts.items()
            if day in compacted_days
            or count > math.ceil(day_counts.get(day, 0) / records_per_file)
        }


def _find_records_to_erase(record_ids: DataFrame) -> DataFrame:
    deleted_ids = record_ids.select(col("deleted_id").alias("id")).dropna().distinct()
    referenced_ids = array_distinct(array_compact(array(*REFERENCED_ID_COLUMNS)))
    references = record_ids.select(
        *POSITION_COLUMNS, "day", explode(referenced_ids).alias("id")
    )
    return salted_join(references, deleted_ids, "id", "semi").drop("id").distinct()


def _repartition_by_day(
    df: DataFrame, day: Column, day_counts: dict[str, int], records_per_file: int
) -> DataFrame:
    """Hash each day's rows into a separate range of partitions, sized by its record count."""
    records_per_task = records_per_file * math.ceil(RECORDS_PER_TASK / records_per_file)
    partition_counts = [
        max(1, math.ceil(n / records_per_task)) for n in day_counts.values()
    ]
    *start_ids, num_partitions = accumulate(partition_counts, initial=0)
    layout = pa.table(
        {"_day": list(day_counts), "_first": start_ids, "_tasks": partition_counts}
    )
    joined = df.join(
        broadcast(df.sparkSession.createDataFrame(layout)), day == col("_day")
    )
    partition_id = col("_first") + pmod(xxhash64(*POSITION_COLUMNS), "_tasks")
    return joined.repartitionById(num_partitions, partition_id.cast("int")).select(
        df.columns
    )


@query
def compact_topic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the stored topic in several batches, then compact it and erase deleted posts."""
    folder = files.TempFolder(spark, shared_root(spark), "archive")
    drain_tables(
        ArchiveJob(spark, folder.path).start,
        spark,
        data_dir,
        "topic_records",
        batches=3,
    )
    archive = CompactedArchive(spark, folder.path)
    archive.compact()
    for path in archive.superseded():
        folder.remove_part(path)
    columns = (
        *POSITION_COLUMNS,
        "appended_at",
        "erased",
        decode_payload().alias("value"),
    )
    return archive.read().select(*columns)
