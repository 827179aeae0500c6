"""An append-only directory of numbered batches, each committed atomically and at most once."""

import posixpath
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col
from pyspark.sql.types import StructType

from moodwire.sources import files
from moodwire.sources.tables import empty_table

PREFIX = "batch-"
# A retried batch needs the previous snapshot; older ones are retained for in-flight readers.
SNAPSHOTS_TO_RETAIN = 10


class BatchFolder:
    """Makes a job's writes idempotent by skipping batches that are already committed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._next: int | None = None

    def numbers(self) -> list[int]:
        """List the committed batch IDs in ascending order."""
        names = files.list_names(self.spark, self.path)
        return [
            int(name.removeprefix(PREFIX)) for name in names if name.startswith(PREFIX)
        ]

    def next_number(self) -> int:
        """Return the next batch ID. Only the first call lists the directory."""
        if self._next is None:
            self._next = max(self.numbers(), default=-1) + 1
        while self.has(self._next):
            self._next += 1
        return self._next

    def place(self, batch_id: int) -> str:
        """Return the path of a batch."""
        return f"{self.path}/{PREFIX}{batch_id:09d}"

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return files.exists(self.spark, self.place(batch_id))

    def commit(self, batch_id: int, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path and commit its output, unless the batch exists."""
        if not self.has(batch_id):
            with files.atomic_folder(self.spark, self.place(batch_id)) as staging_path:
                write_fn(staging_path)


class BatchTable(BatchFolder):
    """A directory of Parquet batches that share a schema."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a DataFrame as the given batch."""
        self.commit(batch_id, df.to(self.schema).write.parquet)

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not yet in the table as the next batch."""
        self.write(self.unstored(df, key_cols), self.next_number())

    def unstored(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet stored, pruning the scan to their key range."""
        if not self.next_number():
            return df
        existing_df = self.read()
        key_ranges = df.agg(
            *(array(F.min(name), F.max(name)) for name in key_cols)
        ).first()
        for name, bounds in zip(key_cols, key_ranges, strict=True):
            if isinstance(bounds[0], int | str):
                existing_df = existing_df.filter(col(name).between(*bounds))
        return df.join(existing_df, list(key_cols), "anti")

    def read(self) -> DataFrame:
        """Read all batches."""
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch. A negative batch ID returns an empty DataFrame."""
        if batch_id < 0:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.place(batch_id))


class SnapshotTable(BatchFolder):
    """The state of a streaming job, saved as a snapshot after each micro-batch.

    Each commit holds only a pointer to its snapshot, so the job can delete the old snapshots
    that it wrote.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._snapshots: deque[files.TempFolder] = deque()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Save a snapshot of the state at the end of the given batch."""
        if self.has(batch_id):
            return
        snapshot = files.TempFolder(self.spark, self.path, "snapshot")
        relative_path = f"{posixpath.basename(snapshot.path)}/rows"
        df.to(self.schema).write.parquet(f"{self.path}/{relative_path}")
        self.commit(
            batch_id, lambda path: files.write_text(self.spark, path, relative_path)
        )
        self._snapshots.append(snapshot)
        if len(self._snapshots) > SNAPSHOTS_TO_RETAIN:
            self._snapshots.popleft().remove()

    def before(self, batch_id: int) -> DataFrame:
        """Read the state at the start of the given batch."""
        if batch_id == 0:
            return empty_table(self.spark, self.schema)
        relative_path = files.read_text(self.spark, self.place(batch_id - 1))
        return self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{relative_path}"
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.before(self.next_number())
