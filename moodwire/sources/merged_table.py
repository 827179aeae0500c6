"""A merge-on-read table whose write cost scales with the load size rather than the table size."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodwire.sources import files
from moodwire.sources.batch_folder import BatchFolder

# Size-tiered compaction: merging this many similar-sized parts keeps rewrites per row logarithmic.
PARTS_PER_MERGE = 6


class MergedTable:
    """A table reduced to one row per key by an order-independent aggregation, ``combine_fn``.

    Each load is aggregated and appended as a separate part, and the parts are merged on read.
    Each version is a manifest that lists the parts and is committed by an atomic rename, so an
    interrupted load leaves the previous version readable. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._spark = spark
        self._path = path
        self._combine = combine_fn
        self._versions = BatchFolder(spark, f"{path}/_versions")
        self._own: dict[str, files.TempFolder] = {}

    def next_version(self) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        return self._versions.next_number()

    def has(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return self._versions.has(version)

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Read the latest version, optionally filtered by a predicate on the key columns."""
        manifest = self._contents()
        if "schema" not in manifest:
            raise FileNotFoundError(f"no table has been written to {self._path}")
        df = self._scan(
            StructType.fromJson(manifest["schema"]), list(manifest["parts"])
        )
        df = df if key_filter is None else df.filter(key_filter)
        return df if len(manifest["parts"]) == 1 else self._combine(df)

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Merge a load into the table. Skip it if ``version`` exists, so retries are idempotent."""
        if version is not None and self.has(version):
            return
        reduced_df = self._combine(df)
        parts = self._contents()["parts"] | self._write(reduced_df)
        while len(to_merge := _select_parts_to_merge(parts)) >= PARTS_PER_MERGE:
            merged = self._write(self._combine(self._scan(reduced_df.schema, to_merge)))
            parts = {
                name: size for name, size in parts.items() if name not in to_merge
            } | merged
        self._publish(reduced_df.schema, parts)

    def compact(self) -> None:
        """Compact all parts into one, dropping superseded and deleted values."""
        if len(self._contents()["parts"]) > 1:
            df = self.read()
            self._publish(df.schema, self._write(df))

    def outdated_folders(self) -> list[str]:
        """List the superseded parts left by earlier runs, for the table owner to delete.

        Parts written by this instance are deleted as soon as they are superseded.
        """
        unused = set(files.list_names(self._spark, self._path)) - set(
            self._contents()["parts"]
        )
        return [f"{self._path}/{name}" for name in sorted(unused)]

    def _scan(self, schema: StructType, parts: list[str]) -> DataFrame:
        paths = [f"{self._path}/{name}/rows" for name in parts]
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, int]:
        part = files.TempFolder(self._spark, self._path, "part")
        self._own[part.name] = part
        df.write.parquet(f"{part.path}/rows")
        return {part.name: files.size_in_bytes(self._spark, part.path)}

    def _publish(self, schema: StructType, parts: dict[str, int]) -> None:
        manifest = json.dumps({"schema": schema.jsonValue(), "parts": parts})
        version = self.next_version()
        self._versions.commit(
            version, lambda path: files.write_text(self._spark, path, manifest)
        )
        for name in set(self._own) - set(parts):
            self._own.pop(name).remove()

    def _contents(self) -> dict:
        latest_version = self.next_version() - 1
        if latest_version < 0:
            return {"parts": {}}
        return json.loads(
            files.read_text(self._spark, self._versions.place(latest_version))
        )


def _select_parts_to_merge(parts: dict[str, int]) -> list[str]:
    """Select parts newest first, stopping before one over twice the largest size so far."""
    names, max_size = [], 0
    for name, size in reversed(parts.items()):
        if names and size > 2 * max_size:
            break
        names.append(name)
        max_size = max(max_size, size)
    return names
