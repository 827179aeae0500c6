"""A Parquet table with atomic overwrites of shards, such as dates, that needs no table format."""

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from moodwire.sources import files
from moodwire.sources.batch_folder import BatchFolder
from moodwire.sources.tables import empty_table


class VersionedTable:
    """A table partitioned into shards by a SQL expression that returns a non-null number or date.

    Each commit rewrites only the affected shards. They are written as a new version, along with a
    manifest that maps each shard to its version, and published by an atomic rename. An interrupted
    write therefore leaves the previous version readable. Files are never deleted.

    ``shard_by`` is fixed by the first write. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, shard_by: str = "0") -> None:
        self._spark = spark
        self._versions = BatchFolder(spark, path)
        self._shard_by = self._contents().get("shard_by", shard_by)
        self._shard = expr(self._shard_by).cast("string")

    def next_version(self) -> int:
        """Return the next version number, or 0 if nothing has been committed."""
        return self._versions.next_number()

    def shards(self) -> set[str]:
        """Return the non-empty shards."""
        return set(self._contents()["shards"])

    def read(self, shards: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given shards."""
        manifest = self._contents()
        if "schema" not in manifest:
            raise FileNotFoundError(
                f"no table has been written to {self._versions.path}"
            )
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self._versions.place(version)}/shard={shard}"
            for shard, version in manifest["shards"].items()
            if shards is None or shard in shards
        ]
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def replace(
        self,
        df: DataFrame,
        emptied: Collection[str] = (),
        version: int | None = None,
        file_records: int = 0,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the shards present in ``df`` and clear any others listed in ``emptied``.

        The write is skipped if an explicit ``version`` already exists, so micro-batch retries are
        idempotent. ``file_records`` limits the rows per file; 0 means no limit. Without
        ``rebalance``, the input partitioning is kept, so the caller must partition ``df`` first.
        """
        version = self.next_version() if version is None else version
        shard_versions = {
            s: v for s, v in self._contents()["shards"].items() if s not in emptied
        }

        def write_version(path: str) -> None:
            sharded_df = df.withColumn("shard", self._shard)
            if rebalance:
                sharded_df = sharded_df.hint("rebalance", "shard")
            writer = sharded_df.write.option("maxRecordsPerFile", file_records)
            writer.partitionBy("shard").parquet(path)
            for name in files.list_names(self._spark, path):
                shard_versions[name.removeprefix("shard=")] = version
            schema = df.schema.jsonValue()
            manifest = {
                "schema": schema,
                "shard_by": self._shard_by,
                "shards": shard_versions,
            }
            files.write_text(
                self._spark, f"{path}/_contents.json", json.dumps(manifest)
            )

        self._versions.commit(version, write_version)

    def merge(
        self,
        df: DataFrame,
        combine_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Rewrite the affected shards by applying ``combine_fn`` to their existing and new rows.

        ``df`` is evaluated twice, so it should be a plain scan or cached.
        """
        existing_df, affected_shards = self._stored_beside(df)
        self.replace(combine_fn(existing_df.unionByName(df)), affected_shards, version)

    def outdated_folders(self) -> list[str]:
        """List the superseded shard directories, for the table owner to archive or delete."""
        shard_versions = self._contents()["shards"]
        return [
            f"{self._versions.place(version)}/{name}"
            for version in self._versions.numbers()
            for name in files.list_names(self._spark, self._versions.place(version))
            if shard_versions.get(name.removeprefix("shard=")) != version
        ]

    def _stored_beside(self, df: DataFrame) -> tuple[DataFrame, set[str]]:
        if not self.next_version():
            return df.limit(0), set()
        affected_shards = {
            shard for (shard,) in df.select(self._shard).distinct().collect()
        }
        return self.read(affected_shards), affected_shards

    def _contents(self) -> dict:
        latest_version = self.next_version() - 1
        if latest_version < 0:
            return {"shards": {}}
        manifest_path = f"{self._versions.place(latest_version)}/_contents.json"
        return json.loads(files.read_text(self._spark, manifest_path))
