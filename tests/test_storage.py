"""Test tables, batch directories and intermediate storage, including atomicity of failed writes."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from moodwire.sources import workspace
from moodwire.sources.batch_folder import SNAPSHOTS_TO_RETAIN, BatchTable, SnapshotTable
from moodwire.sources.lexicons import read_lexicon
from moodwire.sources.merged_table import PARTS_PER_MERGE, MergedTable
from moodwire.sources.tables import split_into_loads
from moodwire.sources.versioned_table import VersionedTable
from tests.support.rows import at, table, collect_tuples

ROW_SCHEMA = "id BIGINT, value STRING"


def make_failing_df(spark):
    return spark.range(1).withColumn(
        "value", raise_error("made to fail").cast("string")
    )


def greatest(rows):
    return rows.groupBy("id").agg(F.max("value").alias("value"))


@pytest.fixture
def versioned(spark, folder):
    versioned_table = VersionedTable(spark, folder, "id div 16")
    versioned_table.replace(table(spark, ROW_SCHEMA, [(1, "a"), (2, "b"), (17, "c")]))
    return versioned_table


def test_merge_rewrites_only_affected_shards(spark, versioned, folder):
    unaffected_files = versioned.read(["1"]).inputFiles()
    versioned.merge(table(spark, ROW_SCHEMA, [(2, "z"), (3, "new")]), greatest)
    assert collect_tuples(versioned.read()) == [
        (1, "a"),
        (2, "z"),
        (3, "new"),
        (17, "c"),
    ]
    assert versioned.read(["1"]).inputFiles() == unaffected_files
    assert versioned.outdated_folders() == [f"{folder}/batch-000000000/shard=0"]


def test_reopened_table_keeps_original_shard_expression(spark, versioned, folder):
    reopened_table = VersionedTable(spark, folder, "id div 2")
    reopened_table.merge(table(spark, ROW_SCHEMA, [(17, "new")]), greatest)
    assert collect_tuples(versioned.read()) == [(1, "a"), (2, "b"), (17, "new")]


def test_failed_replace_leaves_table_unchanged(spark, versioned):
    with pytest.raises(Exception, match="made to fail"):
        versioned.replace(make_failing_df(spark), emptied=["1"])
    assert collect_tuples(versioned.read()) == [(1, "a"), (2, "b"), (17, "c")]


def test_merge_with_same_version_is_idempotent(spark, versioned):
    for _ in range(2):
        versioned.merge(
            table(spark, ROW_SCHEMA, [(18, "d")]), lambda rows: rows, version=1
        )
    assert collect_tuples(versioned.read(["1"])) == [(17, "c"), (18, "d")]


def test_small_loads_avoid_write_amplification_and_keep_part_count_bounded(
    spark, folder
):
    merged_table = MergedTable(spark, folder, greatest)
    merged_table.add(spark.range(100_000).withColumn("value", lit("a")))
    (base_part,) = Path(folder).glob("part-*")
    for version in range(1, 2 * PARTS_PER_MERGE):
        existing_files = set(Path(folder).rglob("*.parquet"))
        merged_table.add(
            spark.range(0, 100_000, 100).withColumn("value", lit(f"b{version}")),
            version,
        )
        new_files = set(Path(folder).rglob("*.parquet")) - existing_files
        assert sum(pq.read_metadata(path).num_rows for path in new_files) == 1000
        assert len(list(Path(folder).glob("part-*"))) <= PARTS_PER_MERGE
    assert base_part.exists()
    assert collect_tuples(merged_table.read().groupBy("value").count()) == [
        ("a", 99_000),
        ("b9", 1000),
    ]


def test_failed_or_replayed_load_leaves_table_unchanged(spark, folder):
    MergedTable(spark, folder, greatest).add(table(spark, ROW_SCHEMA, [(1, "a")]))
    (first_part,) = Path(folder).glob("part-*")
    merged_table = MergedTable(spark, folder, greatest)
    with pytest.raises(Exception, match="made to fail"):
        merged_table.add(make_failing_df(spark))
    merged_table.add(table(spark, ROW_SCHEMA, [(1, "retry")]), version=0)
    assert collect_tuples(merged_table.read()) == [(1, "a")]
    merged_table.add(table(spark, ROW_SCHEMA, [(1, "b")]))
    merged_table.compact()
    assert collect_tuples(merged_table.read()) == [(1, "b")]
    assert merged_table.outdated_folders() == [str(first_part)]


def test_deletes_intermediate_tables_not_referenced_by_result(spark):
    @workspace.freeing_stages
    def materialize_twice(rows):
        return workspace.materialize(workspace.materialize(rows))

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    result_df = workspace.freeing_stages(
        lambda: materialize_twice(materialize_twice(spark.range(2)))
    )()
    assert collect_tuples(result_df) == [(0,), (1,)]
    assert len(set(checkpoint_dir.glob("*")) - existing_paths) == 1


def test_batch_write_is_atomic_and_idempotent(spark, folder):
    batch_table = BatchTable(spark, folder, ROW_SCHEMA)
    with pytest.raises(Exception, match="made to fail"):
        batch_table.write(make_failing_df(spark), 0)
    assert batch_table.numbers() == []
    for value in ("first", "retry"):
        batch_table.write(table(spark, ROW_SCHEMA, [(1, value)]), 0)
    batch_table.append_new(table(spark, ROW_SCHEMA, [(1, "again"), (2, "new")]), ["id"])
    assert collect_tuples(batch_table.read()) == [(1, "first"), (2, "new")]


def test_snapshot_table_expires_old_snapshots(spark, folder):
    snapshots = SnapshotTable(spark, folder, "id BIGINT")
    batch_ids = range(SNAPSHOTS_TO_RETAIN + 2)
    for batch_id in [*batch_ids, batch_ids[-1]]:
        snapshots.write(
            snapshots.before(batch_id).union(table(spark, "id BIGINT", [(batch_id,)])),
            batch_id,
        )
    assert collect_tuples(SnapshotTable(spark, folder, "id BIGINT").read()) == [
        (n,) for n in batch_ids
    ]
    assert len(list(Path(folder).glob("snapshot-*"))) == SNAPSHOTS_TO_RETAIN


def test_iteration_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*"))
    generations = workspace.Generations()
    df = spark.range(2)
    for _ in range(3):
        df = generations.store(df.withColumn("id", col("id") + 1))
    assert collect_tuples(df) == [(3,), (4,)]
    assert len(set(checkpoint_dir.glob("*")) - existing_paths) == 1


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("hours", [range(30), [5] * 9 + [6], []])
def test_split_into_loads_preserves_all_rows_in_order(spark, hours):
    timestamp_rows = [(at(hours=hour),) for hour in hours]
    loads = split_into_loads(table(spark, "at TIMESTAMP_NTZ", timestamp_rows), "at")
    assert [
        row for load_df in loads for row in collect_tuples(load_df)
    ] == timestamp_rows


def test_reads_lexicon_from_tsv(spark, tmp_path):
    path = tmp_path / "words.tsv"
    path.write_text("good\t2\ncan't stand\t-3\n")
    assert collect_tuples(read_lexicon(spark, str(path))) == [
        ("can't stand", -3),
        ("good", 2),
    ]
