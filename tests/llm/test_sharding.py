import zlib
from bisect import bisect_left
from collections import Counter
from operator import attrgetter

from pyspark.sql.functions import lit, xxhash64

from moodwire.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from moodwire.llm.queries import document_shards
from moodwire.llm.sharding import (
    Ring,
    assign_shards,
    compute_shard_capacities,
    write_shards,
)
from moodwire.session import session_settings
from tests.llm.corpus import documents, stored


def compute_shard_loads(rows):
    loads = Counter(row.shard for row in rows)
    contiguous_slots = [
        (shard, slot) for shard in sorted(loads) for slot in range(loads[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == contiguous_slots
    return loads


def test_key_skips_only_full_shards_on_hash_ring(spark):
    keys = spark.range(1001).withColumn("position", xxhash64(lit(0), "id"))
    rows = assign_shards(keys, 5, "id", slack=0.1, virtual_nodes=3).collect()
    ring = Ring.build(spark, 5, 3, 0)
    loads = compute_shard_loads(rows)
    capacities = compute_shard_capacities(1001, 5, 0.1)
    assert all(loads[shard] <= capacities[shard] for shard in loads)
    skipped_shards = []
    for row in rows:
        probe_order = (ring.owners * 2)[bisect_left(ring.points, row.position) :]
        skipped_shards += probe_order[: probe_order.index(row.shard)]
    assert skipped_shards
    assert all(loads[shard] == capacities[shard] for shard in skipped_shards)


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        dict(
            assign_shards(spark.range(4000), n, "id", slack=0.1)
            .select("id", "shard")
            .collect()
        )
        for n in (8, 9)
    )
    assert sum(before[key] != after[key] for key in before) < 0.16 * len(before)


def test_hot_and_null_keys_are_balanced_across_shards(spark, folder):
    rows = (
        [(7, "copy")] * 60
        + [(None, None)] * 25
        + [(n, "long " * n**3) for n in range(18)]
    )
    docs = documents(spark, rows, extra=["shard", "ticket", "a.b"])
    with session_settings(
        spark, {HOT_KEY_ROWS.setting: "30", BROADCAST_ROWS.setting: "3"}
    ):
        sharded_df = assign_shards(docs, 4)
    assert sharded_df.columns == ["doc_id", "text", "ticket", "a.b", "shard", "slot"]
    write_shards(sharded_df, folder)
    actual = spark.read.parquet(folder).collect()
    assert compute_shard_loads(actual) == {0: 26, 1: 26, 2: 26, 3: 25}
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)


def test_empty_input_returns_no_assignments(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_sample_corpus_is_sharded_evenly_regardless_of_partitioning(
    spark, small_tables
):
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored(small_tables, "documents")
    }
    rows = document_shards(spark, small_tables).collect()
    assert sorted(
        compute_shard_loads(rows).values(), reverse=True
    ) == compute_shard_capacities(len(texts), 8, 0)
    metadata = {row.doc_id: (row.size, row.text_crc32) for row in rows}
    assert metadata == {
        key: (len(data) + 1, zlib.crc32(data)) for key, data in texts.items()
    }
    recomputed_rows = assign_shards(
        documents(spark, [(key, "") for key in texts]), 8
    ).collect()
    get_assignment = attrgetter("doc_id", "shard", "slot")
    assert set(map(get_assignment, recomputed_rows)) == set(map(get_assignment, rows))
