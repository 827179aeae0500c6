"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Rows
are assigned in rounds. In the first, each row goes to the shard that owns the next point on the
ring, and a shard accepts rows in seeded order up to its capacity. In later rounds, overflow rows
move clockwise to the next shard with spare capacity. Every round fills at least one shard, and
usually half of them.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    when,
    xxhash64,
)

from moodwire.limits import BROADCAST_ROWS
from moodwire.llm.frames import long_array, hash_range_index, make_temporary_aliases
from moodwire.operators.joins import Salting
from moodwire.sources.workspace import materialize, staged

# Minimum buckets per shard and approximate maximum rows per bucket when numbering rows.
LEAST_STRETCHES, STRETCH_ROWS = 256, 50_000


@dataclass(frozen=True)
class Ring:
    """A consistent-hash ring: 64-bit points in ascending order, and the shard that owns each."""

    points: tuple[int, ...]
    owners: tuple[int, ...]

    @classmethod
    def build(
        cls, spark: SparkSession, num_shards: int, virtual_nodes: int, seed: int
    ) -> "Ring":
        """Hash each shard's virtual nodes onto the ring. Adding shards does not move them."""
        node = explode(sequence(lit(1), lit(virtual_nodes))).alias("node")
        nodes = spark.range(num_shards, numPartitions=1).select("id", node)
        hashed_nodes = nodes.select(xxhash64(lit(seed), "id", "node"), "id").collect()
        return cls(*zip(*sorted(hashed_nodes)))

    def arc_of(self, position: Column) -> Column:
        """Return the index of the first point at or after a position, using binary search."""
        points = long_array(self.points)
        steps = long_array(
            [1 << bit for bit in reversed(range(len(self.points).bit_length()))]
        )

        def advance(index: Column, step: Column) -> Column:
            is_before = get(points, (index + step - 1).cast("int")) < position
            return when(is_before, index + step).otherwise(index)

        return (aggregate(steps, lit(0).cast("long"), advance) % len(self.points)).cast(
            "int"
        )

    def next_with_room(self, free_slots: list[int]) -> list[int]:
        """Return the first shard clockwise with spare capacity for each arc."""
        next_shard = next(owner for owner in self.owners if free_slots[owner])
        reversed_targets = []
        for owner in reversed(self.owners):
            next_shard = owner if free_slots[owner] else next_shard
            reversed_targets.append(next_shard)
        return reversed_targets[::-1]


def compute_shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Split a capacity of ``1 + slack`` times the row count across shards as evenly as possible."""
    base_capacity, remainder = divmod(
        num_rows + math.ceil(num_rows * slack), num_shards
    )
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    No shard exceeds its share of ``1 + slack`` times the row count, so without slack shard sizes
    differ by at most one. More slack means that fewer rows move when the input or the number of
    shards changes. Only the ring and one count per shard are collected to the driver.

    Null is treated like any other key. Rows with duplicate keys start at the same ring position
    and get distinct slots. Empty input produces empty output. Existing ``shard`` and ``slot``
    columns are replaced, and all others are preserved.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack not negative"
        )
    ring = Ring.build(df.sparkSession, num_shards, virtual_nodes, seed)
    num_pending = df.count()
    capacities = compute_shard_capacities(num_pending, num_shards, slack)
    free_slots = list(capacities)
    aliased_cols, restored_cols = make_temporary_aliases(df, replaced=("shard", "slot"))
    hashed = df.select(*aliased_cols, xxhash64(lit(seed), key).alias("position"))
    pending = _with_sort_keys(hashed, num_pending).withColumn(
        "arc", ring.arc_of(col("position"))
    )
    pending = pending.drop("position")
    schema_template = pending.withColumns(
        {"shard": lit(0), "slot": lit(0).cast("long")}
    )
    assignments = [schema_template.limit(0)]
    within_capacity = col("slot") < _lookup_by_shard(capacities)
    while num_pending:
        target = get(long_array(ring.next_with_room(free_slots)), "arc").cast("int")
        used_slots = [capacity - free for capacity, free in zip(capacities, free_slots)]
        numbered, shard_counts = _assign_slots(
            pending.withColumn("shard", target), used_slots, num_pending
        )
        for shard, count in shard_counts:
            num_assigned = min(count, free_slots[shard])
            free_slots[shard] -= num_assigned
            num_pending -= num_assigned
        assignments.append(numbered.filter(within_capacity))
        pending = numbered.filter(~within_capacity).drop("shard", "slot")
    return reduce(DataFrame.unionByName, assignments).select(
        *restored_cols, "shard", "slot"
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name yields slot order."""
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def _lookup_by_shard(values: list[int]) -> Column:
    return get(long_array(values), "shard")


def _with_sort_keys(df: DataFrame, num_rows: int) -> DataFrame:
    """Add ``ticket``, the sort key that orders candidate rows within a shard."""
    hot_keys = Salting.measure(df, "position", num_rows).hot
    if not hot_keys:
        return df.withColumn("ticket", xxhash64("position"))
    # Salt hot keys so their rows get distinct sort keys. Materialize to keep retries consistent.
    salt = when(col("position").isin(*hot_keys), monotonically_increasing_id())
    return materialize(df.withColumn("ticket", xxhash64("position", salt)))


def _assign_slots(
    candidates: DataFrame, used_slots: list[int], num_rows: int
) -> tuple[DataFrame, list]:
    """Number each shard's candidate rows from its first free slot, and count them per shard."""
    num_buckets = max(
        LEAST_STRETCHES, math.ceil(num_rows / len(used_slots) / STRETCH_ROWS)
    )
    candidates = candidates.withColumn(
        "stretch", hash_range_index(col("ticket"), num_buckets)
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - col("count")
    with staged(candidates.groupBy("shard", "stretch").count()) as bucket_sizes:
        starts = bucket_sizes.select(
            "shard",
            "stretch",
            (_lookup_by_shard(used_slots) + bucket_offset).alias("start"),
        )
        if len(used_slots) * num_buckets <= BROADCAST_ROWS.of(candidates.sparkSession):
            starts = broadcast(starts)
        row_hash = xxhash64(*(col(name).cast("string") for name in candidates.columns))
        window = Window.partitionBy("shard", "stretch").orderBy("ticket", row_hash)
        slot = col("start") + row_number().over(window) - 1
        numbered = candidates.join(starts, ["shard", "stretch"]).withColumn(
            "slot", slot
        )
        shard_counts = bucket_sizes.groupBy("shard").sum("count").collect()
        return materialize(numbered.drop("stretch", "start")), shard_counts
