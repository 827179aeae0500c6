"""Connected components within groups, without enumerating all pairs of members.

Each group is partitioned into blocks that fit in a task, and its minimum node, the pivot, is
replicated to every block. A task returns only a spanning forest of its block. Members connected to
the pivot are thereby connected across blocks, so a huge group of near-duplicates takes one pass.
Only the remaining members are then compared with the other blocks, which makes the result exact
for groups of any size.

That last step is quadratic for oversized groups, in which very many members remain unmatched. The
caller knows the link criterion, and can therefore split those into smaller groups first.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftleft,
    transform,
    when,
    xxhash64,
)

from moodwire.limits import ConfigurableLimit
from moodwire.llm.arrays import flatten_bytes, iter_run_slices, rebatch_by_key
from moodwire.llm.frames import prepare_workers, plan_salting_from_counts
from moodwire.operators.joins import broadcast_if_small
from moodwire.sources.workspace import materialize, staged

BLOCK_BYTES = ConfigurableLimit("spark.moodwire.linkBlockBytes", 8 << 20)
# Fixed overhead added to each member's payload size, which caps the number of members per block.
MEMBER_BYTES = 8 << 10
# A group is oversized if it has more members unconnected to its pivot than this many blocks hold.
MAX_PAIRWISE_BLOCKS = 4

# Link predicate: returns a mask of the candidates in a block that are linked to a given member.
Test = Callable[[int, np.ndarray], np.ndarray]
# Builds the link predicate for a block from its payload bytes and offsets.
TestMaker = Callable[[np.ndarray, np.ndarray], Test]
# Regroups the (group, node, payload) rows of oversized groups so linked pairs still share a group.
RegroupFn = Callable[[DataFrame], DataFrame]


def max_pairwise_group_size(spark: SparkSession) -> int:
    """Return the maximum number of members to compare block by block without regrouping."""
    return MAX_PAIRWISE_BLOCKS * BLOCK_BYTES.of(spark) // MEMBER_BYTES


def link_within_groups(
    members: DataFrame, make_predicate: TestMaker, regroup: RegroupFn | None = None
) -> DataFrame:
    """Return (src, dst) edges spanning the connected components of (group, node, payload) rows."""
    prepare_workers(members.sparkSession)
    with staged(members) as staged_members, staged(
        _find_large_groups(staged_members)
    ) as large_groups:
        with_stats = _with_group_stats(staged_members, large_groups, "left").fillna(
            {"blocks": 1}
        )
        assigned_block = array(_assign_block("blocks"))
        all_blocks = sequence(lit(0).cast("long"), col("blocks") - 1)
        tiles = when(col("node") == col("pivot"), all_blocks).otherwise(assigned_block)
        edges = materialize(_build_spanning_forests(with_stats, tiles, make_predicate))
        if large_groups.isEmpty():
            return edges.drop("group")
        pivot_edges = (
            edges.toDF("group", "node", "pivot")
            .distinct()
            .withColumn("linked", lit(True))
        )
        flagged = with_stats.filter("blocks > 1").join(
            pivot_edges, ["group", "node", "pivot"], "left"
        )
        is_unmatched = isnull("linked") & (col("node") != col("pivot"))
        with staged(
            flagged.select("group", "node", "payload", is_unmatched.alias("loose"))
        ) as remaining:
            extra_edges = materialize(
                _link_remaining_members(remaining, make_predicate, regroup)
            )
    return edges.drop("group").union(extra_edges)


def find_component_roots(n_members: int, is_linked: Test) -> np.ndarray:
    """Map each member to the lowest index in its component. Visited members are not retested."""
    roots = np.arange(n_members)
    unvisited = np.arange(n_members)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbor = is_linked(frontier.pop(), unvisited)
            roots[unvisited[is_neighbor]] = root
            frontier += unvisited[is_neighbor].tolist()
            unvisited = unvisited[~is_neighbor]
    return roots


def _required_block_count(members: DataFrame, condition: Column) -> Column:
    row_bytes = when(condition, length("payload") + MEMBER_BYTES).otherwise(0)
    return least(
        ceil(F.sum(row_bytes) / BLOCK_BYTES.of(members.sparkSession)),
        count_if(condition),
    )


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_column))


def _find_large_groups(members: DataFrame) -> DataFrame:
    group_stats = members.groupBy("group").agg(
        _required_block_count(members, lit(True)).alias("blocks"),
        F.min("node").alias("pivot"),
        count("*").alias("size"),
    )
    return group_stats.filter("blocks > 1")


def _with_group_stats(
    members: DataFrame, group_stats: DataFrame, how: str
) -> DataFrame:
    salting = plan_salting_from_counts(group_stats, "group", "size")
    salted_stats = broadcast_if_small(salting.replicate(group_stats))
    return (
        salting.scatter(members, by=["node"])
        .join(salted_stats, salting.columns, how)
        .drop("_lane")
    )


def _link_remaining_members(
    members: DataFrame, make_predicate: TestMaker, regroup: RegroupFn | None
) -> DataFrame:
    """Regroup and relink oversized groups, and link the unmatched members of all other groups."""
    if regroup is None:
        return _link_unmatched_members(members, make_predicate)
    is_oversized = count_if("loose") > max_pairwise_group_size(members.sparkSession)
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"), is_oversized.alias("crowd")
    )
    if (oversized_groups := materialize(group_stats.filter("crowd"))).isEmpty():
        return _link_unmatched_members(members, make_predicate)
    flagged = _with_group_stats(members, oversized_groups, "left")
    regrouped = regroup(flagged.filter("crowd").select("group", "node", "payload"))
    other_members = flagged.filter(isnull("crowd")).select(members.columns)
    return link_within_groups(regrouped, make_predicate).union(
        _link_unmatched_members(other_members, make_predicate)
    )


def _link_unmatched_members(members: DataFrame, make_predicate: TestMaker) -> DataFrame:
    """Compare each block of unmatched members with every other block in its group.

    Unmatched and linked members are assigned to separate blocks.
    """
    group_stats = members.groupBy("group").agg(
        _required_block_count(members, col("loose")).alias("loose_blocks"),
        _required_block_count(members, ~col("loose")).alias("linked_blocks"),
        count("*").alias("size"),
    )
    with_stats = _with_group_stats(
        members, materialize(group_stats.filter("loose_blocks > 0")), "inner"
    )
    is_unmatched = col("loose")
    first_linked_block = col("loose_blocks")
    block = when(is_unmatched, _assign_block("loose_blocks")).otherwise(
        first_linked_block + _assign_block("linked_blocks")
    )
    n_candidates = first_linked_block + when(
        is_unmatched, col("linked_blocks")
    ).otherwise(0)
    tiles = transform(
        array_remove(sequence(lit(0).cast("long"), n_candidates - 1), block),
        lambda other: shiftleft(least(block, other), 32) + greatest(block, other),
    )
    return _build_spanning_forests(with_stats, tiles, make_predicate).drop("group")


def _build_spanning_forests(
    members: DataFrame, tiles: Column, make_predicate: TestMaker
) -> DataFrame:
    tiled = members.select("group", explode(tiles).alias("tile"), "node", "payload")
    ordered = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    return ordered.mapInArrow(
        partial(_iter_spanning_edges, make_predicate),
        "group BIGINT, src BIGINT, dst BIGINT",
    )


def _iter_spanning_edges(
    make_predicate: TestMaker, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_key(batches, ["group", "tile"]):
        groups, tiles, nodes = (
            table[name].to_numpy() for name in ("group", "tile", "node")
        )
        data, offsets = flatten_bytes(table["payload"].chunk(0))
        roots = nodes.copy()
        for tile in iter_run_slices(groups, tiles):
            tile_offsets = offsets[tile.start : tile.stop + 1]
            is_linked = make_predicate(
                data[tile_offsets[0] : tile_offsets[-1]], tile_offsets - tile_offsets[0]
            )
            roots[tile] = nodes[tile][
                find_component_roots(len(tile_offsets) - 1, is_linked)
            ]
        non_root = roots != nodes
        yield pa.record_batch(
            {"group": groups[non_root], "src": nodes[non_root], "dst": roots[non_root]}
        )
