"""Iterative graph algorithms on edge DataFrames (src, dst, weight).

Iterations are checkpointed to shared storage, so losing an executor recomputes a few steps at most.
Joins on node ids are salted, as one account or post can have a large share of all edges.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from moodwire.limits import BROADCAST_ROWS
from moodwire.operators.joins import Salting, salted_join
from moodwire.sources.workspace import (
    Generations,
    cached,
    compute_metric,
    materialize,
    materialize_with_metric,
    staged,
)

ITERATIONS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class PartitionedEdges:
    """Edges partitioned by source node, so that iterations shuffle node values but never edges."""

    edges: DataFrame
    salting: Salting

    def send(self, node_values: DataFrame, how: str = "inner") -> DataFrame:
        """Join each edge to the row of ``node_values`` whose ``node`` is the edge's source."""
        src_values = self.salting.replicate(
            node_values.withColumnRenamed("node", "src")
        )
        return self.edges.join(src_values, self.salting.columns, how)


@contextmanager
def outbox_of(edges: DataFrame) -> Iterator[PartitionedEdges]:
    """Salt, partition and sort edges by source, and cache them for the duration of the context."""
    with staged(edges) as staged_edges:
        salting = Salting.measure(staged_edges, "src")
        by_source = salting.scatter(staged_edges).repartition(*salting.columns)
        with cached(by_source.sortWithinPartitions(*salting.columns)) as cached_edges:
            yield PartitionedEdges(cached_edges, salting)


def to_undirected(edges: DataFrame) -> DataFrame:
    """Symmetrize edges: return one per direction, with the summed weight of both directions."""
    directions = array(
        struct("src", "dst"), struct(edges.dst.alias("src"), edges.src.alias("dst"))
    )
    bidirectional = edges.select(inline(directions), "weight")
    return bidirectional.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the total weight of its ``outgoing`` and ``incoming`` edges."""
    endpoints = edges.select(
        posexplode(array("src", "dst")).alias("end", "node"), "weight"
    )
    return endpoints.groupBy("node").agg(
        F.sum(col("weight") * (1 - col("end"))).alias("outgoing"),
        F.sum(col("weight") * col("end")).alias("incoming"),
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning (node, outgoing, incoming, rank). Ranks sum to 1.

    Dangling nodes distribute their rank uniformly. A node's rank is therefore a shared
    ``base_rank`` plus its damped inflow, and only the inflow has to be stored per node.
    """
    edges = materialize(edges)
    nodes, node_count = materialize_with_metric(
        compute_weighted_degrees(edges), count("*")
    )
    if not node_count:
        return nodes.withColumn("rank", lit(0.0))
    out_degrees = nodes.select(col("node").alias("src"), "outgoing")
    fraction = (col("weight") / col("outgoing")).alias("fraction")
    damped_inflow = damping * zeroifnull("inflow")
    inflows = nodes.select("node", lit(0.0).alias("inflow"))
    base_rank = 1 / node_count
    checkpoints = Generations()
    with outbox_of(
        salted_join(edges, out_degrees, "src").select("src", "dst", fraction)
    ) as partitioned_edges:
        for _ in range(iterations):
            inflow = F.sum(col("fraction") * (base_rank + damped_inflow)).alias(
                "inflow"
            )
            next_inflows = (
                partitioned_edges.send(inflows, "left")
                .groupBy(col("dst").alias("node"))
                .agg(inflow)
            )
            inflows = checkpoints.store(next_inflows)
            base_rank = (
                1 - damping * compute_metric(inflows, F.sum("inflow"))
            ) / node_count
    ranked = nodes.join(inflows, "node", "left")
    return ranked.withColumn("rank", base_rank + damped_inflow).drop("inflow")


def propagate_values(
    edges: DataFrame, initial_values: DataFrame, iterations: int
) -> DataFrame:
    """Iteratively set each non-fixed node to the weighted mean of its neighbours' values.

    ``edges`` must be symmetric and ``initial_values`` must have a (node, fixed, value) row for
    every node. Both are read several times. Fixed nodes keep their value.
    """
    fixed_nodes = initial_values.filter("fixed")
    edges_to_free_nodes = salted_join(
        edges, fixed_nodes.select(col("node").alias("dst")), "dst", "anti"
    )
    weighted_mean = F.sum(col("weight") * col("value")) / F.sum("weight")
    node_values = initial_values
    checkpoints = Generations()
    with outbox_of(edges_to_free_nodes) as partitioned_edges:
        for remaining in reversed(range(iterations)):
            node_values = (
                partitioned_edges.send(node_values)
                .groupBy(col("dst").alias("node"))
                .agg(lit(False).alias("fixed"), weighted_mean.alias("value"))
                .unionByName(fixed_nodes)
            )
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                node_values = checkpoints.store(node_values)
    return node_values


def find_roots(parents: DataFrame) -> DataFrame:
    """Resolve (node, parent) rows to (node, root, depth). A root is a node with no row of its own.

    Uses pointer jumping, so a chain of n nodes takes about log2(n) iterations. Nodes that lead
    into a cycle are dropped: they are the only ones left once an iteration resolves no new node.
    """
    paths = parents.select(
        "node",
        col("parent").alias("root"),
        lit(1.0).alias("depth"),
        lit(True).alias("open"),
    )
    checkpoints = Generations()
    paths = checkpoints.store(paths)
    prev_open_count, open_count = None, paths.count()
    while open_count not in (0, prev_open_count):
        ancestor_paths = paths.select(
            col("node").alias("root"), struct("*").alias("ahead")
        )
        extended = salted_join(
            paths.filter("open"), ancestor_paths, "root", "left", open_count
        ).select(
            "node",
            coalesce("ahead.root", "root").alias("root"),
            (col("depth") + zeroifnull("ahead.depth")).alias("depth"),
            coalesce("ahead.open", lit(False)).alias("open"),
        )
        paths = checkpoints.store(extended.unionByName(paths.filter(~col("open"))))
        prev_open_count = open_count
        open_count = paths.filter("open").count()
    return paths.filter(~col("open")).select(
        "node", "root", col("depth").cast("bigint")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of (src, dst) edges with the minimum node id in its ``component``.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They never increase the edge count and converge quickly even on
    long chains. The minimum node of each component is omitted from the result.
    """
    oriented_edges = edges.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    )
    checkpoints = Generations()
    oriented_edges = checkpoints.store(oriented_edges.distinct())
    max_edges = oriented_edges.count()
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpoints.store(_large_star(oriented_edges, max_edges))
        oriented_edges = checkpoints.store(_small_star(oriented_edges, max_edges))
    return oriented_edges.select(
        col("high").alias("node"), col("low").alias("component")
    )


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, max_edges: int
) -> DataFrame:
    """Add ``least``, the minimum lower-id neighbour of the node in ``endpoint_col``, if any.

    ``max_edges`` is an upper bound on the edge count, used to choose the join strategy.
    """
    min_neighbours = edges.groupBy(col("high").alias(endpoint_col)).agg(
        F.min("low").alias("least")
    )
    if max_edges <= BROADCAST_ROWS.of(edges.sparkSession):
        return edges.join(broadcast(min_neighbours), endpoint_col, "left")
    return salted_join(edges, min_neighbours, endpoint_col, "left", max_edges)


def _large_star(edges: DataFrame, max_edges: int) -> DataFrame:
    joined = _with_min_neighbour(edges, "low", max_edges)
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, max_edges: int) -> DataFrame:
    joined = _with_min_neighbour(edges, "high", max_edges)
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    unit_edges = edges.select(
        edges.high.alias("src"), edges.low.alias("dst"), lit(1).alias("weight")
    )
    outgoing = col("outgoing")
    incoming = col("incoming")
    return (
        compute_weighted_degrees(unit_edges)
        .filter((outgoing > 0) & (outgoing + incoming > 1))
        .isEmpty()
    )
