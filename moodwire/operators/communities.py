"""Louvain community detection (Blondel et al., 2008), implemented with joins and aggregations.

Unlike plain label propagation, it weighs a node's edges to a community against that community's
size, so a few viral accounts do not collapse the graph into a single community.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from moodwire.operators.graphs import PartitionedEdges, to_undirected, outbox_of
from moodwire.operators.joins import salted_join
from moodwire.operators.ranking import sampling_hash
from moodwire.sources.workspace import Generations, materialize

# If all nodes moved in the same iteration, neighbours would keep swapping communities.
MOVE_FRACTION = 0.7


def find_communities(
    edges: DataFrame, iterations: int = 4, min_gain: float = 0.01, seed: int = 0
) -> DataFrame:
    """Assign each ``node`` of a weighted graph a ``community``, labeled by its minimum node id.

    Each level runs ``iterations`` rounds of local moves, then contracts each community into one
    node of the next level. Stops at the first level that improves modularity by at most
    ``min_gain``. The result is deterministic for the same edges and seed.
    """
    level = base_level = _Level(to_undirected(edges))
    assignments = level.nodes.select("node", col("node").alias("community"))
    if not level.edge_count:
        return assignments
    checkpoints = Generations()
    for level_seed in count(seed, iterations):
        level_assignments = level.group_nodes(
            seeds=range(level_seed, level_seed + iterations)
        )
        next_level = level.merge(level_assignments)
        gain = next_level.modularity - level.modularity
        if gain > 0:
            assignments = checkpoints.store(
                base_level.rename(assignments, "community", level_assignments)
            )
        if gain <= min_gain:
            break
        level = next_level
    min_node_ids = (
        assignments.groupBy("community").agg(F.min("node")).toDF("node", "community")
    )
    return base_level.rename(assignments, "community", min_node_ids)


class _Level:
    """The undirected graph at one Louvain level. A self-loop holds a node's internal weight."""

    def __init__(self, edges: DataFrame) -> None:
        self._edges = materialize(edges)
        self_loop_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
        nodes = materialize(
            self._edges.groupBy(col("dst").alias("node")).agg(
                F.sum("weight").alias("degree"),
                F.sum(self_loop_weight).alias("inside"),
                F.count("*").alias("edges"),
            )
        )
        total_weight = F.sum("degree")
        modularity = F.sum("inside") / total_weight - F.sum(F.pow("degree", 2)) / F.pow(
            total_weight, 2
        )
        stats = nodes.agg(F.sum("edges"), total_weight, modularity).first()
        self.edge_count, self._weight, self.modularity = stats
        self.nodes = nodes.select("node", "degree")

    def group_nodes(self, seeds: range) -> DataFrame:
        """Start each node in its own community and run one round of local moves per seed."""
        assignments = self.nodes.withColumn("community", col("node"))
        non_loop_edges = self._edges.filter(col("src") != col("dst"))
        with_degrees = self._join(
            non_loop_edges, self.nodes.toDF("dst", "degree"), "dst"
        )
        checkpoints = Generations()
        with outbox_of(with_degrees) as partitioned_edges:
            for seed in seeds:
                can_move = sampling_hash("node", seed) < MOVE_FRACTION
                assignments = checkpoints.store(
                    self._move(partitioned_edges, assignments, can_move)
                )
        return assignments.select("node", "community")

    def merge(self, assignments: DataFrame) -> "_Level":
        """Build the next level by contracting each community into a single node."""
        relabeled = self.rename(
            self.rename(self._edges, "src", assignments), "dst", assignments
        )
        return _Level(
            relabeled.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )

    def rename(self, df: DataFrame, column: str, assignments: DataFrame) -> DataFrame:
        """Replace the node ids in ``column`` with their community ids."""
        joined = self._join(df, assignments.toDF(column, "_name"), column)
        return joined.withColumn(column, col("_name")).select(df.columns)

    def _move(
        self, edges: PartitionedEdges, assignments: DataFrame, can_move: Column
    ) -> DataFrame:
        """Move eligible nodes to the neighbouring community with the highest modularity gain."""
        candidate_cols = ("node", "degree", "community", "volume")
        volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
        with_volumes = self._join(assignments, volumes, "community")
        current = with_volumes.select(
            *candidate_cols, lit(0).alias("weight"), lit(True).alias("at_home")
        )
        messages = (
            edges.send(with_volumes.drop("degree"))
            .withColumnRenamed("dst", "node")
            .filter(can_move)
        )
        volume_without_node = col("volume") - when(
            col("at_home"), col("degree")
        ).otherwise(0)
        gain = col("weight") - col("degree") / self._weight * volume_without_node
        return (
            current.union(messages.select(*candidate_cols, "weight", lit(False)))
            .groupBy(*candidate_cols)
            .agg(F.sum("weight").alias("weight"), bool_or("at_home").alias("at_home"))
            .groupBy("node", "degree")
            .agg(
                max_by("community", struct(gain, "at_home", "community")).alias(
                    "community"
                )
            )
        )

    def _join(self, df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
        return salted_join(df, lookup_df, join_key, at_most=self.edge_count)
