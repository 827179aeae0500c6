"""Aggregation of topic records from given start offsets, without a range join."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    pmod,
)

from moodwire.operators.joins import broadcast_if_small

OFFSETS_PER_BLOCK = 1024
POSITION_COLUMNS = ["partition_no", "log_offset"]


def aggregate_from_offsets(
    records: DataFrame,
    start_offsets: DataFrame,
    **aggregations: Callable[[str], Column]
) -> DataFrame:
    """Aggregate each partition's records at or after each start offset (partition_no, log_offset).

    ``aggregations`` maps record columns to ``F.sum``, ``F.min`` or ``F.max``. Records are
    pre-aggregated into segments delimited by start offsets and block boundaries, so only the
    segments are sorted.
    """
    block_start = col("log_offset") - pmod("log_offset", lit(OFFSETS_PER_BLOCK))
    start_offsets = start_offsets.select(POSITION_COLUMNS).dropna().distinct()
    offsets_by_block = start_offsets.groupBy("partition_no", block_start.alias("block"))
    offsets_by_block = offsets_by_block.agg(collect_list("log_offset").alias("marks"))
    segment_start = array_max(
        F.filter("marks", lambda offset: offset <= col("log_offset"))
    )
    window = Window.partitionBy("partition_no").orderBy(desc("log_offset"))
    return (
        records.withColumn("block", block_start)
        .join(broadcast_if_small(offsets_by_block), ["partition_no", "block"], "left")
        .withColumn("log_offset", coalesce(segment_start, "block"))
        .groupBy(POSITION_COLUMNS)
        .agg(*(agg_func(name).alias(name) for name, agg_func in aggregations.items()))
        .unionByName(
            start_offsets.withColumn("marked", lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: agg_func(name).over(window)
                for name, agg_func in aggregations.items()
            }
        )
        .filter("marked")
        .drop("marked")
    )
