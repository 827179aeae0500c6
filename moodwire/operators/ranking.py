"""Per-group top-N, sampling and exact percentiles, without shuffling a whole group to one task."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    isnotnull,
    lit,
    log2,
    row_number,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

BANDS_PER_DOUBLING = 64


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group in the given order, with a 1-based ``rank``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark applies the limit to
    each input partition before the shuffle. Pre-filter the input for larger values.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def sampling_hash(id_col: str, seed: int) -> Column:
    """Hash each id to a deterministic pseudorandom value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), id_col), 11) / float(1 << 53)


def sampling_threshold(population_size: Column, sample_size: int) -> Column:
    """Return an upper bound on the ``sample_size`` smallest sampling hashes in a population.

    The margin of 12 standard deviations keeps the failure probability below 1e-30.
    """
    return (sample_size + 12 * math.sqrt(sample_size) + 144) / population_size


def values_at_ranks(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    **rank_funcs: Callable[[Column], Column]
) -> DataFrame:
    """Return each group's exact values at the given ranks, in ascending order of value.

    ``counts`` has a ``count`` per group and distinct value, and is read twice. Each of
    ``rank_funcs`` maps the group's non-null count to a 1-based rank. Values are first counted in
    log-scale bands about 1% wide, and only the bands containing a target rank are then sorted.
    """
    magnitude = floor(
        log2(F.abs(col(value_col).cast("double")) + 1) * BANDS_PER_DOUBLING
    )
    banded = counts.filter(isnotnull(value_col)).withColumn(
        "_band", signum(value_col) * magnitude
    )
    band_cols = [*group_cols, "_band"]
    group_window = Window.partitionBy(*group_cols)
    band_size = col("_size")
    rank_offset = col("_below")
    ranks = {name: rank_func(col("_values")) for name, rank_func in rank_funcs.items()}
    target_bands = (
        banded.groupBy(band_cols)
        .agg(F.sum("count").alias("_size"))
        .withColumn(
            "_below", F.sum(band_size).over(group_window.orderBy("_band")) - band_size
        )
        .withColumn("_values", F.sum(band_size).over(group_window))
        .filter(
            reduce(
                or_,
                (
                    rank.between(rank_offset + 1, rank_offset + band_size)
                    for rank in ranks.values()
                ),
            )
        )
    )
    running_count = rank_offset + F.sum("count").over(
        Window.partitionBy(band_cols).orderBy(value_col)
    )
    agg_exprs = [
        F.min(when(col("_reached") >= rank, col(value_col))).alias(name)
        for name, rank in ranks.items()
    ]
    return (
        banded.join(target_bands, band_cols)
        .withColumn("_reached", running_count)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def nearest_rank(percentile: int) -> Callable[[Column], Column]:
    """Return a function computing a percentile's rank among n values: ceil(percentile * n / 100)."""
    return lambda n: call_function("div", n * percentile + 99, lit(100))
