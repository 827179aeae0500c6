"""Broadcast and salted join helpers for large or skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
)

from moodwire.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from moodwire.session import SHUFFLE_PARTITIONS

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
MAX_SALT_BUCKETS = 1024
# Salt buckets per key when hot keys cannot be detected in advance.
UNIFORM_SALT_BUCKETS = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is within the broadcast row limit. Triggers a count."""
    limit = BROADCAST_ROWS.of(df.sparkSession)
    return df.limit(limit + 1).count() <= limit


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count the rows and add a broadcast hint if they fit; otherwise leave it to a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


@dataclass(frozen=True)
class Salting:
    """Strategy for spreading the hot keys of a many-to-one join across salt buckets."""

    key: str
    hot: tuple = ()
    lanes: int = 1

    @classmethod
    def measure(
        cls, df: DataFrame, join_key: str, at_most: float = math.inf
    ) -> "Salting":
        """Detect hot keys by counting rows, unless the row bound ``at_most`` rules them out."""
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        if at_most <= threshold:
            return cls(join_key)
        counts = (
            df.filter(isnotnull(join_key))
            .groupBy(join_key)
            .agg(count("*").alias("rows"))
        )
        hot_keys = (
            counts.filter(col("rows") > threshold)
            .orderBy(desc("rows"))
            .take(MAX_HOT_KEYS)
        )
        if not hot_keys:
            return cls(join_key)
        num_buckets = min(MAX_SALT_BUCKETS, 2 * math.ceil(hot_keys[0].rows / threshold))
        return cls(join_key, tuple(row[join_key] for row in hot_keys), num_buckets)

    @property
    def columns(self) -> list[str]:
        """The columns to join on."""
        return [self.key, "_lane"] if self.hot else [self.key]

    def scatter(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each hot-key row a salt bucket by content hash, so that retries are deterministic.

        ``by`` lists the columns to hash and defaults to all columns.
        """
        if not self.hot:
            return df
        salt = pmod(F.hash(*(by or df.columns)), lit(self.lanes))
        return df.withColumn("_lane", when(self._is_hot(), salt).otherwise(0))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot-key row across all salt buckets."""
        if not self.hot:
            return lookup_df
        max_salt = when(self._is_hot(), self.lanes - 1).otherwise(0)
        return lookup_df.withColumn("_lane", explode(sequence(lit(0), max_salt)))

    def _is_hot(self) -> Column:
        return col(self.key).isin(*self.hot)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    at_most: float = math.inf,
) -> DataFrame:
    """Join to a lookup table with one row per key, salting hot keys to spread them across tasks.

    ``df`` is read twice, so it should be a scan or cached, and free of duplicate rows. ``how`` may
    be any join type that drops unmatched rows of ``lookup_df``. ``at_most`` is an upper bound on
    the row count of ``df``, if known.
    """
    salting = Salting.measure(df, join_key, at_most)
    return (
        salting.scatter(df)
        .join(salting.replicate(lookup_df), salting.columns, how)
        .drop("_lane")
    )


def uniform_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``salted_join``, but salt every key so that ``df`` can be a streaming DataFrame."""
    # Set the partition count explicitly, because streams with little state lower the default.
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salted = df.withColumn(
        "_salt", pmod(F.hash(*df.columns), lit(UNIFORM_SALT_BUCKETS))
    )
    replicated = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(UNIFORM_SALT_BUCKETS - 1)))
    )
    repartitioned = salted.repartition(num_partitions, join_key, "_salt")
    return repartitioned.join(replicated, [join_key, "_salt"], how).drop("_salt")
