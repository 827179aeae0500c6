"""A persistent Bloom filter for detecting ids seen on earlier days."""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    pmod,
    shiftright,
    to_date,
    unix_date,
    xxhash64,
)

from moodwire.catalog import query
from moodwire.operators.messages import is_valid_for_detail_view, parse_messages
from moodwire.sources.tables import empty_table, read_table
from moodwire.sources.versioned_table import VersionedTable
from moodwire.sources.workspace import materialize, new_folder, staged

# An id sets two bits in each of the four words of one block. At capacity, a filter uses 21 bits
# per id and has a false positive rate of about 0.03%.
BLOOM_WORD_COLUMNS = ("w0", "w1", "w2", "w3")
IDS_PER_BLOCK = 12
MIN_DAY_SENTINEL = -(1 << 30)


class SeenIdsBloomFilter:
    """Blocked Bloom filters, stored as a table with one row per block.

    Ids are shuffled by block, so no task holds or receives a whole filter. When the latest filter
    reaches capacity, one at least twice as large is added (Almeida et al., "Scalable Bloom
    Filters", 2007). Each filter is identified by its number of ``blocks``.
    """

    SCHEMA = (
        "blocks BIGINT, block BIGINT, w0 BIGINT, w1 BIGINT, w2 BIGINT, w3 BIGINT, "
        "ids BIGINT, last_day DATE"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.filters = VersionedTable(spark, folder, "blocks")

    def check_and_add(self, records: DataFrame) -> DataFrame:
        """Check each day's ids against those of all earlier days, then add them to the filter.

        Returns (day, ids, flagged). The records must be dated after the last day already added.
        """
        stored = self._stored()
        filter_stats = [F.sum("ids").alias("ids"), F.max("last_day").alias("last")]
        filters = sorted(stored.groupBy("blocks").agg(*filter_stats).collect())
        valid = parse_messages(records, "id_str", "text").filter(
            is_valid_for_detail_view()
        )
        daily_ids = valid.select(
            to_date("appended_at").alias("day"), "id_str"
        ).distinct()
        with staged(daily_ids) as ids:
            count, first_day, last_day = ids.agg(
                F.count("*"), F.min("day"), F.max("day")
            ).first()
            if count and filters and first_day <= filters[-1].last:
                raise ValueError(
                    f"the days up to {filters[-1].last} have been added already"
                )
            target_size = _choose_filter_size(filters, count)
            probes = _build_probes(
                ids, sorted({target_size, *(row.blocks for row in filters)})
            )
            report = materialize(_flag_daily_duplicates(probes, stored))
            added = probes.withColumns(
                {"ids": lit(1), "last_day": lit(last_day).cast("date")}
            )
            self.filters.replace(_merge_blocks(stored, added, target_size))
        return report

    def _stored(self) -> DataFrame:
        if self.filters.next_version():
            return self.filters.read()
        return empty_table(self._spark, self.SCHEMA)


def _choose_filter_size(filters: list[Row], num_ids: int) -> int:
    if filters and filters[-1].ids + num_ids <= filters[-1].blocks * IDS_PER_BLOCK:
        return filters[-1].blocks
    return max(
        2 * filters[-1].blocks if filters else 1, math.ceil(num_ids / IDS_PER_BLOCK)
    )


def _build_probes(ids: DataFrame, filter_sizes: list[int]) -> DataFrame:
    def mask(index: int) -> Column:
        position = shiftright(xxhash64(lit("bits"), "id_str"), 6 * index).bitwiseAND(63)
        return call_function("shiftleft", lit(1).cast("bigint"), position.cast("int"))

    masks = {
        word: mask(2 * i).bitwiseOR(mask(2 * i + 1))
        for i, word in enumerate(BLOOM_WORD_COLUMNS)
    }
    return (
        ids.withColumns(masks)
        .withColumn("blocks", explode(lit(filter_sizes).cast("array<bigint>")))
        .withColumn("block", pmod(xxhash64("id_str"), col("blocks")))
    )


def _flag_daily_duplicates(probes: DataFrame, stored: DataFrame) -> DataFrame:
    epoch_day = coalesce(unix_date("day"), lit(MIN_DAY_SENTINEL))
    block_window = Window.partitionBy("blocks", "block").orderBy(epoch_day)
    prior_days = block_window.rangeBetween(Window.unboundedPreceding, -1)
    word_hits = (
        bit_or(w).over(prior_days).bitwiseAND(col(w)) == col(w)
        for w in BLOOM_WORD_COLUMNS
    )
    return (
        probes.unionByName(stored, allowMissingColumns=True)
        .withColumn("hit", reduce(and_, word_hits))
        .filter(isnotnull("day"))
        .groupBy("day", "id_str")
        .agg(bool_or("hit").alias("flagged"))
        .groupBy("day")
        .agg(F.count("*").alias("ids"), count_if("flagged").alias("flagged"))
    )


def _merge_blocks(stored: DataFrame, added: DataFrame, num_blocks: int) -> DataFrame:
    return (
        stored.unionByName(added.select(stored.columns))
        .filter(col("blocks") == num_blocks)
        .groupBy("blocks", "block")
        .agg(
            *(bit_or(word).alias(word) for word in BLOOM_WORD_COLUMNS),
            F.sum("ids").alias("ids"),
            F.max("last_day").alias("last_day"),
        )
    )


@query
def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's ids and how many a Bloom filter flags as probably seen on earlier days."""
    bloom_filter = SeenIdsBloomFilter(spark, new_folder(spark, "seen-ids"))
    return bloom_filter.check_and_add(read_table(spark, data_dir, "topic_records"))
