"""Per-token lookups against a table keyed by word."""

import json
import zlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    collect_list,
    crc32,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from moodwire.limits import BROADCAST_ROWS
from moodwire.operators.joins import uniform_salted_join, salted_join
from moodwire.session import SHUFFLE_PARTITIONS
from moodwire.sources.workspace import materialize

SALT_BUCKETS_PER_TASK = 32

# Builds an array element from a token's lookup value (null if not found) and its position.
Element = Callable[[Column, Column], Column]


def as_listed(value: Column, _position: Column) -> Column:
    """Return a token's lookup value unchanged."""
    return value


class WordTable:
    """Word-to-value lookup table. Words must be unique.

    A table with at most ``BROADCAST_ROWS`` rows is inlined in the query plan as a literal to avoid
    a shuffle. Larger tables are joined to the exploded tokens.
    """

    def __init__(self, table: DataFrame, word: str, value: Column) -> None:
        self._entries = table.select(col(word).alias("word"), value.alias("value"))
        self._value_type = self._entries.schema["value"].dataType
        limit = BROADCAST_ROWS.of(table.sparkSession)
        head = self._entries.take(limit + 1)
        self._bucket_count = len(head) + 1
        self._buckets = self._as_constant(head) if len(head) <= limit else None

    def look_up(self, df: DataFrame, **element_fns: Element) -> DataFrame:
        """Add an array column per keyword argument, with one element per entry in ``tokens``."""
        if self._buckets is not None:
            return df.withColumns(
                {name: self._per_token(fn) for name, fn in element_fns.items()}
            )
        join_fn = self._join_stream if df.isStreaming else self._join_table
        array_columns = {
            name: transform("_values", fn) for name, fn in element_fns.items()
        }
        return join_fn(df).withColumns(array_columns).drop("_values")

    def _as_constant(self, entries: list[Row]) -> Column:
        # Map lookups in Spark are linear scans, so hash the words into many small maps.
        buckets: dict[int, dict] = {}
        for word, value in entries:
            buckets.setdefault(zlib.crc32(word.encode()) % self._bucket_count, {})[
                word
            ] = value
        buckets_json = json.dumps([buckets.get(i) for i in range(self._bucket_count)])
        return from_json(
            lit(buckets_json), ArrayType(MapType(StringType(), self._value_type))
        )

    def _per_token(self, element_fn: Element) -> Column:
        def look_up_token(token: Column, position: Column) -> Column:
            bucket = (crc32(token.cast("binary")) % self._bucket_count).cast("int")
            return element_fn(get(self._buckets, bucket)[token], position)

        return transform("tokens", look_up_token)

    def _join_table(self, df: DataFrame) -> DataFrame:
        # Materialize the generated row IDs, which could otherwise change on a task retry.
        with_ids = materialize(df.withColumn("_row", monotonically_increasing_id()))
        exploded = with_ids.select(
            "_row", posexplode("tokens").alias("position", "word")
        )
        sorted_entries = sort_array(collect_list(struct("position", "value")))
        values = (
            salted_join(exploded, self._entries, "word", "left")
            .groupBy("_row")
            .agg(sorted_entries["value"].alias("_values"))
        )
        default_values = when(isnotnull("tokens"), array())
        return (
            with_ids.join(values, "_row", "left")
            .withColumn("_values", coalesce("_values", default_values))
            .drop("_row")
        )

    def _join_stream(self, df: DataFrame) -> DataFrame:
        # Collecting values with a streaming aggregation would keep state for every row. Instead,
        # shuffle each row and its joined words to the same bucket (_lane) and recombine them there.
        def make_record(word: Column, row: Column) -> Column:
            return struct(word.alias("word"), row.alias("row"))

        def attach_values(bucket: pa.Table) -> pa.Table:
            input_rows = bucket["row"].drop_null().combine_chunks()
            tokens = input_rows.field("tokens")
            values = (
                bucket["value"]
                .take(pc.index_in(tokens.values, bucket["word"]))
                .combine_chunks()
            )
            row_values = pa.ListArray.from_arrays(
                tokens.offsets, values, mask=tokens.is_null()
            )
            return pa.table({"row": input_rows, "_values": row_values})

        # Set the partition count explicitly, because jobs with little state lower the default.
        num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
        row_hash = F.hash(spark_partition_id(), *df.columns)
        row_type = df.schema.toNullable()
        row_record = make_record(
            col("_lane").cast("string"), struct(*df.columns).cast(row_type)
        )
        distinct_words = array_distinct(coalesce("tokens", array()))
        word_records = transform(
            distinct_words, lambda word: make_record(word, lit(None).cast(row_type))
        )
        schema = (
            StructType()
            .add("row", row_type)
            .add("_values", ArrayType(self._value_type))
        )
        bucketed = df.withColumn(
            "_lane", pmod(row_hash, lit(SALT_BUCKETS_PER_TASK * num_partitions))
        )
        records = bucketed.select(
            "_lane", inline(array_append(word_records, row_record))
        )
        return (
            uniform_salted_join(records, self._entries, "word", "left")
            .repartition(num_partitions, "_lane")
            .groupBy("_lane")
            .applyInArrow(attach_values, schema)
            .select("row.*", "_values")
        )
