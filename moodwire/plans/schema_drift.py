"""Schema drift detection: profile actual message fields to catch changes a fixed schema hides."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    md5,
    schema_of_variant,
    to_date,
    try_parse_json,
    when,
)

from moodwire.catalog import query
from moodwire.operators.messages import decode_payload, parse_messages
from moodwire.sources.tables import read_table
from moodwire.sources.workspace import materialize

# Maps a variant schema prefix to its JSON type. Any other schema is treated as a number.
JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "BIGINT": "integer",
}


def field_usage(records: DataFrame) -> DataFrame:
    """Count well-formed messages by day, field path and JSON type. Arrays are not traversed.

    Messages are first grouped by schema, so only one sample per day and schema is flattened.
    """
    message = try_parse_json(decode_payload())
    schema_samples = materialize(
        parse_messages(records)
        .filter("well_formed")
        .select(to_date("appended_at").alias("day"), message.alias("value"))
        .groupBy("day", md5(schema_of_variant("value")).alias("shape"))
        .agg(count("*").alias("records"), any_value("value").alias("value"))
    )
    daily_totals = schema_samples.groupBy("day").agg(F.sum("records").alias("used"))
    return (
        _flatten_fields(schema_samples)
        .groupBy("day", "path", "json_type")
        .agg(F.sum("records").alias("records"))
        .join(daily_totals, "day")
        .withColumn("share", col("records") / col("used"))
        .withColumn(
            "first_day", F.min("day").over(Window.partitionBy("path", "json_type"))
        )
        .drop("used")
    )


def _flatten_fields(samples: DataFrame) -> DataFrame:
    level = materialize(
        _explode_fields(samples.withColumn("path", lit(None).cast("string")))
    )
    fields = level
    while not (objects := level.filter(col("json_type") == "object")).isEmpty():
        level = materialize(_explode_fields(objects))
        fields = fields.unionByName(level)
    # Deduplicate, since a key containing a dot can produce the same path as two nested keys.
    return fields.drop("value").distinct()


def _explode_fields(objects: DataFrame) -> DataFrame:
    entries = objects.sparkSession.tvf.variant_explode(col("object").outer())
    fields = objects.withColumnRenamed("value", "object").lateralJoin(entries)
    path = concat_ws(".", "path", "key")
    json_type = _json_type(schema_of_variant("value"))
    return fields.select(
        "day", "shape", "records", path.alias("path"), "value", json_type
    )


def _json_type(schema: Column) -> Column:
    cases = (
        when(schema.startswith(prefix), name) for prefix, name in JSON_TYPES.items()
    )
    return coalesce(*cases, lit("number")).alias("json_type")


@query
def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's message fields and their types, with the day on which each first appeared."""
    return field_usage(read_table(spark, data_dir, "topic_records"))
