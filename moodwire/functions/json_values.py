"""Strict parsers for JSON values.

Spark's schema-based JSON parsing coerces numbers to strings and rejects quoted numbers, losing the
type information needed to validate a message. These parsers check the runtime type of a VARIANT
field and return null on a type mismatch.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get_json_object,
    lit,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    when,
)

JSON_INTEGER = r"\A-?(?:0|[1-9]\d*)\z"
JSON_NUMBER = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def as_string(value: Column) -> Column:
    """Parse a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_long(value: Column) -> Column:
    """Parse an unquoted 64-bit integer with no fractional part or exponent."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_written_long(value: Column) -> Column:
    """Parse a quoted or unquoted 64-bit integer with no fractional part or exponent."""
    integer_str = regexp_substr(as_string(value), lit(JSON_INTEGER))
    return coalesce(as_long(value), integer_str.try_cast("bigint"))


def as_count(value: Column) -> Column:
    """Truncate a quoted or unquoted number toward zero to a 32-bit integer, or null on overflow."""
    value_str = value.try_cast("string")
    # Strip a trailing fractional part before casting so 7.99999999999999999 does not round to 8.
    truncated = (
        regexp_replace(value_str, r"\.\d+\z", "").try_cast("double").try_cast("bigint")
    )
    return coalesce(
        as_long(value), when(value_str.rlike(JSON_NUMBER), truncated)
    ).try_cast("int")


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object, or false if it is missing."""
    return coalesce(schema_of_variant(value).startswith("OBJECT"), lit(False))


def extract_raw_integer(raw_json: Column, field: str) -> Column:
    """Extract a top-level integer field of any size from a raw JSON object, as a string."""
    quoted_json = regexp_replace(
        raw_json, rf'("{field}"\s*:\s*)(-?\d+)(?=\s*[,}}])', '$1"$2"'
    )
    return regexp_substr(get_json_object(quoted_json, f"$.{field}"), lit(JSON_INTEGER))
