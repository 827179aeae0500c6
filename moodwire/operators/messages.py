"""Feed message parsing, and the live and detail views of posts."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from moodwire.functions.json_values import (
    as_count,
    as_long,
    as_string,
    as_written_long,
    extract_raw_integer,
    is_object,
)
from moodwire.functions.text import mentions
from moodwire.operators.projection import with_columns_no_pushdown


class Field(NamedTuple):
    """A message field: its top-level key, parser function and optional nested JSON path."""

    key: str
    read: Callable[[Column], Column]
    path: str | None = None


MESSAGE_SCHEMA = {
    "created_at": Field("created_at", as_string),
    "id": Field("id", as_long),
    "id_str": Field("id_str", as_string),
    "text": Field("text", as_string),
    "favorite_count": Field("favorite_count", as_count),
    "retweet_count": Field("retweet_count", as_count),
    "reply_count": Field("reply_count", as_long),
    "user_id": Field("user", as_long, "$.id"),
    "repost_of_id": Field("retweeted_status", as_long, "$.id"),
    "reposted_text": Field("retweeted_status", as_string, "$.text"),
    "written_id": Field("id", as_written_long),
    "written_id_str": Field("id_str", as_written_long),
    "written_repost_of_id": Field("retweeted_status", as_written_long, "$.id"),
    "is_delete_notice": Field("delete", is_object),
    "deleted_id": Field("delete", as_long, "$.status.id"),
    "is_limit_notice": Field("limit", is_object),
    "withheld": Field("limit", as_long, "$.track"),
}

DETAIL_FIELDS = ("id_str", "text", "favorite_count", "retweet_count")

STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def decode_payload(column: str = "value") -> Column:
    """Decode a payload column as UTF-8 text."""
    return col(column).cast("string")


def parse_messages(
    records: DataFrame, *fields: str, column: str = "value"
) -> DataFrame:
    """Add the requested ``MESSAGE_SCHEMA`` fields and a ``well_formed`` flag, keeping every record.

    A message is well formed if it is exactly one JSON object. A field is null if the message is
    malformed, or if the field is missing or has the wrong type.
    """
    payload = decode_payload(column)
    keys = dict.fromkeys(MESSAGE_SCHEMA[name].key for name in fields)
    parsed = with_columns_no_pushdown(
        records, _envelope=_parse_in_envelope(payload, keys)
    )
    message, trailer = (get("_envelope.parts", position) for position in (0, 1))
    is_complete = isnull("_envelope.unreadable") & (
        as_long(trailer["_seal"]) == xxhash64(payload)
    )
    parsed = parsed.withColumn("_message", when(is_complete, message))
    field_exprs = {name: _read_field(col("_message"), payload, name) for name in fields}
    parsed = with_columns_no_pushdown(
        parsed, well_formed=isnotnull("_message"), **field_exprs
    )
    return parsed.drop("_envelope", "_message")


def _parse_in_envelope(payload: Column, keys: Iterable[str]) -> Column:
    # Spark stops parsing after the first JSON value and ignores trailing content. To detect that,
    # wrap the message in an array followed by a checksum trailer that the parser must also reach.
    element_schema = StructType(
        [StructField(key, VariantType()) for key in ("_seal", *keys)]
    )
    schema = (
        StructType()
        .add("parts", ArrayType(element_schema))
        .add("unreadable", StringType())
    )
    checksum = xxhash64(payload).cast("string")
    envelope = concat(
        lit('{"parts":['), payload, lit(',{"_seal":'), checksum, lit("}]}")
    )
    return from_json(envelope, schema, STRICT_JSON)


def _read_field(message: Column, payload: Column, name: str) -> Column:
    key, parse, path = MESSAGE_SCHEMA[name]
    value = (
        message[key] if path is None else try_variant_get(message[key], path, "variant")
    )
    if name == "id_str":
        return coalesce(
            parse(value), when(value.isNotNull(), extract_raw_integer(payload, key))
        )
    return parse(value)


def is_valid_for_live_view() -> Column:
    """Check whether a parsed message has a numeric id and non-null text."""
    return isnotnull("id") & isnotnull("text")


def is_valid_for_detail_view() -> Column:
    """Check whether a parsed message has a string id and non-null text."""
    return isnotnull("id_str") & isnotnull("text")


def live_view(records: DataFrame, *extra_fields: str) -> DataFrame:
    """Return the records valid for live counts, adding ``id``, ``text`` and any extra fields."""
    return parse_messages(records, "id", "text", *extra_fields).filter(
        is_valid_for_live_view()
    )


def detail_view(records: DataFrame) -> DataFrame:
    """Return the records valid for the export, adding the ``DETAIL_FIELDS`` columns."""
    return parse_messages(records, *DETAIL_FIELDS).filter(is_valid_for_detail_view())


def filter_tracked_lines(feed: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Return the feed lines whose raw text, including links, contains any term as a whole word."""
    parsed = parse_messages(feed, "text", column="message")
    return parsed.filter(mentions(col("text"), *terms)).select(feed.columns)
