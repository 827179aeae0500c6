"""Text formats shared between jobs: count messages, export lines and the report."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, format_string, get, split, struct, when

# Downstream consumers of the export and the report depend on these exact formats.
EXPORT_HEADER = "key_word,tweet,likes,RTs,sentiment"
REPORT_BANNER = "==========Report=========="
REPORT_SENTENCE = "There are %s tweets about %s, %s are negative, %s are positive"

COUNT_MESSAGE = r"\A[^,]+,[0-4],[0-9]{1,18}\z"
CSV_INTEGER = r"\A[+-]?[0-9]+\z"


def count_message(count_col: str = "count") -> Column:
    """Format ``key_word``, ``sentiment`` and a count as a message like ``Corv,1,42``."""
    return concat_ws(",", "key_word", "sentiment", count_col)


def parse_count_message(message: Column) -> Column:
    """Parse a count message into a struct (key_word, sentiment, total), or null if invalid."""
    fields = split(message, ",")
    parsed = struct(
        get(fields, 0).alias("key_word"),
        get(fields, 1).try_cast("int").alias("sentiment"),
        get(fields, 2).try_cast("bigint").alias("total"),
    )
    return when(message.rlike(COUNT_MESSAGE), parsed)


def parse_csv_integer(field: Column) -> Column:
    """Parse a 32-bit integer (optional sign, ASCII digits, no spaces), or null if invalid."""
    return when(field.rlike(CSV_INTEGER), field.try_cast("int"))


def format_report_sentence() -> Column:
    """Format a keyword's ``total``, ``negative`` and ``positive`` counts as a report line."""
    return format_string(REPORT_SENTENCE, "total", "key_word", "negative", "positive")
