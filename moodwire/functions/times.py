"""Time zone independent arithmetic on UTC values stored as TIMESTAMP_NTZ.

``date_trunc`` and ``timestampdiff`` convert these values through the session time zone, which
shifts them around daylight saving transitions. These functions return the same result in any zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    hour,
    lit,
    make_dt_interval,
    pmod,
    substr,
    timestamp_micros,
    to_date,
    try_to_timestamp,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

EPOCH = datetime(1970, 1, 1)
HOUR = timedelta(hours=1)
MILLISECOND = timedelta(milliseconds=1)
MICROSECOND = timedelta(microseconds=1)

# Feed timestamps look like "Mon Sep 02 05:07:57 +0000 2024".
FEED_TIME = (
    r"\A[A-Za-z]{3} [A-Z][a-z]{2} \d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d "
    r"[+-](?:0\d|1[0-7])[0-5]\d (?!0000)\d{4}\z"
)
FEED_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret it in the system time zone."""
    return lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def units_between(start: Column, end: Column, unit: timedelta) -> Column:
    """Return the number of units from start to end, rounded toward negative infinity."""
    micros = ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")
    unit_micros = lit(unit // MICROSECOND)
    return call_function("div", micros - pmod(micros, unit_micros), unit_micros)


def units_since_epoch(timestamp: Column, unit: timedelta) -> Column:
    """Return a timestamp's bucket index, counting ``unit``-sized buckets from the epoch."""
    return units_between(timestamp_ntz_literal(EPOCH), timestamp, unit)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, the type that watermarks require."""
    return timestamp_micros(units_since_epoch(timestamp, MICROSECOND))


def from_instant(instant: Column) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return timestamp_ntz_literal(EPOCH) + lit(MICROSECOND) * unix_micros(instant)


def parse_feed_time(text: Column) -> Column:
    """Parse a feed timestamp to UTC, ignoring the weekday. Return null for malformed input."""
    instant = try_to_timestamp(substr(text, lit(5)), lit(FEED_TIME_FORMAT))
    return when(text.rlike(FEED_TIME), from_instant(instant))


def previous_day_value(value_col: str, *partition_cols: str) -> Column:
    """Return the previous calendar day's value, or 0. Requires one row per partition and day."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("day"))
        .rangeBetween(-1, -1)
    )
    return zeroifnull(F.sum(value_col).over(window))
