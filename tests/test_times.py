"""Test timestamp arithmetic in a session time zone with a DST gap at 00:00-01:00 on 2024-09-08."""

from datetime import datetime, timedelta

from moodwire.functions import times
from tests.support.rows import apply_column_function

TIMESTAMPS = [
    datetime(2024, 9, 8, 0, 30, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
]


def test_hour_start_truncates_to_hour(spark):
    expected = [ts.replace(minute=0, second=0, microsecond=0) for ts in TIMESTAMPS]
    assert (
        apply_column_function(spark, times.hour_start, TIMESTAMPS, "TIMESTAMP_NTZ")
        == expected
    )


def test_instant_round_trip_is_lossless(spark):
    def round_trip(ts):
        return times.from_instant(times.to_instant(ts))

    assert (
        apply_column_function(spark, round_trip, TIMESTAMPS, "TIMESTAMP_NTZ")
        == TIMESTAMPS
    )


def test_units_between_rounds_down(spark):
    def get_elapsed_ms(end_time):
        return times.units_between(
            times.timestamp_ntz_literal(TIMESTAMPS[0]), end_time, times.MILLISECOND
        )

    end_times = [
        TIMESTAMPS[0] + timedelta(microseconds=n)
        for n in (-1001, -1, 0, 999, 3_600_000_000)
    ]
    assert apply_column_function(spark, get_elapsed_ms, end_times, "TIMESTAMP_NTZ") == [
        -2,
        -1,
        0,
        0,
        3_600_000,
    ]


def test_feed_timestamps_are_parsed_strictly(spark):
    expected = {
        "Sun Sep 08 00:30:00 +0000 2024": datetime(2024, 9, 8, 0, 30),
        "Fri Sep 08 00:30:00 +0000 2024": datetime(2024, 9, 8, 0, 30),
        "Sun Sep 08 00:30:00 +0200 2024": datetime(2024, 9, 7, 22, 30),
        "Fri Feb 30 00:30:00 +0000 2024": None,
        "Sun Sep 08 25:30:00 +0000 2024": None,
        "Sun Sep 08 00:30:00 +9900 2024": None,
        "Sun Sep 08 00:30:00 +1900 2024": None,
        "Sun Sep 08 24:00:00 +0000 2024": None,
        "Sun Sep 08 00:30:00 +0000 0000": None,
        "Thu Feb 29 00:30:00 +0000 1500": None,
        "Sun Sep 8 00:30:00 +0000 2024": None,
        "2024-09-08": None,
        "": None,
    }
    assert apply_column_function(spark, times.parse_feed_time, expected) == list(
        expected.values()
    )
