"""Tests for message parsing. The malformed and truncated messages are synthetic."""

import json

from moodwire.operators.messages import (
    DETAIL_FIELDS,
    detail_view,
    live_view,
    filter_tracked_lines,
)
from tests.support import by_hand, odd_tables
from tests.support.rows import feed_line, message, record, table, collect_tuples

JSON_VALUES = [
    *(
        "0",
        "-1",
        "7.9",
        "-7.9",
        "1e2",
        "1.5E1",
        "7.99999999999999999",
        "1e999",
        "1e-999",
        "10.0",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648.9",
        "9223372036854775807",
        "1" + "0" * 50,
    ),
    *('"7"', '"7.9"', '"-1e1"', '"07"', '"+7"', '"7 "', '"7\\n"', '"NaN"', '""', '"٣"'),
    *("null", "true", "[1]", "{}", "NaN", "07", "+7", ".5", "7."),
]
VALID_MESSAGE = message(
    2**62 + 1, 'say "corv" \\ 😀', favorite_count=3, user={"id": 1, "text": "inner"}
)


def build_test_messages():
    type_cases = [
        f'{{"id":{value},"id_str":{value},"text":"x","user":{{"id_str":5}}}}'
        for value in JSON_VALUES
    ] + [
        f'{{"id":1,"id_str":"1","text":"x","favorite_count":{value}}}'
        for value in JSON_VALUES
    ]
    truncated = [VALID_MESSAGE[:length] for length in range(len(VALID_MESSAGE) + 1)]
    corrupted = [
        VALID_MESSAGE[:index] + VALID_MESSAGE[index + 1 :]
        for index in range(VALID_MESSAGE.index("\\ud83d"))
    ]
    return [*odd_tables.MESSAGES, *type_cases, *truncated, *corrupted]


def parse_with_reference(parser):
    results = (
        (offset, parser(text)) for offset, text in enumerate(build_test_messages())
    )
    return [(offset, *fields) for offset, fields in results if fields]


def records(spark):
    return table(
        spark,
        "topic_records",
        [record(*row) for row in enumerate(build_test_messages())],
    )


def test_live_view_matches_strict_parser(spark):
    actual = collect_tuples(live_view(records(spark)), "log_offset", "id", "text")
    assert actual == parse_with_reference(by_hand.live_view)


def test_detail_view_matches_strict_parser(spark):
    actual = collect_tuples(detail_view(records(spark)), "log_offset", *DETAIL_FIELDS)
    assert actual == parse_with_reference(by_hand.detail_view)


def test_keyword_filter_matches_only_whole_words_in_top_level_text(spark):
    tracked = [
        *(
            json.dumps({"text": text})
            for text in ("#CORV", "Nuvel's", "http://t.example/corv")
        ),
        ' {"text":"a\\ncorv"}\r\n',
    ]
    ignored = [
        *(message(1, text) for text in ("corvette", "corv_watch", "écorv", None)),
        message(1, "x", retweeted_status={"text": "corv"}),
        '{"text":"corv"',
        None,
    ]
    feed = table(
        spark, "feed_lines", [feed_line(*line) for line in enumerate(tracked + ignored)]
    )
    actual = filter_tracked_lines(feed, ["Corv", "nuvel"])
    assert collect_tuples(actual, "line_id", "message") == list(enumerate(tracked))
