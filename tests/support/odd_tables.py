"""Small edge-case tables. All texts and malformed messages are synthetic test data."""

import json
from datetime import timedelta
from random import Random

from moodwire.functions.formats import EXPORT_HEADER
from tests.support.rows import (
    LEXICON,
    SENTIMENT_TEXTS,
    at,
    delete_notice,
    message,
    post,
    record,
)

INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1
SLOGANS = [f"Vote {word}, one two three four five six seven eight" for word in "abcd"]

TEXTS = [
    "",
    " \t\r\n\x0b\f",
    "\xa0",
    "http://t.example/corv",
    "a http b c httpd ends http",
    "http\nnext HTTP://UP.EXAMPLE/x https://www.a-b.example. https://t.example/#tag",
    'co#rv wins, "great"\n\nwin',
    "my corvette is not good",
    "Corv_watch and Nuvel's plan. Never bad!",
    "Corv and Nuvel are awful. Nuvel is plain good? Mr. Corv is not. Good",
    "so bad. a good.",
    "bad day. good 😀😀",
    "don't don’t a'b'c e\u0301 ² 東京 Привет",
    "#One #one ##two a#three #four#five #_ #東京 # x",
    "#one #two #six C++ a.b tax cut",
    "𝐀corv corv𝐀 𝐀#tag 😀corv",
    "... !!! ? .",
    "\x00 control \x1f good \x85 back\\slash \x01",
    "good " * 3000 + "Corv",
    "Bad one. " * 500 + "But the last sentence is great",
]

MESSAGES = [
    None,
    "",
    " \r\n",
    "\x0b",
    "null",
    "7",
    '"text"',
    "not json",
    "{}",
    '{"id":2,"text":',
    '{"id":2,"id_str":"2","text":"corv"',
    '[{"id":3,"id_str":"3","text":"corv"}]',
    '{"id":4,"id_str":"4","text":"corv"} trailing',
    '{"id":4,"id_str":"4","text":"corv"}{"id":5}',
    '{"id":4,"id_str":"4","text":"corv"},{"id":5}',
    '{"id":4,"id_str":"4","text":"corv"}]}',
    "{'id':4,'id_str':'4','text':'corv'}",
    '{"id":4,"id_str":"4","text":"raw\nbreak corv"}',
    ' {\n"text" : "\\u0043orv \\ud83d\\ude00\\n", "id_str" : "6", "id" : 6\n}\r\n',
    '{"id":"7","id_str":7,"text":"corv","favorite_count":"7","retweet_count":7.9}',
    '{"id":8.0,"id_str":8.0,"text":"nuvel"}',
    '{"id":8e0,"id_str":"","text":"nuvel","favorite_count":"100+","retweet_count":8589934592}',
    '{"id":9223372036854775808,"id_str":"09","text":"","favorite_count":-0.5}',
    '{"id":-9223372036854775808,"id_str":-9,"text":"x","favorite_count":1e2,"retweet_count":" 1"}',
    '{"id":10,"id_str":null,"text":"#CORV","favorite_count":true,"retweet_count":[1]}',
    '{"id":true,"id_str":{"id_str":1},"text":"x"}',
    '{"ID":11,"Id_Str":"11","TEXT":"corv"}',
    '{"id":12,"id_str":"12","text":null,"retweeted_status":{"id":1,"text":"corv"}}',
    '{"id":13,"id_str":"13","text":"x","user":7,"retweeted_status":[],"reply_count":"1"}',
    '{"id":14,"id_str":"14","text":"x","user":{"id":1.5},"created_at":"yesterday"}',
    '{"id":15,"id_str":"15","text":"x","created_at":"Mon Feb 30 05:07:57 +0000 2024"}',
    '{"id":16,"id_str":"16","text":"x","created_at":"Fri Sep 08 00:30:00 +0000 2024"}',
    '{"id":17,"id_str":"17","text":"x","delete":{"status":{"id":17}},"_seal":"x"}',
    '{"delete":{"status":{"id":"101"}}}',
    '{"delete":7,"limit":{"track":-3}}',
    '{"limit":{"track":5}}',
    '{"limit":{"track":"900"}}',
]

EXPORT_FILES = [
    [
        "Corv, a  b ,1,0,0",
        "CORV,c,0,0,+2",
        "corv,d,-4,n/a,04,extra",
        "Nuvel,,,,1",
        ",e,7,7,-0",
    ],
    [f'Corvette,"x,{INT_MAX},{INT_MAX},3'] * 3 + [f" corv,y,{INT_MAX + 1}, 1,4"],
    [],
    ["Corv,fine,1,1,1", None, "Corv,cut,1"],
    [
        "Corv,a,b,1,1,9",
        EXPORT_HEADER,
        "Nuvel,x,1,1,5",
        "Nuvel,x,1,1, 1",
        "Nuvel,x,1,1,٣",
        "",
    ],
]

RULES = [
    (5, "corv", "Corv"),
    (2, "Mr. Corv", "Formal"),
    (9, "NUVEL", "Nuvel"),
    (7, "nuvel", "a/b = c%"),
    (1, "", "Nothing"),
    (4, "c++", "Code"),
    (3, "a.b", ""),
    (8, "#one", "corv"),
    (11, "tax cut", "Tax"),
    (12, "tax", "Tax"),
    (13, "東京", "Places"),
    (14, "😀", "Emoji"),
    (15, " good", "Padded"),
]


def build():
    """Return the rows of every declared table, keyed by table name."""
    rng = Random(0)
    weights = [
        ("good", 0, 0, 0, 5, 5),
        ("bad", 1, 4, 0, 0, -2),
        ("spoke", -1, -1, -1, -1, -1),
    ]
    edits = [
        (3, "good", -2),
        (1, "good", None),
        (2, "bad", None),
        (4, "spoke", 5),
        (5, "x", None),
    ]
    return {
        "posts": _posts(rng),
        "topic_records": _topic_records(rng),
        "feed_lines": [
            (line_id, line_id % 3, at(hours=rng.randrange(9)), text)
            for line_id, text in enumerate(_messages(rng))
        ],
        "export_lines": [
            (file_id, line_no, line)
            for file_id, lines in enumerate(EXPORT_FILES)
            for line_no, line in enumerate(
                [EXPORT_HEADER if file_id else None, *lines], 1
            )
        ],
        "count_messages": _count_messages(rng),
        "engagement_updates": _readings(rng),
        "labeled_sentences": _labeled_sentences(rng),
        "lexicon": [
            *LEXICON.items(),
            ("Spoke", 5),
            ("not good", -5),
            ("don't", -1),
            ("", 1),
        ],
        "lexicon_edits": edits,
        "keyword_rules": RULES,
        "run_messages": _count_messages(rng),
        "saved_offsets": _saved_offsets(rng),
        "model_weights": [*weights, ("great", 0, 0, 0, -INT_MAX, INT_MAX)],
    }


def _random_text(rng):
    tags = " ".join(rng.sample(["#one", "#two", "#six", "#ten", ""], 2))
    typical_text = f"{rng.choice(['Corv', 'Nuvel'])} {rng.choice(SENTIMENT_TEXTS + SENTIMENT_TEXTS[:2])} {tags}"
    return rng.choices([typical_text, rng.choice(TEXTS), None], [16, 3, 1])[0]


def _posts(rng):
    def value_or_null(probability, value):
        return value if rng.random() < probability else None

    counts = [None, -5, 0, 3, 10, 40, INT_MAX]
    delays_us = [0, 0, 0, 1, -1, -1500, 3_600_000_000, 3_600_000_001, 200_000_000_000]
    rows = []
    for post_id in range(300):
        hour = rng.choice([0, 1, 2, 23, 24, 25, 28, 47, 48, 49, 75, 76, 400])
        received_at = at(
            hours=hour, minutes=rng.choice([0, 30]), microseconds=post_id % 2
        )
        created_at = received_at - timedelta(microseconds=rng.choice(delays_us))
        repost_of_id = value_or_null(0.3, rng.choice([1, 2, 3, 999]))
        place = {
            "country": rng.choice(["A", "B", None]),
            "region": value_or_null(0.7, "North"),
        }
        columns = {
            "user_id": value_or_null(0.95, rng.choice([7, rng.randrange(-2, 25)])),
            "created_at": value_or_null(0.95, created_at),
            "lang": rng.choice(["en", "EN", " en", "und", None]),
            "favorite_count": rng.choice(counts),
            "retweet_count": rng.choice(counts),
            "followers_count": rng.choice(counts),
            "reply_to_id": value_or_null(
                0.4, rng.choice([5, post_id, rng.randrange(330)])
            ),
            "repost_of_id": repost_of_id,
            "repost_of_user_id": repost_of_id and value_or_null(0.9, rng.randrange(12)),
            "place": value_or_null(0.5, place),
        }
        rows.append(post(post_id, _random_text(rng), received_at, **columns))
    rows += [post(LONG_MAX - n, text) for n, text in enumerate(TEXTS)]
    rows += [post(-n, "a long chain", reply_to_id=-n - 1) for n in range(1, 20)]
    rows += [post(400 + n, "a cycle", reply_to_id=400 + (n + 1) % 3) for n in range(5)]
    for slogan, users in zip(
        SLOGANS, [(35, 34, 33), (33, 32, 31), (40, 41, 42), (50, 50, None)]
    ):
        variants = zip(
            users, [slogan, slogan.upper() + "!", f"{slogan} http://t.example"]
        )
        rows += [
            post(len(rows) + 500 + n, text, user_id=u)
            for n, (u, text) in enumerate(variants)
        ]
    rows += rng.sample(rows, 30) + [rows[1]] * 150
    return rng.sample(rows, len(rows))


def _messages(rng):
    posts = [
        message(
            rng.choice([100, 2**62 + rng.randrange(60)]),
            _random_text(rng),
            favorite_count=rng.choice([None, 1, "1", 2]),
            user={"id": rng.randrange(5)},
            created_at="Mon Sep 02 05:07:57 +0000 2024",
        )
        for _ in range(150)
    ]
    raw = [
        json.dumps({"id": 200 + n, "text": t}, ensure_ascii=False)
        for n, t in enumerate(TEXTS)
    ]
    deletes = [delete_notice(2**62 + rng.randrange(80)) for _ in range(25)]
    messages = [*MESSAGES, *posts, *raw, *deletes]
    return rng.sample(messages, len(messages))


def _topic_records(rng):
    offsets = {0: 0, 1: 2**16 - 20, 5: 2**33}
    rows = []
    for value in _messages(rng):
        partition = rng.choice(list(offsets))
        offsets[partition] += rng.choices([1, 2, 2**17], [18, 1, 1])[0]
        appended_at = at(
            hours=rng.choice([0, 1, 24, 27, 28, 90]), minutes=15 * rng.randrange(4)
        )
        rows.append(record(offsets[partition], value, appended_at, partition))
    return rows


def _count_messages(rng):
    invalid = [
        None,
        "",
        ",1,2",
        "Corv,5,2",
        "Corv,1,-2",
        "Corv,1,2,3",
        "Corv,1,2\n",
        "Corv,01,2",
    ]
    edge_cases = ["Corv,0,0", " corv,1,007", f"Big,4,{'9' * 18}", f"Big,4,{'1' * 19}"]
    valid = [f"Corv,{rng.randint(1, 2)},{rng.randrange(9)}" for _ in range(60)]
    return [
        (rng.choice([1, -1, 2**40]), at(minutes=20 * rng.randrange(70, 90)), value)
        for value in [*invalid, *edge_cases, *valid]
    ]


def _saved_offsets(rng):
    offsets = [None, -1, 0, 3, 40, 2**16, 2**17 + 30, 2**33 + 9, 2**40]
    return [
        (run_id, partition, at(hours=rng.randrange(24, 28)), rng.choice(offsets))
        for run_id in (1, -1, 2**40, 5)
        for partition in rng.choices([0, 1, 5, 9], k=12)
    ]


def _readings(rng):
    counts = [None, 0, 99, 100, 150, INT_MAX]
    rows = [
        (
            rng.choice([1, rng.randrange(320)]),
            at(hours=rng.choice([0, 6, 24, 29, 30, 48, 53, 72, 81])),
            rng.choice(counts),
            rng.choice(counts),
        )
        for _ in range(900)
    ]
    return rows + rows[:20]


def _labeled_sentences(rng):
    labels = [rng.randrange(5) for _ in range(150)]
    typical = [
        (f"{rng.choice(['so', 'not', 'it is'])} {SENTIMENT_TEXTS[n]}", n)
        for n in labels
    ]
    edge_cases = [
        (text, rng.choice([None, -1, 0, 1, 2, 3, 4, 5])) for text in [None, *TEXTS] * 2
    ]
    return [
        (index - 20, text, label)
        for index, (text, label) in enumerate(typical + edge_cases)
    ]
