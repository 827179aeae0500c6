import hashlib
import re

import pytest

from moodwire.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from moodwire.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
    select_rarest_fingerprints,
)
from moodwire.llm.queries import benchmark_overlap
from moodwire.session import session_settings
from tests.llm.corpus import documents, generate_words, stored, text

LONG_ITEM_WORDS = generate_words(40, 1)
ITEMS = [
    (9, " ".join(LONG_ITEM_WORDS)),
    (10, " ".join(LONG_ITEM_WORDS[5:25])),
    (3, "Tiny Item"),
    (4, text(9, 2)),
]
ITEMS += [
    (5, None),
    (6, "?!"),
    (7, "la " * 12),
    (None, text(15, 3)),
    (3, "Tiny Item"),
    (8, "é x"),
]
TEXTS = [
    None,
    "",
    "tiny",
    "a TINY-item!",
    "tiny itemé",
    "la " * 9,
    "la " * 500,
    text(8, 2),
]
TEXTS += ["É x", "é X", text(30, 2), text(15, 3), f"{text(60_000, 4)} {text(40, 1)}"]
TEXTS += [
    " ".join(["x", *LONG_ITEM_WORDS[n : n + size], "y"])
    for n in range(31)
    for size in (9, 10)
]
TEXTS += [
    ",".join(
        LONG_ITEM_WORDS[:10] + LONG_ITEM_WORDS[20:33] + ["gap"] + LONG_ITEM_WORDS[3:14]
    )
]
DOCS = [
    *enumerate(TEXTS),
    (3, TEXTS[3]),
    (3, "clean"),
    (None, TEXTS[3]),
    (None, "clean"),
]


def words(content):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (content or "").encode().lower())


def build_ngram_index(items):
    ngram_index = {}
    for item_id, content in items:
        tokens = words(content)
        for start in range(max(len(tokens) - 9, bool(tokens))):
            ngram_index.setdefault(tuple(tokens[start : start + 10]), set()).add(
                item_id
            )
    return ngram_index


def brute_force_overlap(content, ngram_index):
    tokens = words(content)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(tokens) - size + 1):
            if matched_ids := ngram_index.get(tuple(tokens[start : start + size])):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return len(tokens), sorted(hit_positions), sorted(item_ids - {None})


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id BIGINT, text STRING")


@pytest.mark.parametrize("limit", ["50000", "4"], ids=["broadcast", "salted"])
def test_winnowing_matches_brute_force(spark, limit):
    docs = documents(spark, DOCS, extra=["key", "words", "n_hit"])
    with session_settings(
        spark, {BROADCAST_ROWS.setting: limit, HOT_KEY_ROWS.setting: limit}
    ):
        actual = find_contamination(docs, benchmark(spark, ITEMS)).collect()
    assert len(actual) == len(DOCS)
    for row in actual:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_overlap(
            row.text, build_ngram_index(ITEMS)
        )
        assert (row.n_hit, row.key, row.words) == (len(hit_positions), "mine", "mine")


def test_short_item_is_fingerprinted_by_rarest_word_only(spark):
    rows = [
        (1, "what is the ka"),
        (1, "what is the le"),
        (2, "the mi is"),
        (None, "is"),
    ]
    items = benchmark(spark, rows).selectExpr("item_id", "split(text, ' ') AS words")
    fingerprints = select_rarest_fingerprints(
        Winnowing(1, 1).fingerprints(items, 4)
    ).collect()
    assert sorted(row.ahead[0] for row in fingerprints) == ["is", "ka", "le", "mi"]


def test_drop_contaminated_keeps_only_clean_rows(spark):
    actual = drop_contaminated(
        documents(spark, DOCS), benchmark(spark, ITEMS)
    ).collect()
    expected = [
        row
        for row in DOCS
        if not brute_force_overlap(row[1], build_ngram_index(ITEMS))[1]
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS[:1])).collect()
        == []
    )
    (row,) = find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).collect()
    assert tuple(row) == (1, "a b", 2, 0, [], [])


def test_sample_corpus_overlap_matches_brute_force(spark, medium_tables):
    ngram_index = build_ngram_index(
        row.values() for row in stored(medium_tables, "benchmark")
    )
    expected = []
    for row in stored(medium_tables, "documents"):
        word_count, hit_positions, item_ids = brute_force_overlap(
            row["text"], ngram_index
        )
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                word_count,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert any(row[-1] for row in expected)
    assert sorted(
        map(tuple, benchmark_overlap(spark, medium_tables).collect())
    ) == sorted(expected)
