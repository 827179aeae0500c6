import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.arrays import flatten_bytes
from moodwire.llm.prefix_free import Parsing
from moodwire.llm.queries import repeated_passages
from moodwire.llm.repeats import BUCKET_PASSAGES, remove_duplicate_substrings
from moodwire.session import session_settings
from tests.llm.corpus import documents, stored, text

PIECES = [b"\0", b"a", b"ab", b"\xff" * 5, text(6, 1).encode(), text(20, 2).encode()]
STRINGS = st.lists(
    st.lists(st.sampled_from(PIECES), min_size=1).map(b"".join), min_size=1
)


def brute_force_repeats(rows, min_length):
    seen, results = set(), {}
    for doc_id, content in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (content or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = deduped, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
    return results


@given(STRINGS)
@settings(deadline=None)
def test_prefix_free_parsing_yields_correct_suffix_array(strings):
    data, offsets = flatten_bytes(pa.array(strings))
    suffixes = [string[start:] for string in strings for start in range(len(string))]
    suffix_array = Parsing.of(data, offsets).sorted_suffixes(np.arange(len(data)))
    assert suffix_array.tolist() == sorted(range(len(data)), key=suffixes.__getitem__)


def test_duplicates_do_not_grow_dictionary():
    single, repeated = (
        Parsing.of(*flatten_bytes(pa.array([text(99, 1)] * n))) for n in (1, 50)
    )
    assert len(repeated.dictionary) == len(single.dictionary)


@pytest.mark.parametrize(
    ("length", "bucket_passages"), [(100, 20_000), (100, 2), (9, 50)]
)
def test_substring_deduplication_matches_brute_force(spark, length, bucket_passages):
    shared = text(60, 0)
    min_repeat = "".join(chr(33 + n % 89) for n in range(length))
    contents = [
        None,
        "",
        "short",
        "short",
        "a" * 500,
        "ab" * 300,
        "\0" * 150,
        "é" * 120,
    ]
    contents += [
        f"<{min_repeat}>",
        f"[{min_repeat}]",
        f"({min_repeat[1:]})",
        min_repeat,
        text(40_000, 7) + shared * 2,
    ]
    contents += [f"{text(n, n)} {shared[n:]} {text(n, -n - 1)}" for n in range(40)]
    # Split a passage across consecutive documents; matches must not span the boundary.
    contents += [text(30, 80)[:90], text(30, 80)[90:], text(30, 80)]
    rows = [*enumerate(contents, -3), (None, shared), (1, contents[4])]
    docs = documents(spark, rows[::-1], extra=["doc", "spans", "kept", "cut"])
    with session_settings(spark, {BUCKET_PASSAGES.setting: str(bucket_passages)}):
        actual = remove_duplicate_substrings(docs, length).collect()
    expected = brute_force_repeats(rows, length)
    assert len(actual) == len(rows)
    for row in actual:
        assert (row.kept, list(map(tuple, row.removed_spans))) == expected[row.doc_id]
        assert row.doc == row.spans == row.cut == "mine"


def test_distinct_texts_with_same_id_are_separate_documents(spark):
    rows = remove_duplicate_substrings(
        documents(spark, [(1, text(50, 1) + suffix) for suffix in "!?"])
    ).collect()
    assert sorted(len(row.kept) for row in rows) == [1, len(text(50, 1).encode()) + 1]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_sample_corpus_deduplication_matches_brute_force(spark, small_tables):
    texts = {row["doc_id"]: row["text"] for row in stored(small_tables, "documents")}
    expected = []
    for doc_id, (deduped, spans) in brute_force_repeats(texts.items(), 100).items():
        size = len(texts[doc_id].encode())
        digest = hashlib.sha256(deduped).hexdigest()
        expected.append((doc_id, size, size - len(deduped), len(spans), digest))
    assert (
        sorted(map(tuple, repeated_passages(spark, small_tables).collect())) == expected
    )
