from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.packing import ByteBpe, best_fit_decreasing, pack_documents
from moodwire.llm.queries import packed_sequences
from tests.llm.corpus import documents, stored, text

TOKENIZER = ByteBpe.load()
PARTS = [" ", "  ", "\n", " ", "'s", "'", "the", "é", "42", "!", "🙂", "<|endoftext|>"]


def decode_sequences(sequences):
    chunks_by_doc = defaultdict(dict)
    for row in sequences:
        ids = np.frombuffer(row.input_ids, "<u2").tolist()
        for doc_id, chunk_index, span in zip(
            row.doc_ids, row.pieces, pairwise(row.cu_seqlens)
        ):
            chunks_by_doc[doc_id][chunk_index] = ids[slice(*span)]
    tokens_by_doc = {
        key: [n for i in range(len(chunks)) for n in chunks[i]]
        for key, chunks in chunks_by_doc.items()
    }
    assert all(ids[-1] == TOKENIZER.end_id for ids in tokens_by_doc.values())
    return {
        key: TOKENIZER.encoding.decode(ids[:-1]) for key, ids in tokens_by_doc.items()
    }


@given(st.lists(st.lists(st.sampled_from(PARTS)).map("".join), min_size=1))
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = TOKENIZER.encode(pa.array(texts))
    expected = [
        [*TOKENIZER.encoding.encode_ordinary(content), TOKENIZER.end_id]
        for content in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@given(st.lists(st.integers(1, 16)), st.integers(16, 20))
def test_best_fit_decreasing_matches_linear_search(lengths, capacity):
    remaining = []
    for length in sorted(lengths, reverse=True):
        if not any(space >= length for space in remaining):
            remaining.append(capacity)
        remaining[
            remaining.index(min(space for space in remaining if space >= length))
        ] -= length
    bins = best_fit_decreasing(lengths, capacity)
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert sorted(
        capacity - sum(lengths[n] for n in items) for items in bins
    ) == sorted(remaining)


def test_documents_round_trip_and_output_files_match_rows(spark, folder):
    texts = {-1: None, -2: "", None: "no id", -3: text(20_000, 1)}
    texts |= {n: text(n, n) for n in range(60)}
    docs = documents(
        spark, [*texts.items(), *[(5, texts[5])] * 1500], extra=["pack", "ids"]
    )
    rows = pack_documents(docs, TOKENIZER, 64, folder, pack_bytes=50_000).collect()
    assert decode_sequences(rows) == {
        key: content or "" for key, content in texts.items()
    }
    assert sum(row.doc_ids.count(5) for row in rows) == 1501
    matrix_names = {row.matrix for row in rows}
    assert any(name.endswith("-1") for name in matrix_names)
    input_ids = {name: np.load(f"{folder}/{name}.npy") for name in matrix_names}
    segments = {name: dict(np.load(f"{folder}/{name}.npz")) for name in matrix_names}
    for row in rows:
        positions = [n for size in np.diff(row.cu_seqlens) for n in range(size)]
        positions += [0] * (64 - len(positions))
        assert np.frombuffer(row.position_ids, "<u2").tolist() == positions
        assert input_ids[row.matrix][row.row].tobytes() == row.input_ids
        assert segments[row.matrix]["position_ids"][row.row].tolist() == positions
        assert (
            sorted(set(segments[row.matrix]["cu_seqlens"][row.row])) == row.cu_seqlens
        )
    repartitioned_rows = pack_documents(
        docs.repartition(3), TOKENIZER, 64, pack_bytes=50_000
    ).collect()
    assert sorted(repartitioned_rows) == sorted(rows)


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, []), TOKENIZER).collect() == []


def test_sample_corpus_packs_with_under_one_percent_padding(spark, medium_tables):
    rows = packed_sequences(spark, medium_tables).collect()
    assert decode_sequences(rows) == {
        r["doc_id"]: r["text"] for r in stored(medium_tables, "documents")
    }
    assert sum(row.cu_seqlens[-1] for row in rows) > 0.99 * 2048 * len(rows)
