import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from moodwire.llm.arrays import Words, hash_columns, stable_argsort, rebatch_by_key
from moodwire.llm.hash_tables import Counts, HashTable

UINT64_VALUES = st.sampled_from(
    [0, 1, 2, 2**63, 2**63 + 1, 2**64 - 1]
) | st.integers(0, 2**64 - 1)


@given(st.lists(UINT64_VALUES))
@settings(deadline=None)
def test_stable_argsort_matches_numpy(keys):
    keys = np.array(keys, np.uint64)
    assert stable_argsort(keys).tolist() == np.argsort(keys, kind="stable").tolist()


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "A", "É", "\0", " ", "\n", "b" * 15])).map(
            "".join
        )
    )
)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = [text.encode().lower().split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@given(st.lists(st.integers(0, 4)).map(sorted), st.integers(1, 5))
@settings(deadline=None)
def test_rebatch_by_key_does_not_split_groups(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    keys_per_table = [
        table["key"].to_pylist() for table in rebatch_by_key(batches, ["key"])
    ]
    assert sum(keys_per_table, []) == keys
    assert sum(len(set(table_keys)) for table_keys in keys_per_table) == len(set(keys))


def test_counts_round_trip_through_packing_and_hash_table_lookup(tmp_path):
    pairs = (
        np.random.default_rng(0).integers(0, 150, (2, 30_000)).astype(np.uint64) ** 8
    )
    total = Counts.total([Counts(list(pairs), [np.ones(30_000, np.uint8)])])
    total = Counts.total(
        [Counts.unpack(block.as_py()) for block in total.blocks(3)["block"]]
    )
    table = HashTable(str(tmp_path), 0, 1)
    table.write_shard(0, total)
    unique_pairs, counts = np.unique(pairs, axis=1, return_counts=True)
    assert table.reader()(hash_columns(unique_pairs))[:, 0].tolist() == counts.tolist()
    assert not table.reader()(hash_columns(unique_pairs + np.uint64(3))).any()
