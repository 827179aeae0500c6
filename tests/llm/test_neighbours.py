import math

import numpy as np
import pytest

from moodwire.llm import neighbours
from moodwire.llm.neighbours import BinaryCoder, HashIndex, SubstringTables, build_index
from moodwire.llm.queries import nearest_vectors
from tests.llm.corpus import stored

COLUMNS = "vec_id BIGINT, embedding ARRAY<DOUBLE>, id STRING, code STRING"


def make_vectors_df(spark, rows):
    return spark.createDataFrame([(*row, "mine", "mine") for row in rows], COLUMNS)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 5, 17, 63, 64])
def test_probing_finds_every_code_within_hamming_radius(radius):
    rng = np.random.default_rng(0)
    bit_flips = rng.random((3000, 64)) < rng.random((3000, 1)) ** 2
    code = rng.integers(0, 1 << 16, 4, np.uint16)
    tables = SubstringTables(np.packbits(bit_flips, axis=1).view(np.uint16) ^ code)
    assert list(tables.within(code, radius)) == list(
        np.flatnonzero(bit_flips.sum(axis=1) <= radius)
    )


def test_learned_rotation_moves_clusters_away_from_sign_boundaries():
    rng = np.random.default_rng(0)
    corners = rng.choice([-1.0, 1.0], (500, 2)) @ np.array([[0.8, 0.6], [-0.6, 0.8]])
    coder = BinaryCoder.fit(corners, 16, seed=1)
    assert np.median(np.abs(corners @ coder.projection).min(axis=0)) > 0.9


def test_search_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (9, [1.0, 3.0]),
        (4, [1.0, -3.0]),
        (4, [1.0, -3.0]),
        (7, [1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 20), (None, [1.0, 0.0])]
    )
    actual = (
        build_index(vectors_df)
        .search(vectors_df.filter("vec_id = 0 OR vec_id >= 20"))
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (0, 1, 7, 0.0),
        (0, 2, 4, 3.0),
        (0, 3, 9, 3.0),
    ]


def test_search_widens_radius_in_every_shard_when_too_few_candidates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 16)
    vectors_df = make_vectors_df(
        spark, enumerate(np.random.default_rng(0).normal(size=(40, 8)).tolist())
    )
    index = build_index(vectors_df, bits=32)
    actual = (
        HashIndex(index.rows, index.size, index.coder, radius=0)
        .search(vectors_df, k=3)
        .collect()
    )
    assert sorted(row[:2] for row in actual) == [
        (n, rank) for n in range(40) for rank in (1, 2, 3)
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        build_index(make_vectors_df(spark, []))
        .search(make_vectors_df(spark, [(1, [1.0])]))
        .collect()
        == []
    )


def test_recall_against_brute_force(spark, large_tables):
    rows = sorted(stored(large_tables, "embeddings"), key=lambda row: row["vec_id"])
    ids = [row["vec_id"] for row in rows]
    vectors = dict(zip(ids, np.array([row["embedding"] for row in rows])))
    ground_truth = set()
    for query_id in (vec_id for vec_id in ids if vec_id % 100 == 0):
        ranked_ids = sorted(
            set(ids) - {query_id},
            key=lambda n: math.dist(vectors[n], vectors[query_id]),
        )
        ground_truth.update((query_id, vec_id) for vec_id in ranked_ids[:10])
    actual = nearest_vectors(spark, large_tables).collect()
    assert len(actual) == len(ground_truth)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in actual}
    ) >= 0.93 * len(ground_truth)
    for row in actual:
        distance = math.dist(vectors[row.query_id], vectors[row.vec_id])
        assert row.score == pytest.approx(distance, 1e-12)
