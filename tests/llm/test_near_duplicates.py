from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from moodwire.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from moodwire.llm import near_duplicates, set_sketch
from moodwire.llm.group_links import BLOCK_BYTES, link_within_groups
from moodwire.llm.near_duplicates import (
    JaccardMatcher,
    drop_near_duplicates,
    near_duplicate_groups,
    rarest_shingles,
)
from moodwire.llm.queries import near_duplicate_documents
from moodwire.operators.graphs import connected_components
from moodwire.session import session_settings
from tests.llm.corpus import documents, stored, text

LOW_LIMIT_SETTINGS = {
    BLOCK_BYTES.setting: "40000",
    HOT_KEY_ROWS.setting: "5",
    BROADCAST_ROWS.setting: "3",
}


def brute_force_clusters(rows, shingle_size, threshold_percent):
    shingles = {}
    for doc_id, content in rows:
        words = (content or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (n, len(shingles[n]), min(clusters[n]), min(clusters[n]) == n) for n, _ in rows
    )


def numbered_tokens(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def sketch(elements):
    return set_sketch.sketch_sets(elements, np.array([0, len(elements)]), 1024)[0]


def test_sketches_merge_and_estimate_similarity():
    elements = np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    first = sketch(elements[:9000])
    second = sketch(elements[3000:])
    assert set_sketch.merge(first, second).tolist() == sketch(elements).tolist()
    for threshold, expect_candidate in ((0.62, True), (0.75, False)):
        others, sizes = second[None], np.array([7000])
        estimate, is_candidate = set_sketch.estimate_similarities(
            first, 9000, others, sizes, threshold
        )
        assert estimate[0] == pytest.approx(0.6, abs=0.04)
        assert is_candidate[0] == expect_candidate


@pytest.mark.parametrize(("size", "shared"), [(5, 4), (20, 17), (200, 170)])
def test_pairs_at_threshold_pass_banding_and_sketch_filters(size, shared):
    matcher = JaccardMatcher(1, shared / size)
    texts = [
        numbered_tokens(f"w{pair}x", 0, count)
        for pair in range(1500)
        for count in (size, shared)
    ]
    batch = pa.record_batch({"node": range(len(texts)), "text": texts})
    payloads = pa.Table.from_batches(matcher.sketch_batches([batch]))[
        "payload"
    ].to_pylist()
    band_width = set_sketch.choose_band_width(matcher.registers, matcher.threshold)
    for pair in np.frombuffer(b"".join(payloads), np.uint8).reshape(
        len(texts) // 2, -1
    ):
        matches = np.equal(
            *pair.view(np.uint16).reshape(2, -1)[:, -matcher.registers :]
        )
        assert (
            matches[: len(matches) // band_width * band_width]
            .reshape(-1, band_width)
            .all(axis=1)
            .any()
        )
        assert matcher.plausible(pair, np.arange(3) * len(pair) // 2)(0, np.array([1]))[
            0
        ]


@pytest.mark.parametrize(
    "limits", [{}, LOW_LIMIT_SETTINGS], ids=["default", "tiny blocks"]
)
def test_clusters_match_brute_force(spark, limits):
    contents = [
        None,
        None,
        "",
        " ",
        "two words",
        "TWO\twords",
        "Éclair",
        "éclair",
        "words two",
    ]
    # The first pair shares 85 of 100 shingles (exactly the threshold); the second shares only 84.
    contents += [numbered_tokens("a", 0, 102), numbered_tokens("a", 0, 87)]
    contents += [numbered_tokens("b", 0, 102), numbered_tokens("b", 0, 86)]
    # Only adjacent documents in this chain match, and one gap splits it into two clusters.
    contents += [numbered_tokens("c", 6 * n, 100 + 6 * n) for n in range(24) if n != 15]
    contents += [f"{text(200, 1)} {n}" for n in range(20)] + [text(80, 2)] * 12
    contents += [f"{text(80, 3)} {text(12, n)}" for n in range(10, 30)]
    contents += [text(50_000, 4), text(49_000, 4)]
    rows = [(n * 37 % 101, content) for n, content in enumerate(contents)]
    rows.append(rows[4])
    with session_settings(spark, limits):
        docs = documents(spark, rows, extra=["node", "payload", "kept"])
        actual = near_duplicate_groups(docs, JaccardMatcher(3, 0.85)).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(rows, 3, 85)


def test_finds_cross_block_edges_that_do_not_involve_the_pivot(spark):
    def make_payload_matcher(data, offsets):
        return lambda index, candidates: data[candidates] == data[index]

    rows = [(0, node, bytes([node % 13])) for node in range(40)]
    members = spark.createDataFrame(rows, "group BIGINT, node BIGINT, payload BINARY")
    with session_settings(spark, {BLOCK_BYTES.setting: "40000"}):
        components = connected_components(
            link_within_groups(members, make_payload_matcher)
        ).collect()
    assert dict(components) == {node: node % 13 for node in range(13, 40)}


def find_candidate_pairs(spark, contents, matcher):
    texts = documents(spark, enumerate(contents)).toDF("node", "text")
    buckets = defaultdict(list)
    for bucket, node in rarest_shingles(texts, matcher).collect():
        buckets[bucket].append(node)
    return {
        pair for nodes in buckets.values() for pair in combinations(sorted(nodes), 2)
    }


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_near_duplicates_share_one_of_their_rarest_shingles(spark, percent):
    rng = Random(percent)
    token_sets = [
        set(rng.sample("abcdefghijkl", rng.randint(1, 11))) for _ in range(200)
    ]
    matching_pairs = {
        (m, n)
        for (m, left), (n, right) in combinations(enumerate(token_sets), 2)
        if 100 * len(left & right) >= percent * len(left | right)
    }
    assert matching_pairs
    assert matching_pairs <= find_candidate_pairs(
        spark, map(" ".join, token_sets), JaccardMatcher(1, percent / 100)
    )


@pytest.mark.parametrize("own_words", [13, 60])
def test_shared_boilerplate_alone_yields_no_candidate_pairs(spark, own_words):
    contents = [
        f"{numbered_tokens('p', 0, 100)} {numbered_tokens(f'o{n}x', 0, own_words)}"
        for n in range(50)
    ]
    assert find_candidate_pairs(
        spark, [*contents, f"{contents[7]} more"], JaccardMatcher()
    ) == {(7, 50)}


def test_rebucketing_oversized_bucket_preserves_all_matches(spark, monkeypatch):
    boilerplate = numbered_tokens("p", 0, 100)
    rebucketed_counts = []

    def spy_rarest_shingles(texts, matcher):
        rebucketed_counts.append(texts.count())
        return rarest_shingles(texts, matcher)

    # 70 texts share only boilerplate, 10 have a near-duplicate, and 30 are mostly boilerplate.
    contents = [
        f"{boilerplate} {numbered_tokens(f'o{n}x', 0, 20 + n % 9)}" for n in range(70)
    ]
    contents += [f"{content} and more" for content in contents[::7]]
    contents += [
        f"{boilerplate} {numbered_tokens(f's{n}x', 0, 3 + n % 12)}" for n in range(30)
    ]
    rows = list(enumerate(contents))
    monkeypatch.setattr(near_duplicates, "rarest_shingles", spy_rarest_shingles)
    with session_settings(spark, LOW_LIMIT_SETTINGS):
        actual = near_duplicate_groups(
            documents(spark, rows), JaccardMatcher(3, 0.85)
        ).collect()
    assert rebucketed_counts[0] > 70
    assert sorted(map(tuple, actual)) == brute_force_clusters(rows, 3, 85)


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = [(5, text(90, 1)), (2, text(88, 1)), (2, text(88, 1)), (3, None), (4, None)]
    rows += [(None, text(90, 1)), (7, text(90, 2))]
    deduped_df = drop_near_duplicates(documents(spark, rows, extra=["kept", "rows"]))
    assert deduped_df.columns == ["doc_id", "text", "kept", "rows"]
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        2,
        3,
        4,
        7,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, small_tables):
    rows = [(row["doc_id"], row["text"]) for row in stored(small_tables, "documents")]
    actual = near_duplicate_documents(spark, small_tables).collect()
    assert sorted(map(tuple, actual)) == brute_force_clusters(rows, 3, 85)
