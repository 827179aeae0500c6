"""Tests for graph algorithms against Python reference results, using hubs to trigger salting."""

from collections import defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from moodwire.limits import BROADCAST_ROWS, HOT_KEY_ROWS
from moodwire.operators import graphs
from moodwire.operators.communities import find_communities
from moodwire.plans.reposts import community_sentiment
from moodwire.session import session_settings
from tests.support.rows import post, table, collect_tuples

EDGE_SCHEMA = "src BIGINT, dst BIGINT, weight BIGINT"
NUM_NODES = 40


@pytest.fixture(autouse=True)
def small_hot_keys(spark):
    with session_settings(spark, {HOT_KEY_ROWS.setting: "10"}):
        yield


@pytest.fixture
def weights():
    rng = np.random.default_rng(3)
    adjacency = rng.integers(1, 4, (NUM_NODES, NUM_NODES)) * (
        rng.random((NUM_NODES, NUM_NODES)) < 0.04
    )
    adjacency[0, :] = 1
    adjacency[:20, 1] = 2
    np.fill_diagonal(adjacency, 0)
    return adjacency


def make_edges_df(spark, weights):
    return table(
        spark,
        EDGE_SCHEMA,
        [(*edge, weights[tuple(edge)]) for edge in np.argwhere(weights)],
    )


def test_page_rank_matches_power_iteration(spark, weights):
    out_weights = weights.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / NUM_NODES
    )
    expected = np.full(NUM_NODES, 1 / NUM_NODES)
    for _ in range(7):
        expected = 0.15 / NUM_NODES + 0.85 * expected @ transitions
    ranks = dict(
        collect_tuples(
            graphs.page_rank(make_edges_df(spark, weights), 7, 0.85), "node", "rank"
        )
    )
    assert ranks == pytest.approx(dict(enumerate(expected)), rel=1e-12)


def test_propagation_sets_unfixed_nodes_to_weighted_neighbor_mean(spark, weights):
    adjacency = weights + weights.T
    is_fixed = np.arange(NUM_NODES) % 4 == 1
    values = np.where(is_fixed, np.arange(NUM_NODES) % 3, 0.5)
    nodes = zip(range(NUM_NODES), is_fixed, values)
    initial_df = table(spark, "node BIGINT, fixed BOOLEAN, value DOUBLE", nodes)
    for _ in range(3):
        values = np.where(is_fixed, values, adjacency @ values / adjacency.sum(axis=1))
    actual_df = graphs.propagate_values(
        graphs.to_undirected(make_edges_df(spark, weights)), initial_df, 3
    )
    assert dict(collect_tuples(actual_df, "node", "value")) == pytest.approx(
        dict(enumerate(values))
    )


def test_find_roots_resolves_any_depth_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    star = [(node, 5) for node in range(100, 140)]
    rootless = [(200, 200), (201, 202), (202, 203), (203, 201), (204, 203)]
    parents_df = table(spark, "node BIGINT, parent BIGINT", chain + star + rootless)
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, 0, 6) for node, _ in star
    ]
    assert collect_tuples(graphs.find_roots(parents_df)) == expected


@pytest.mark.parametrize("limit", ["1000", "5"], ids=["broadcast", "salted"])
def test_connected_components_are_labeled_by_min_node_id(spark, limit):
    chain = Random(4).sample(range(40), 40)
    star = [(150, leaf) for leaf in range(100, 130)]
    edges_df = table(
        spark, "src BIGINT, dst BIGINT", [*pairwise(chain), *star, *star, (7, 7)]
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 130), 150]
    ]
    with session_settings(spark, {BROADCAST_ROWS.setting: limit}):
        assert collect_tuples(graphs.connected_components(edges_df)) == expected


def test_cliques_sharing_a_hub_remain_separate_communities(spark):
    cliques = [range(start, start + 8) for start in (10, 20, 30)]
    clique_edges = [
        (*pair, 2) for clique in cliques for pair in combinations(clique, 2)
    ]
    hub_edges = [(node, 99, 1) for clique in cliques for node in clique]
    communities = defaultdict(list)
    for node, community in collect_tuples(
        find_communities(table(spark, EDGE_SCHEMA, clique_edges + hub_edges))
    ):
        communities[community] += [node] if node != 99 else []
    assert communities == {clique[0]: list(clique) for clique in cliques}


def test_community_size_includes_members_without_posts(spark, classifier):
    members_df = table(spark, "node BIGINT, community BIGINT", [(1, 1), (2, 1), (3, 1)])
    texts = [
        (1, "Corv good"),
        (1, "Corv bad"),
        (2, "Corv good"),
        (2, None),
        (9, "Corv bad"),
    ]
    posts = [
        post(post_id, text, user_id=user_id)
        for post_id, (user_id, text) in enumerate(texts)
    ]
    actual_df = community_sentiment(
        table(spark, "posts", posts * 2), classifier, members_df
    )
    assert collect_tuples(actual_df) == [
        (1, "Corv", 3, 2, 3, 1, 2, 1 / 3),
        (1, "Nuvel", 3, 0, 0, 0, 0, None),
    ]
