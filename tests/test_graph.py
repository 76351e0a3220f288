"""Test the graph algorithms against breadth-first search and a direct linear solve."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from walletscore.operators import graph
from walletscore.queries import inputs, networks
from walletscore.sources.tables import create_small_dataframe


def make_edge_case_pairs():
    """Build a long shuffled path, two cycles, a star with an attached path, a random graph and some invalid edges."""
    rng = random.Random(5)
    path = [f"chain{i}" for i in rng.sample(range(300), 300)]
    pairs = list(pairwise(["start", *path]))
    for prefix, size in (("ring", 12), ("loop", 7)):
        pairs += [(f"{prefix}{i}", f"{prefix}{(i + 1) % size}") for i in range(size)]
    pairs += [(f"spoke{i}", "hub") for i in range(80)] + list(
        pairwise(["hub", "t1", "t2", "t3", "t4"])
    )
    pairs += [(f"web{rng.randrange(40)}", f"web{rng.randrange(40)}") for _ in range(45)]
    return (
        pairs
        + pairs[:9]
        + [("～", "\U0001f381"), ("alone", "alone"), ("alone", None), ("", "alone")]
    )


def build_adjacency(pairs):
    neighbours = defaultdict(set)
    for src, dst in pairs:
        if src and dst and src != dst:
            neighbours[src].add(dst)
            neighbours[dst].add(src)
    return dict(neighbours)


def compute_hop_distances(start, neighbours):
    hops, queue = {start: 0}, [start]
    for wallet in queue:
        for neighbour in neighbours[wallet] - hops.keys():
            hops[neighbour] = hops[wallet] + 1
            queue.append(neighbour)
    return hops


def find_nearest_targets(neighbours, targets):
    for wallet in neighbours:
        reachable_targets = (
            (hops, node)
            for node, hops in compute_hop_distances(wallet, neighbours).items()
            if node in targets
        )
        yield wallet, *min(reachable_targets, default=(None, None))


def solve_expected_scores(neighbours, scores, weight):
    wallet_index = {wallet: i for i, wallet in enumerate(scores)}
    scored_neighbours = {
        wallet: neighbours.get(wallet, set()) & scores.keys() for wallet in scores
    }
    coefficients = np.eye(len(scores))
    for wallet, wallet_neighbours in scored_neighbours.items():
        for neighbour in wallet_neighbours:
            coefficients[wallet_index[wallet], wallet_index[neighbour]] = -weight / len(
                wallet_neighbours
            )
    solution = np.linalg.solve(
        coefficients,
        [
            score * (1 - weight if scored_neighbours[wallet] else 1)
            for wallet, score in scores.items()
        ],
    )
    return [
        (
            wallet,
            score,
            len(scored_neighbours[wallet]),
            float(solution[wallet_index[wallet]]),
        )
        for wallet, score in scores.items()
    ]


@pytest.fixture(scope="module")
def links(spark):
    return graph.build_wallet_edges(
        create_small_dataframe(
            spark, make_edge_case_pairs(), "wallet string, on_behalf_of string"
        )
    )


def test_connected_components_match_bfs(links, as_if_large):
    neighbours = build_adjacency(make_edge_case_pairs())
    components = {
        wallet: compute_hop_distances(wallet, neighbours) for wallet in neighbours
    }
    expected = [
        (wallet, min(component), len(component), len(neighbours[wallet]))
        for wallet, component in components.items()
    ]
    assert_same_rows(graph.find_connected_components(links), expected)


def test_shortest_distances_match_bfs(spark, links, as_if_large):
    targets = {"start", "ring7", "ring1", "t4", "web3", "web9", "unlinked"}
    distances_df = graph.compute_shortest_distances(
        links, create_small_dataframe(spark, zip(targets), "wallet string")
    )
    assert_same_rows(
        distances_df,
        find_nearest_targets(build_adjacency(make_edge_case_pairs()), targets),
    )


def test_long_path_with_leaves_converges_in_few_iterations(spark, monkeypatch):
    path = [f"node{i}" for i in range(1000)]
    pairs = [*pairwise(path), *((node, f"leaf of {node}") for node in path)]
    iterations = []
    original_offers = graph._offers
    monkeypatch.setattr(
        graph, "_offers", lambda *args: iterations.append(1) or original_offers(*args)
    )
    edges_df = graph.build_wallet_edges(
        create_small_dataframe(spark, pairs, "wallet string, on_behalf_of string")
    )
    distances_df = graph.compute_shortest_distances(
        edges_df, create_small_dataframe(spark, [("node0",)], "wallet string")
    )
    assert_same_rows(
        distances_df,
        [
            (*node_distance, "node0")
            for node_distance in compute_hop_distances(
                "node0", build_adjacency(pairs)
            ).items()
        ],
    )
    assert len(iterations) <= 4


@pytest.mark.parametrize("weight", [0, 0.2])
def test_smoothed_scores_match_linear_solve(spark, links, as_if_large, weight):
    rng = random.Random(6)
    neighbours = build_adjacency(make_edge_case_pairs())
    scores = {
        wallet: rng.randrange(1001)
        for wallet in [*neighbours, "unlinked"]
        if not wallet.endswith("7")
    }
    scores_df = create_small_dataframe(
        spark, scores.items(), "wallet string, credit_score long"
    )
    assert_same_rows(
        graph.smooth_scores(scores_df, links, weight),
        solve_expected_scores(neighbours, scores, weight),
    )


def test_graph_queries_match_reference_on_both_feeds(spark, odd_dir):
    events_df = inputs.chain_events(spark, odd_dir)
    neighbours = build_adjacency(
        collect_sorted_rows(events_df.select("wallet", "on_behalf_of"))
    )
    feeds = (events_df, inputs.transactions(spark, odd_dir))
    actions = [
        row
        for feed_df in feeds
        for row in collect_sorted_rows(feed_df.select("wallet", "action_category"))
    ]
    liquidated_wallets = {
        wallet for wallet, category in actions if category == "liquidation"
    }
    assert_same_rows(
        networks.liquidation_distance(spark, odd_dir),
        find_nearest_targets(neighbours, liquidated_wallets),
    )
    scores = dict(
        collect_sorted_rows(
            networks.cross_chain_scores(spark, odd_dir).select("wallet", "credit_score")
        )
    )
    assert_same_rows(
        networks.network_adjusted_scores(spark, odd_dir),
        solve_expected_scores(neighbours, scores, 0.2),
    )
