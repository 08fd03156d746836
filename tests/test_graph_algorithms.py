"""Compare iterative graph algorithms with brute-force implementations on adversarial graphs."""

import itertools
import random

import pytest

from carewalk.operators import cohesion, components, flows, reachability, similarity
from carewalk.operators.popularity import PopularSet
from tests.support import brute_force
from tests.support.compare import assert_same_rows


def path(prefix, n_nodes):
    return list(itertools.pairwise(f"{prefix}{i:04d}" for i in range(n_nodes)))


def make_random_edges(prefix, n_nodes, n_edges):
    rng = random.Random(prefix)
    return [
        tuple(f"{prefix}{rng.randrange(n_nodes)}" for _ in "ab") for _ in range(n_edges)
    ]


# A hub with long inbound and outbound paths, two cycles (only one has a power-of-two
# length), and a sparse random subgraph.
LONG_PATH_EDGES = [
    *path("in", 700),
    *[("in0699", "hub")] * 9,
    ("hub", "out0000"),
    *path("out", 300),
    *path("ring", 64),
    ("ring0063", "ring0000"),
    ("ring0007", "out0100"),
    *path("loop", 37),
    ("loop0036", "loop0000"),
    *make_random_edges("t", 40, 55),
    (None, "in0000"),
    (None, "in0001"),
    ("t1", None),
]
RANDOM_GRAPH_EDGES = [
    *make_random_edges("a", 25, 40),
    *make_random_edges("b", 12, 18),
    *path("c", 9),
    ("a1", "b1"),
    ("b2", "c0000"),
]


def test_connected_components_with_long_paths(graph, as_if_large):
    assert_same_rows(
        components.find_provider_components(graph(LONG_PATH_EDGES)),
        brute_force.components(LONG_PATH_EDGES),
    )


def test_strongly_connected_components_with_long_paths(graph):
    expected = brute_force.strong_groups(LONG_PATH_EDGES)
    assert_same_rows(
        reachability.strongly_connected_components(graph(LONG_PATH_EDGES)), expected
    )


def test_strongly_connected_components_over_multiple_iterations(graph):
    edges = [
        *RANDOM_GRAPH_EDGES,
        *(
            edge
            for n in range(100)
            for edge in make_random_edges(f"p{n}-", 8, 4 + n % 12)
        ),
    ]
    assert_same_rows(
        reachability.strongly_connected_components(graph(edges)),
        brute_force.strong_groups(edges),
    )


def test_null_steps_with_long_paths(graph):
    assert_same_rows(
        reachability.null_steps(graph(LONG_PATH_EDGES)),
        brute_force.null_steps(LONG_PATH_EDGES),
    )


def test_nearest_members_with_long_paths(graph):
    referrals = graph(LONG_PATH_EDGES)
    nearest = reachability.nearest_members(referrals, PopularSet.of(referrals, 4))
    assert_same_rows(nearest, brute_force.nearest_members(LONG_PATH_EDGES, 4))


def test_k_core_node_removal_cascades(graph):
    edges = make_random_edges("k", 40, 90)
    expected = brute_force.core(edges, 3)
    assert 0 < len(expected) < 35
    assert_same_rows(cohesion.find_k_core(graph(edges), 3), expected)


@pytest.mark.parametrize("threshold", [0.25, 0.5, 1.0])
def test_similar_pairs_finds_all_pairs_meeting_threshold(graph, threshold):
    rng = random.Random(3)
    referrer_sets = {
        f"p{n:02d}": set(rng.sample("abcdefghij", rng.randint(1, 9))) for n in range(70)
    }
    # Large sets that share only their highest-degree referrers, with similarities near each threshold.
    for n in range(0, 70, 2):
        referrer_sets[f"q{n:02d}"] = {f"busy{i}" for i in range(40)} | {
            f"own{n}-{i}" for i in range(n)
        }
    edges = [
        (referrer, provider)
        for provider, referrers in referrer_sets.items()
        for referrer in referrers
    ]
    expected = [
        (a, b, len(referrer_sets[a] & referrer_sets[b]), jaccard)
        for a, b in itertools.combinations(
            (p for p in referrer_sets if len(referrer_sets[p]) >= 2), 2
        )
        if (
            jaccard := len(referrer_sets[a] & referrer_sets[b])
            / len(referrer_sets[a] | referrer_sets[b])
        )
        >= threshold
    ]
    assert expected
    assert_same_rows(similarity.similar_pairs(graph(edges), threshold, 2), expected)


def test_leakage_counts_out_of_network_referrals(graph, frame):
    networks = frame(
        ["aA", "bA", "cC", "xX", "yX", "zX"], "provider_id string, network string"
    )
    referrals = graph(
        ["ab", "aa", "az", "bz", "ay", "ay", "bx", "ba", "xy", "cy", ("a", None)]
    )
    expected = [
        ("A", 8, 5, "y", 5 / 8, 2 / 5, "z"),
        ("C", 1, 1, "y", 1.0, 1.0, "y"),
        ("X", 1, 0, None, 0.0, None, None),
    ]
    assert_same_rows(flows.compute_leakage(referrals, networks), expected)
