"""Large graphs are reduced before the strongly connected components (SCC) search, with the same result."""

import pytest

from carewalk.operators import reachability
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.test_graph_algorithms import make_random_edges

EDGES = [
    *make_random_edges("a", 20, 90),
    *make_random_edges("b", 20, 90),
    ("a1", "b1"),
    ("b2", "x"),
    "xy",
    "yz",
    "zx",
]
EDGES += [("self", "self"), ("a2", None), ("source", "a3")]


@pytest.mark.parametrize(
    ("steps", "most_edges"), [(30, 15), (2, 150)], ids=["whole", "cut short"]
)
def test_scc_search_runs_on_reduced_graph(
    graph, monkeypatch, small_blocks, steps, most_edges
):
    edge_counts = []
    original_search = reachability._strong_labels
    monkeypatch.setattr(reachability, "SHRINK_ABOVE_NODES", 0)
    monkeypatch.setattr(reachability, "_SHRINK_STEPS", steps)
    monkeypatch.setattr(
        reachability,
        "_strong_labels",
        lambda pairs: edge_counts.append(pairs.count) or original_search(pairs),
    )
    assert_same_rows(
        reachability.strongly_connected_components(graph(EDGES)),
        brute_force.strong_groups(EDGES),
    )
    assert edge_counts[0] <= most_edges
