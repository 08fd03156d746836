"""On large graphs, k-core peeling avoids joining all edges in every iteration."""

import pytest

from carewalk.operators import cohesion
from carewalk.operators.links import Links
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.test_graph_algorithms import make_random_edges

EDGES = [*make_random_edges("k", 40, 90), ("k1", None), ("self", "self"), "xy", "yx"]


@pytest.mark.parametrize(
    ("edges", "k"), [(EDGES, 3), (EDGES, 0), (EDGES, 50), (["aa"], 1)]
)
def test_packed_k_core_matches_brute_force(graph, monkeypatch, small_blocks, edges, k):
    monkeypatch.setattr(cohesion, "PACK_ABOVE_ROWS", 0)
    monkeypatch.delattr(Links, "send")
    assert_same_rows(cohesion.find_k_core(graph(edges), k), brute_force.core(edges, k))
