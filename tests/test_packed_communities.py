"""Community detection gives identical results with packed and row-based votes."""

from carewalk.models import communities
from tests.support.compare import assert_same_rows, collect_rows
from tests.test_graph_algorithms import path, make_random_edges

EDGES = [
    *make_random_edges("t", 30, 50),
    *path("p", 20),
    *((f"t{n}", "lab") for n in range(15)),
]
EDGES += [("t1", None), ("self", "self"), ("", "t2")]


def test_large_graph_uses_packed_votes(graph, monkeypatch, small_blocks):
    expected = communities.find_communities(graph(EDGES), moves=3)
    monkeypatch.setattr(communities, "PACK_ABOVE_ROWS", 0)
    monkeypatch.setattr(communities, "MAX_PACKED_DEGREE", 5)
    monkeypatch.delattr(communities, "_choices")
    actual = communities.find_communities(graph(EDGES), moves=3)
    assert_same_rows(actual.members.rows, collect_rows(expected.members.rows))
