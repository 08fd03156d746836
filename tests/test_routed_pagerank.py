"""Compare short fixed-route PageRank runs with the row-based implementation. All IDs are synthetic."""

import pytest
from carewalk.operators.pagerank import pagerank
from carewalk.operators.rank_graph import RankGraph
from carewalk.operators.rank_rules import RankSettings, UnrankableGraphError
from carewalk.queries import catalog
from carewalk.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows
from tests.test_packed_pagerank import EDGES

IDS = [
    "1234567890",
    "0000000000",
    " 1234567890",
    "123456789a",
    "123456789A",
    "1234567890\n",
    "é",
]
GRAPHS = {
    "odd rows": [*EDGES, *zip(IDS, [*IDS[1:], "a"]), ("a", IDS[0])],
    "no cycle": ["ab", "bc"],
    "converges": ["ab", "ba"],
    "no follower": [(None, "a")],
}


def force_routed_pagerank(monkeypatch):
    monkeypatch.setattr("carewalk.operators.pagerank.ROUTE_ABOVE_ROWS", 0)
    monkeypatch.delattr(RankGraph, "gather")


@pytest.mark.parametrize("case", GRAPHS)
def test_routed_run_skips_gather_and_matches_row_based_ranks(graph, monkeypatch, case):
    settings = RankSettings(max_steps=4, strict=False)
    expected = pagerank(graph(GRAPHS[case]), settings)
    force_routed_pagerank(monkeypatch)
    run = pagerank(graph(GRAPHS[case]), settings)
    assert run.node_count == expected.node_count
    assert_same_rows(run.state, collect_rows(expected.state))
    assert_same_rows(run.trace(), collect_rows(expected.trace()))


def test_strict_routed_run_raises_without_followers(graph, monkeypatch):
    force_routed_pagerank(monkeypatch)
    with pytest.raises(UnrankableGraphError, match="nothing to rank"):
        pagerank(graph(GRAPHS["no follower"]))
