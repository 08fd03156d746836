"""Compare packed-block PageRank, used for long runs, with the row-based implementation."""

import pytest

from carewalk.operators import blocks
from carewalk.operators.pagerank import pagerank
from carewalk.operators.rank_graph import RankGraph
from carewalk.operators.rank_rules import RankSettings
from tests.support.compare import assert_same_rows, collect_rows

EDGES = [
    *["ab", "ab", "ac", "bc", "ca", "cc", "cz", "pq", "qr", "rs", "st", "ta"],
    *[(None, "p"), ("b", None), ("n", None), "an", ("", "a"), ("a", "")],
]


@pytest.mark.parametrize("edges", [EDGES, ["ab", "bc"]], ids=["odd rows", "no cycle"])
def test_packed_run_gathers_once_and_matches_row_based_ranks(graph, monkeypatch, edges):
    settings = RankSettings(max_steps=4, strict=False)
    expected = pagerank(graph(edges), settings)

    gather_calls, gather = [], RankGraph.gather
    monkeypatch.setattr(
        RankGraph, "gather", lambda *args: gather_calls.append(1) or gather(*args)
    )
    monkeypatch.setattr("carewalk.operators.pagerank.PACK_ABOVE_STEPS", 1)
    monkeypatch.setattr("carewalk.operators.pagerank.PACK_ABOVE_NODES", 0)
    monkeypatch.setattr(blocks, "MIN_BLOCK_NODES", 3)
    monkeypatch.setattr(blocks, "PART_LINKS", 4)
    run = pagerank(graph(edges), settings)

    assert len(gather_calls) == 1
    assert_same_rows(run.state, collect_rows(expected.state))
    assert_same_rows(run.trace(), collect_rows(expected.trace()))
