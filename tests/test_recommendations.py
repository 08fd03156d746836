"""Reading the head of each candidate list gives the same recommendations as a positional lookup."""

from carewalk.models import recommendations
from tests.support.compare import assert_same_rows, collect_rows
from tests.test_graph_algorithms import make_random_edges


def test_only_high_degree_referrers_use_positional_lookup(graph, monkeypatch):
    referrals = graph(
        [*make_random_edges("t", 30, 60), *(("busy", f"t{n}") for n in range(20)), "xy"]
    )
    monkeypatch.setattr(recommendations, "HEAD_SIZE", 12)
    recommender = recommendations.Recommender(referrals, k=3)
    lookup_inputs = []
    first_unused = recommender._first_unused
    monkeypatch.setattr(
        recommender,
        "_first_unused",
        lambda df: lookup_inputs.append(df) or first_unused(df),
    )
    suggestions = collect_rows(recommender.by_network())
    assert {row.src for row in lookup_inputs[0].collect()} == {"busy"}

    monkeypatch.setattr(recommendations, "HEAD_SIZE", 1)
    assert_same_rows(recommender.by_network(), suggestions)
