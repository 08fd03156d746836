"""Check which tables are broadcast when scoring providers against their peers."""

from carewalk.models import outliers
from carewalk.scratch import materialize
from tests.support.plans import get_physical_plan


def test_broadcasts_peer_statistics_once_and_never_pairs(graph, frame, monkeypatch):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(outliers, "materialize", materialize_spy)
    schema = "provider_id string, provider_type string, classification string"
    specialties = frame([(str(n), "Doctors", "General") for n in range(40)], schema)
    ring = graph([(str(n), str((n + 1) % 40)) for n in range(40)])
    scored = outliers.score_against_peers(ring, specialties)

    assert {row.peer_group for row in scored.collect()} == {"Doctors / General"}
    assert ["Broadcast" in plan for plan in plans if "true AS answered" in plan] == [
        False
    ]
    final_plan = get_physical_plan(scored).partition("== Initial Plan ==")[0]
    assert final_plan.count("+- BroadcastExchange") == 1
