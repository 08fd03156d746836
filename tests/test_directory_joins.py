"""Per-provider lookup tables are never broadcast, regardless of Spark's size estimate."""

import itertools

import pytest

from carewalk.queries import catalog
from carewalk.sources import tables
from tests.support.plans import get_physical_plan

QUERIES = [
    "unusual_referral_patterns",
    "rank_by_taxonomy",
    "specialty_referral_flows",
    "state_referral_flows",
    "validate_referral_lines",
    "sole_destinations",
    "rank_percentile_among_peers",
    "approx_rank_quantiles",
]


def get_broadcast_subplans(plan):
    """Yield the subtree under each BroadcastExchange in the plan."""
    lines = [(len(line) - len(line.lstrip(" :+-")), line) for line in plan.splitlines()]
    for index, (depth, line) in enumerate(lines):
        if line[depth:].startswith("BroadcastExchange"):
            subtree = itertools.takewhile(
                lambda entry, d=depth: entry[0] > d, lines[index + 1 :]
            )
            yield "\n".join(text for _, text in subtree)


@pytest.mark.parametrize("name", QUERIES)
def test_provider_directory_is_not_broadcast(spark, empty, monkeypatch, name):
    plans, original_write = [], tables._write

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(tables, "_write", capture_plan_and_write)
    plans.append(get_physical_plan(catalog()[name](spark, empty.folder)))
    directory_plans = [plan for plan in plans if "npi_code" in plan]
    assert directory_plans and all("SortMergeJoin" in plan for plan in directory_plans)
    assert not any(
        "npi_code" in subplan
        for plan in directory_plans
        for subplan in get_broadcast_subplans(plan)
    )
