"""Pair aggregations scale their task count with row count and never buffer an input split."""

import re

import pytest

from carewalk.operators import flows
from carewalk.sources import tables
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan

EDGES = [*(("hub", f"p{n}") for n in range(40)), *[("p1", "p2")] * 59, ("p1", "hub")]
LABELS = [("hub", "H"), *((f"p{n}", "P") for n in range(40))]


@pytest.fixture
def bounded(graph, frame, as_if_large, monkeypatch):
    """Return a helper that runs an operator at ten rows per task and checks its partitioning."""
    plans, original_write = [], tables._write

    def capture_plan_and_write(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return original_write(df, *args, **kwargs)

    def run_operator(operator, label_col):
        labels_df = frame(LABELS, f"provider_id string, {label_col} string")
        ring_df = graph([(f"p{n}", f"p{(n + 1) % 100}") for n in range(100)])
        plans.append(get_physical_plan(operator(ring_df, labels_df)))
        assert re.search(r"hashpartitioning\((src|dst)#\d+, _salt#\d+, 10\)", plans[0])
        assert not re.search(
            r"hashpartitioning\(src#\d+, dst#|distinct src", "".join(plans)
        )
        return operator(graph(EDGES), labels_df)

    monkeypatch.setattr(tables, "_write", capture_plan_and_write)
    monkeypatch.setattr("carewalk.operators.skew.MAX_TASK_ROWS", 10)
    return run_operator


def test_salted_hub_counts_as_one_referrer(bounded):
    totals_df = bounded(flows.between_classifications, "classification").drop("lift")
    assert_same_rows(
        totals_df, [("H", "P", 40, 1), ("P", "P", 59, 1), ("P", "H", 1, 1)]
    )


def test_state_flows_count_duplicate_edges_as_one_pair(bounded):
    totals_df = bounded(flows.between_states, "doc_state").drop("share")
    assert_same_rows(
        totals_df, [("H", "P", 40, 40, 40), ("P", "P", 59, 1, 59), ("P", "H", 1, 1, 1)]
    )


def test_hub_with_many_targets_has_no_sole_destination(bounded):
    other_rows = [(f"p{n}", "P", 1, 0) for n in range(40) if n != 2]
    expected = [("hub", "H", 1, 1), ("p2", "P", 2, 1), *other_rows]
    assert_same_rows(bounded(flows.sole_destinations, "classification"), expected)
