"""Iterative algorithms on a large graph with a narrow ladder subgraph that keeps the frontier small."""

from pathlib import Path

import pytest

from carewalk.operators import cohesion, frontier, reachability
from carewalk.operators.popularity import PopularSet
from tests.support import brute_force
from tests.support.compare import assert_same_rows

LADDER_LENGTH = 14
LADDER_EDGES = [
    (f"l{n:02d}", f"l{min(n + gap, LADDER_LENGTH):02d}")
    for n in range(LADDER_LENGTH)
    for gap in (1, 2)
]
BULK_EDGES = [
    (f"b{n}", dst)
    for n in range(1000)
    for dst in (f"l{LADDER_LENGTH}", f"b{(n + 1) % 1000}")
]
EDGES = LADDER_EDGES + BULK_EDGES


@pytest.fixture
def writes(monkeypatch):
    """Record each write's row count and the number of intermediate tables on disk at that point."""
    tables = []
    write_log = []
    materialize = frontier.materialize

    def materialize_spy(df, **metrics):
        tables.append(materialize(df, **metrics))
        write_log.append(
            (tables[-1].count, sum(Path(table.path).exists() for table in tables))
        )
        return tables[-1]

    monkeypatch.setattr(frontier, "SMALL_LAYER_ROWS", 0)
    monkeypatch.setattr(frontier, "materialize", materialize_spy)
    return write_log


@pytest.mark.parametrize(
    ("operator", "expected"),
    [
        (reachability.null_steps, brute_force.null_steps(EDGES)),
        (lambda df: cohesion.find_k_core(df, 3), brute_force.core(EDGES, 3)),
        (
            lambda df: reachability.nearest_members(df, PopularSet.of(df, 1)),
            brute_force.nearest_members(EDGES, 1),
        ),
    ],
    ids=["null steps", "core", "hops"],
)
def test_iterations_write_incrementally(graph, writes, operator, expected):
    assert_same_rows(operator(graph(EDGES)), expected)
    # The first iterations process the bulk of the graph, and the last write assembles the result.
    ladder_row_counts = [n_rows for n_rows, _ in writes[4:-1]]
    assert len(ladder_row_counts) >= 5 and max(ladder_row_counts) <= LADDER_LENGTH + 1
    assert max(n_tables for _, n_tables in writes) <= 6
