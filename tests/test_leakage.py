"""Aggregating referrals by network shuffles them once per edge endpoint."""

from carewalk.operators import flows
from carewalk.sources import tables
from tests.test_physical_plans import get_shuffle_keys


def test_pair_totals_require_no_extra_shuffle(graph, frame, monkeypatch):
    shuffle_keys, write = [], tables._write

    def write_spy(df, *args, **kwargs):
        shuffle_keys.extend(get_shuffle_keys(df))
        return write(df, *args, **kwargs)

    monkeypatch.setattr(tables, "_write", write_spy)
    monkeypatch.setattr("carewalk.operators.skew.MAX_BROADCAST_ROWS", 0)
    networks = frame(["aA", "bA", "xX"], "provider_id string, network string")
    (row,) = flows.compute_leakage(graph(["ab", "ax", "ax", "ba"]), networks).collect()
    assert tuple(row) == ("A", 4, 2, "x", 0.5, 1.0, "x")
    assert shuffle_keys and "src, dst" not in shuffle_keys
