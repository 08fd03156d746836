"""Test pair totals between indexed nodes, as written to the exported edge file."""

from carewalk.operators import edges
from carewalk.scratch import materialize
from tests.support.compare import assert_same_rows
from tests.test_physical_plans import get_shuffle_keys

COLUMNS = ["src_number", "dst_number", "n_rows", "qty_total"]


def test_pair_totals_share_a_shuffle_with_source_index_join(graph, frame, as_if_large):
    node_index = materialize(
        frame(list(zip("abc", range(3))), "provider_id string, number bigint")
    )
    totals = edges.indexed_pair_totals(
        graph(["ab", "ab", "cc", ("a", None)]), node_index
    )
    assert all("," not in keys for keys in get_shuffle_keys(totals))
    assert_same_rows(totals.select(COLUMNS), [(0, 1, 2, 2), (2, 2, 1, 1)])

    skewed_totals = edges.indexed_pair_totals(
        graph(["ab"] * 30 + ["ac", "ca", "ca"]), node_index
    )
    assert_same_rows(
        skewed_totals.select(COLUMNS), [(0, 1, 30, 30), (0, 2, 1, 1), (2, 0, 2, 2)]
    )
