from carewalk.operators.standings import totals_by_specialty
from tests.support.compare import assert_same_rows
from tests.support.plans import get_physical_plan


def test_all_rollup_levels_reuse_single_join_with_ranks(frame):
    ranks_df = frame(
        [("a", 0.5), ("b", None), ("c", 0.25)], "user_id string, pagerank double"
    )
    schema = "provider_id string, provider_type string, classification string"
    totals_df = totals_by_specialty(
        ranks_df, frame([("a", "T", "A"), ("b", "T", "B")], schema)
    )
    assert "Join" not in get_physical_plan(totals_df)
    classification_totals = [("T", "A", 1, 1, 0.5), ("T", "B", 1, 0, None)]
    assert_same_rows(
        totals_df,
        [*classification_totals, ("T", None, 2, 1, 0.5), (None, None, 2, 1, 0.5)],
    )
