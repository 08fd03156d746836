"""Tests for sketches on inputs large enough that their counts become approximate."""

import pytest

from carewalk.operators import sketches
from tests.support.compare import assert_same_rows, collect_rows


def test_distinct_counts_are_independent_of_duplicates_and_partitioning(spark):
    columns = ["'hub' AS user_id", "string(id % 30000) AS follower_id"]
    baseline_counts = collect_rows(
        sketches.distinct_referrers(spark.range(0, 30_000, 1, 1).selectExpr(*columns))
    )
    counts_with_duplicates_df = sketches.distinct_referrers(
        spark.range(0, 90_000, 1, 7).selectExpr(*columns)
    )
    assert dict(baseline_counts) == pytest.approx(
        {"hub": 30_000, None: 30_000}, rel=0.05
    )
    assert_same_rows(counts_with_duplicates_df, baseline_counts)


def test_finds_frequent_targets_when_cardinality_exceeds_sketch_capacity(spark):
    n_rows = 400_000
    target_expr = """CASE WHEN id % 1000 = 0 THEN 'just enough' WHEN id % 2500 = 1 THEN 'too few'
                     WHEN id % 10 = 2 THEN 'hub' ELSE string(id) END AS user_id"""
    frequent_df = sketches.frequent_targets(
        spark.range(n_rows).selectExpr(target_expr), min_share=0.001
    )
    expected = {"hub": n_rows / 10, "just enough": n_rows / 1000}
    assert dict(collect_rows(frequent_df)) == pytest.approx(expected, abs=n_rows / 2000)
