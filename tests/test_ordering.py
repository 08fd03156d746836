import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, last

from carewalk.operators import ordering
from carewalk.plans.ranking import publish_leaderboard
from carewalk.scratch import materialize
from tests.support.compare import assert_same_rows, collect_rows

COALESCE_ENABLED_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(autouse=True)
def several_ranges(spark):
    spark.conf.set(COALESCE_ENABLED_KEY, "false")
    yield
    spark.conf.unset(COALESCE_ENABLED_KEY)


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_single_window_sum(frame, by):
    rng = random.Random(1)
    values = [(rng.choice("aaaabc"), i, rng.randrange(9)) for i in range(300)]
    df = frame(values, "team string, id int, amount int")
    totals = ordering.running_totals(df, [desc("id")], {"so_far": col("amount")}, by)

    window = Window.partitionBy(*by)
    running_total = F.sum("amount").over(window.orderBy(desc("id")))
    expected = df.select("id", running_total, F.sum("amount").over(window))
    assert_same_rows(
        totals.select("id", "so_far", "so_far_total"), collect_rows(expected)
    )


def test_forward_fills_across_all_range_partitions_of_a_hot_key(frame, as_if_large):
    sparse_values = {3: 30, 4: 20, 170: 10, 195: 40}
    values = [
        ("hot" if n < 190 else f"cold{n % 2}", n, sparse_values.get(n))
        for n in range(200)
    ]
    table = materialize(frame(values, "key string, n int, mark int"))
    filled_df = ordering.with_previous_value(table, "key", ["n"], "before", col("mark"))
    previous_value = lag("mark").over(Window.partitionBy("key").orderBy("n"))
    last_non_null = last("before", True).over(Window.partitionBy("key").orderBy("n"))
    expected = table.rows.withColumn("before", previous_value).withColumn(
        "before", last_non_null
    )
    assert_same_rows(filled_df, collect_rows(expected))


def test_rank_counts_group_tied_values(frame):
    df = frame([[value] for value in (5, 1, 5, 5, 9, 1)], "x int")
    rank_counts = ordering.compute_rank_counts(df, "x")
    assert_same_rows(rank_counts, [(1, 0, 2, 6), (5, 2, 3, 6), (9, 5, 1, 6)])


def test_leaderboard_is_globally_sorted_across_part_files(spark, frame, tmp_path):
    ranks = [
        (f"p{n:03d}", None if n % 10 == 0 else 1 / (1 + n % 7), []) for n in range(200)
    ]
    publish_leaderboard(frame(ranks, "saved_ranks"), str(tmp_path))
    part_files = sorted(tmp_path.glob("part-*"))
    rows = [
        row
        for part_file in part_files
        for row in spark.read.parquet(str(part_file)).collect()
    ]
    sorted_ranks = sorted(ranks, key=lambda row: (-(row[1] or 0), row[0]))
    assert len(part_files) > 1
    assert [(row.place, row.user_id) for row in rows] == [
        (position, row[0]) for position, row in enumerate(sorted_ranks, 1)
    ]
