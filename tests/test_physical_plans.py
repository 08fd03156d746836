"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from carewalk.operators import ordering, report
from carewalk.operators.rank_graph import RankGraph
from carewalk.queries import estimates, loading, popular, traffic
from carewalk.scratch import materialize
from carewalk.sources.store import Store
from carewalk.sources.tables import read_table, read_tables
from carewalk.streaming.counts import WeeklyVolume
from carewalk.streaming.graph import NewPairs
from tests.support.datasets import timestamp_at_day
from tests.support.plans import get_physical_plan


def operators(df):
    """Yield the physical plan's operators, skipping the subtrees below cached table scans."""
    cache_depth = None
    for line in get_physical_plan(df).splitlines():
        operator = line.lstrip(" :+-")
        depth = len(line) - len(operator)
        if cache_depth is None or depth <= cache_depth:
            cache_depth = depth if operator.startswith("InMemoryTableScan") else None
            yield operator


def get_shuffle_keys(df):
    """Return the keys of each hash-partitioned shuffle in the physical plan."""
    matches = (
        re.match(r"Exchange hashpartitioning\((.*), \d+\)", line)
        for line in operators(df)
    )
    return [re.sub(r"#\d+L?", "", match[1]) for match in matches if match]


def test_pagerank_step_shuffles_scores_and_sums_but_not_edges(spark, sample):
    with RankGraph(
        read_table(spark, sample.folder, "referrals"), n_rows=50_000
    ) as rank_graph:
        state = materialize(
            rank_graph.followers().selectExpr("*", "1D AS pagerank")
        ).rows
        step = rank_graph.gather(state, ["pagerank"])
        assert get_shuffle_keys(step) == ["user_id", "src"]
        assert "partial_sum(pagerank_inflow" in get_physical_plan(step)


def test_graph_with_salted_hub_is_not_shuffled_or_sorted_again(graph, as_if_large):
    with RankGraph(graph([("hub", str(i)) for i in range(50)])) as rank_graph:
        state = materialize(
            rank_graph.followers().selectExpr("*", "1D AS pagerank")
        ).rows
        step = rank_graph.gather(state, ["pagerank"])
        assert get_shuffle_keys(step) == ["user_id", "src, _salt"]
        assert sum(operator.startswith("Sort [") for operator in operators(step)) == 1


def test_report_prunes_name_columns_and_avoids_global_sort(spark, sample):
    inputs = read_tables(spark, sample.folder, "saved_ranks", "providers", "taxonomy")
    plan = get_physical_plan(report.top_providers(*inputs, top_n=10))
    assert "ReadSchema: struct<npi_code:string,f48:string>" in plan
    assert "ReadSchema: struct<user_id:string,pagerank:double>" in plan
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_directory_lookup_reads_eight_columns_without_a_shuffle(spark, sample):
    lookup = loading.provider_display_names(spark, sample.folder)
    scanned_columns = re.search(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(lookup)
    )[1]
    assert (len(scanned_columns.split(",")), get_shuffle_keys(lookup)) == (8, [])


def test_bidirectional_counts_use_one_shuffle_and_no_join(spark, sample):
    for query in (
        traffic.provider_degrees,
        traffic.reciprocal_referrals,
        traffic.saved_edges_diff,
    ):
        result = query(spark, sample.folder)
        assert len(get_shuffle_keys(result)) == 1 and "Join" not in get_physical_plan(
            result
        )


def test_top_k_limit_is_applied_before_shuffle(spark, sample):
    referrals = read_table(spark, sample.folder, "referrals")
    per_group = ordering.top_k_rows_per_group(
        referrals, ["user_id"], ["follower_id"], 3
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", get_physical_plan(per_group))
    overall = popular.most_referred_providers(spark, sample.folder)
    assert "TakeOrderedAndProject" in get_physical_plan(overall)


def test_approx_most_referred_avoids_shuffle_by_id(spark, sample):
    assert "user_id" not in get_shuffle_keys(
        estimates.approx_most_referred(spark, sample.folder)
    )


def test_hub_sketches_are_merged_after_the_last_shuffle(spark, sample):
    assert get_shuffle_keys(estimates.approx_two_hop_reach(spark, sample.folder)) == [
        "src"
    ]


def test_shared_referrers_are_counted_without_python_udfs(spark, sample, monkeypatch):
    def check_plan_and_materialize(df):
        assert "Arrow" not in get_physical_plan(
            df
        ) and "partial_count" in get_physical_plan(df)
        return materialize(df)

    monkeypatch.setattr(
        "carewalk.operators.similarity.materialize", check_plan_and_materialize
    )
    popular.popular_shared_referrers(spark, sample.folder)


@pytest.fixture
def appended(monkeypatch):
    """Capture the last DataFrame appended to each stored table."""
    df_by_table, append = {}, Store.append

    def append_spy(store, table, df):
        df_by_table[table] = df
        return append(store, table, df)

    monkeypatch.setattr(Store, "append", append_spy)
    return df_by_table


def test_micro_batch_pushes_week_filter_down_to_senders_scan(
    spark, frame, tmp_path, appended
):
    for n in (1, 8):
        batch_df = frame(
            [(n, timestamp_at_day(n), timestamp_at_day(n), "a,b")], "referral_lines"
        )
        WeeklyVolume(spark, str(tmp_path)).apply(batch_df)
    assert "EqualTo(week_start,2023-01-09)" in get_physical_plan(appended["senders"])


def test_large_micro_batch_joins_bucketed_pairs_without_shuffling_them(
    spark, frame, graph, tmp_path, appended, as_if_large
):
    batch_df = frame(
        [
            (1, timestamp_at_day(1), timestamp_at_day(1), "a,b"),
            (2, timestamp_at_day(1), timestamp_at_day(1), "b,a"),
        ],
        "referral_lines",
    )
    NewPairs(spark, str(tmp_path / "it's here"), graph(["ab"])).apply(batch_df)
    plan = list(operators(appended["new_pairs"]))
    scan_index = next(
        n for n, operator in enumerate(plan) if "Bucketed: true" in operator
    )
    preceding_operators = [
        operator.split()[0] for operator in plan[scan_index - 4 : scan_index]
    ]
    assert preceding_operators == ["FileScan", "Sort", "Project", "Filter"]
    assert appended["new_pairs"].count() == 1 and spark.catalog.listTables() == []
