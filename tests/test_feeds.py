"""Test incremental jobs with late, duplicate and interrupted batches. All lines are synthetic."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from carewalk.operators.pagerank import pagerank
from carewalk.operators.rank_rules import RankSettings
from carewalk.queries import incremental_sql
from carewalk.sources.store import Store
from carewalk.sources.tables import read_table
from carewalk.streaming.counts import MostReferred, StateFlows, WeeklyVolume
from carewalk.streaming.directory import CurrentDirectory, DirectoryHistory
from carewalk.streaming.graph import EdgeIngest, NewPairs, PairTotals, RankRefresh
from carewalk.streaming.runner import split_by_arrival_time, follow
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.datasets import (
    timestamp_at_day,
    make_directory_line,
    directory_row,
    make_npi,
    make_dirty_tables,
    write_parquet_file,
)


def make_referral_line(line_id, text):
    return line_id, timestamp_at_day(line_id), timestamp_at_day(line_id + 1), text


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (EdgeIngest, incremental_sql.STREAM_REFERRAL_INGEST),
        (PairTotals, incremental_sql.MERGE_REFERRAL_DELIVERIES),
        (NewPairs, incremental_sql.STREAM_NEW_PAIRS),
        (WeeklyVolume, incremental_sql.STREAM_WEEKLY_VOLUME),
        (StateFlows, incremental_sql.STREAM_STATE_FLOWS),
        (CurrentDirectory, incremental_sql.MERGE_PROVIDER_UPDATES),
        (DirectoryHistory, incremental_sql.STREAM_DIRECTORY_HISTORY),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_out_of_order_overlapping_batches_match_full_recompute(
    spark, frame, odd, tmp_path, monkeypatch, kind, sql
):
    monkeypatch.setattr("carewalk.sources.store.SMALL_LAYER_ROWS", 0)
    lines = make_dirty_tables()[kind.source]
    random.Random(4).shuffle(lines)
    base_df = kind.starts_from and read_table(spark, odd.folder, kind.starts_from)
    for batch in (lines[12:], lines[4:16], lines[:8]):
        kind(spark, str(tmp_path), base_df).apply(frame(batch, kind.source))
    assert_same_rows(kind(spark, str(tmp_path)).result(), odd.rows(sql))


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before commit", "after commit"]
)
def test_stream_processes_lines_exactly_once_after_crash(spark, tmp_path, committed):
    def run_stream():
        follow(
            feed, str(input_dir), str(tmp_path / "progress"), max_files=1
        ).awaitTermination()

    def simulate_crash(store):
        if committed:
            original_commit(store)
        raise OSError("made-up crash")

    input_dir = tmp_path / "inbox"
    original_commit = Store.commit
    feed = EdgeIngest(spark, str(tmp_path / "tables"))
    lines = [
        make_referral_line(*line)
        for line in enumerate(["a,b,1", ",b,1", "a,b,1", "junk"])
    ]
    write_parquet_file(input_dir / "first.parquet", "referral_lines", lines[:2])
    run_stream()
    write_parquet_file(input_dir / "second.parquet", "referral_lines", lines)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", simulate_crash)
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_stream()
    assert feed.result().count() == 1 + committed

    run_stream()
    assert_same_rows(feed.result().select("line_id"), [(0,), (2,)])
    quarantine_df = feed.open().read("quarantine").select("line_id", "line")
    assert_same_rows(quarantine_df, [(1, ",b,1"), (3, "junk")])


def test_running_stream_refreshes_top_n_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    feed = MostReferred(spark, str(tmp_path / "tables"), size=2)
    input_dir.mkdir()
    lines = [
        make_referral_line(line_id, f"{target},z")
        for line_id, target in enumerate("aaabbccdc")
    ]
    query = follow(
        feed, str(input_dir), str(tmp_path / "progress"), every="100 milliseconds"
    )
    snapshots = []
    try:
        for batch_id, batch in enumerate([lines[:8], lines[7:]]):
            write_parquet_file(tmp_path / "staged.parquet", "referral_lines", batch)
            (tmp_path / "staged.parquet").rename(input_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
            snapshots.append(collect_rows(feed.result()))
    finally:
        query.stop()
    assert snapshots == [[(1, "a", 3), (2, "b", 2)], [(1, "a", 3), (2, "c", 3)]]


def test_replayed_batch_creates_no_new_commit(spark, frame, graph, tmp_path):
    feed = PairTotals(spark, str(tmp_path), graph(["ba"]))
    batch_df = frame([make_referral_line(1, "a,b,4")], "referral_lines")
    feed.apply(batch_df)
    commits = sorted((tmp_path / "_commits").iterdir())
    feed.apply(batch_df)
    assert sorted((tmp_path / "_commits").iterdir()) == commits
    assert collect_rows(feed.result().drop("last_received_at")) == [
        ("a", "b", 2, 5, "updated")
    ]


def test_stale_update_does_not_overwrite_or_reactivate_provider(spark, frame, tmp_path):
    def apply_batch(*records):
        lines = [
            (line_id, timestamp_at_day(issued_day), timestamp_at_day(99), line)
            for line_id, issued_day, line in records
        ]
        feed.apply(frame(lines, "provider_lines"))

    base_df = frame(
        [directory_row(make_directory_line(make_npi(number))) for number in (1, 2)],
        "providers",
    )
    feed = CurrentDirectory(spark, str(tmp_path), base_df)
    apply_batch(
        (1, 14, make_directory_line(make_npi(1), kind="")),
        (2, 14, make_directory_line(make_npi(2), last="New")),
    )
    apply_batch(
        (3, 7, make_directory_line(make_npi(1))),
        (4, 7, make_directory_line(make_npi(2), last="Stale")),
    )
    assert collect_rows(feed.result().select("npi_code", "last_name", "line_id")) == [
        (make_npi(2), "New", 2)
    ]


def test_late_arriving_record_splits_validity_period(spark, frame, tmp_path):
    feed = DirectoryHistory(spark, str(tmp_path))
    for state_by_day in ({0: "XA", 14: "XC"}, {7: "XB"}):
        lines = [
            (
                n,
                timestamp_at_day(n),
                timestamp_at_day(99),
                make_directory_line(make_npi(1), state=s),
            )
            for n, s in state_by_day.items()
        ]
        feed.apply(frame(lines, "provider_lines"))
    periods_df = feed.result().selectExpr(
        "day(valid_from)", "day(valid_to)", "doc_state"
    )
    assert_same_rows(periods_df, [(1, 8, "XA"), (8, 15, "XB"), (15, None, "XC")])


def test_ranks_match_full_recompute_before_and_after_batch(
    spark, frame, graph, tmp_path
):
    settings = RankSettings(max_steps=2)
    feed = RankRefresh(spark, str(tmp_path), graph(["ab", "ba"]), settings)
    assert_same_rows(feed.result(), [("a", 0.5), ("b", 0.5)])
    feed.apply(
        frame(
            [make_referral_line(1, "a,c"), make_referral_line(2, "b,")],
            "referral_lines",
        )
    )
    recomputed = pagerank(graph(["ab", "ba", "ca", (None, "b")]), settings)
    assert_same_rows(feed.result(), collect_rows(recomputed.ranks()))


def test_new_feed_requires_base_table(spark, tmp_path):
    with pytest.raises(ValueError, match="needs referrals as a base"):
        NewPairs(spark, str(tmp_path)).result()


def test_split_by_arrival_time_has_no_gaps_or_overlaps(frame):
    lines_df = frame(
        [make_referral_line(line_id, "") for line_id in range(10)], "referral_lines"
    )
    batches = [
        [row.line_id for row in batch_df.collect()]
        for batch_df in split_by_arrival_time(lines_df, 3)
    ]
    assert batches == [[0, 1, 2, 3], [4, 5, 6], [7, 8, 9]]
