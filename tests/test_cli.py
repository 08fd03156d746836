"""End-to-end tests that run the jobs through the CLI. All inputs are synthetic."""

import gzip
import json
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import carewalk
from carewalk import cli
from carewalk.operators.rank_rules import UnrankableGraphError
from carewalk.queries import incremental_sql, loading_sql, traffic_sql
from tests.support import brute_force
from tests.support.compare import assert_same_rows, read_output_lines, collect_rows
from tests.support.datasets import (
    timestamp_at_day,
    make_directory_line,
    make_dirty_tables,
    write_parquet_file,
)

DIRECTORY_ARGS = "--providers text:{tmp}/directory.csv --taxonomy text:{tmp}/codes.tsv"
REFERRAL_ARGS = "--referrals text:{tmp}/referrals.csv.gz"


@pytest.fixture(autouse=True)
def text_inputs(tmp_path):
    referrals_csv = "b,a,1\nb,a,1\nc,a,x\na,b\na,c,2,extra\n"
    (tmp_path / "referrals.csv.gz").write_bytes(gzip.compress(referrals_csv.encode()))
    directory_lines = [
        make_directory_line("a", last="van der Berg", middle="q"),
        make_directory_line("b", org="Care, Inc"),
        make_directory_line("c", org="Clinic"),
    ]
    (tmp_path / "directory.csv").write_text("\n".join(directory_lines))
    (tmp_path / "codes.tsv").write_text("C0\tDoctors\tGeneral\t\tnote\n")


@pytest.fixture
def run(spark, tmp_path, odd):
    def run_command(command):
        cli.run(
            spark, cli.parse(shlex.split(command.format(tmp=tmp_path, odd=odd.folder)))
        )

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_rank_builds_report_from_text_and_persists_each_step(run, tmp_path, caplog):
    caplog.set_level("INFO", "carewalk")
    output_args = "--output {tmp}/report --steps-dir {tmp}/steps"
    run(
        f"rank {REFERRAL_ARGS} {DIRECTORY_ARGS} {output_args} --max-steps 1 --damping 0.5"
    )

    first_row, second_row = (
        line.split("\t") for line in read_output_lines(tmp_path / "report")
    )
    assert first_row == ["a", '""', "FIRST Q VAN DER BERG", "Town", "XA", "0.5", "C0"]
    assert second_row[:3] == ["c", "Clinic", "FIRST  LAST"]
    run_dir = tmp_path / "steps" / "run=1"
    assert sorted(path.name for path in (run_dir / "state").iterdir()) == [
        "step=0",
        "step=1",
    ]
    metadata = json.loads((run_dir / "max_diff/step=1/step.json").read_text())
    assert (metadata["max_diff"], metadata["status"]) == (pytest.approx(1 / 6), "limit")
    assert "limit" in caplog.text

    quoted_args = DIRECTORY_ARGS.replace("text:", "quoted:", 1)
    run(f"rank {REFERRAL_ARGS} {quoted_args} {output_args} --threshold 0.9 --top-n 2")
    assert [line[0] for line in read_output_lines(tmp_path / "report")] == ["a", "b"]


def test_presets_set_report_length():
    argv = shlex.split("rank --referrals r --providers p --taxonomy t")
    assert cli.options.get_report_length(cli.parse(argv)) == 750
    assert (
        cli.options.get_report_length(cli.parse([*argv, "--preset", "top-1000"]))
        == 1000
    )


def test_running_stages_separately_matches_iterate(run, table, tmp_path):
    run(
        f"preprocess {REFERRAL_ARGS} --state-output {{tmp}}/s0 --count-output {{tmp}}/n"
    )
    run(
        "step --state {tmp}/s0 --state-output {tmp}/s1 --max-diff-output {tmp}/d --node-count 3"
    )
    assert read_output_lines(tmp_path / "n") == ["3"]
    assert float(*read_output_lines(tmp_path / "d")) == pytest.approx(17 / 60)
    run("step --state {tmp}/s1 --state-output {tmp}/s2 --max-diff-output {tmp}/d")
    run(
        f"iterate {REFERRAL_ARGS} --output {{tmp}}/ranks --steps-dir {{tmp}}/steps --max-steps 2"
    )
    assert_same_rows(
        table("s2").select("user_id", "pagerank"), collect_rows(table("ranks"))
    )

    run(f"postprocess --ranks {{tmp}}/ranks {DIRECTORY_ARGS} --output {{tmp}}/report")
    run("league --ranks {tmp}/ranks --output {tmp}/league")
    assert [line[0] for line in read_output_lines(tmp_path / "report")] == ["a", "c"]
    assert collect_rows(table("league").select("place", "user_id")) == [
        (1, "b"),
        (2, "a"),
        (3, "c"),
    ]


def test_step_without_comparable_ranks_fails_and_preserves_outputs(
    run, table, tmp_path
):
    command = "step --state text:{tmp}/state.tsv --state-output {tmp}/s --max-diff-output {tmp}/d"
    (tmp_path / "state.tsv").write_text("a\t1.0\t{(a)}\n")
    run(command)
    (tmp_path / "state.tsv").write_text("a\t1.0\t{(b)}\n")
    with pytest.raises(UnrankableGraphError, match="cannot be tested"):
        run(command)
    assert_same_rows(table("s"), [("a", 1.0, ["a"], 1.0)])
    assert read_output_lines(tmp_path / "d") == ["0.0"]


def test_step_resumes_from_saved_state_and_feeds_postprocess(run, table, tmp_path):
    iterate_command = f"iterate {REFERRAL_ARGS} --output {{tmp}}/ranks --steps-dir {{tmp}}/steps --max-steps 3"
    run(f"{iterate_command} --ranks-output {{tmp}}/looped")
    resume_command = (
        "step --state {tmp}/steps/run=1/state/step=1 --state-output {tmp}/s2"
    )
    with pytest.raises(UnrankableGraphError, match="needs the referrals"):
        run(f"{resume_command} --max-diff-output {{tmp}}/d")

    common_args = f"{REFERRAL_ARGS} --max-diff-output {{tmp}}/d"
    run(f"{resume_command} {common_args}")
    run(
        f"step --state {{tmp}}/s2 --state-output {{tmp}}/s3 {common_args} --ranks-output {{tmp}}/stepped"
    )
    for name in ("looped", "stepped"):
        rows = (line.split("\t") for line in read_output_lines(tmp_path / name))
        assert_same_rows(
            [(id_, float(rank)) for id_, rank in rows], collect_rows(table("ranks"))
        )
    run(
        f"postprocess --ranks tsv:{{tmp}}/stepped {DIRECTORY_ARGS} --output {{tmp}}/report"
    )
    assert [line[0] for line in read_output_lines(tmp_path / "report")] == ["a", "c"]


def test_export_graph_writes_indexed_nodes_and_edges(run, tmp_path):
    (tmp_path / "ranks.tsv").write_text("a\t0.5\n")
    output_args = "--nodes-output {tmp}/nodes --edges-output {tmp}/edges"
    run(
        f"export-graph {REFERRAL_ARGS} {DIRECTORY_ARGS} --ranks tsv:{{tmp}}/ranks.tsv {output_args}"
    )
    assert set(read_output_lines(tmp_path / "nodes")) == {
        "number,id,name,state,class,rank",
        "0,a,van der Berg,XA,General,0.5",
        "1,b,Care,,,",
        "2,c,Clinic,XA,General,",
    }
    header = "from_number,to_number,n_rows,qty_total"
    assert set(read_output_lines(tmp_path / "edges")) == {
        header,
        "0,1,2,2",
        "0,2,1,",
        "1,0,1,",
        "2,0,1,2",
    }


def test_exposure_follows_only_time_ordered_paths_from_origin(run, table, tmp_path):
    contacts = [
        (2, "b,a"),
        (1, "c,b"),
        (2, "d,b"),
        (3, "e,b"),
        (3, "e,a"),
        (4, "a,e"),
        (9, "d,e"),
    ]
    lines = [
        (n, timestamp_at_day(day), timestamp_at_day(10), line)
        for n, (day, line) in enumerate(contacts)
    ]
    write_parquet_file(tmp_path / "lines.parquet", "referral_lines", lines)
    run("exposure --lines {tmp}/lines.parquet --origin a --output {tmp}/reach")
    assert_same_rows(
        table("reach").selectExpr("provider_id", "day(reached_at) - 1", "via_id"),
        [
            ("a", None, None),
            ("b", 2, "a"),
            ("c", None, None),
            ("d", 9, "e"),
            ("e", 3, "a"),
        ],
    )


def test_cluster_rejects_local_path_without_file_scheme(run, monkeypatch):
    monkeypatch.setattr(cli, "is_single_machine", lambda spark: False)
    with pytest.raises(ValueError, match="work/state is local to each machine"):
        run(f"preprocess {REFERRAL_ARGS}")
    run("load-release --lines text:{tmp}/codes.tsv --output file:{tmp}/codes")


def test_popular_writes_names_and_rankable_edges(run, table, tmp_path):
    output_args = "--edges-output {tmp}/edges --names-output {tmp}/names"
    run(f"popular {REFERRAL_ARGS} {DIRECTORY_ARGS} {output_args} --size 2")
    assert sorted(read_output_lines(tmp_path / "edges")) == ["a\tb", "b\ta", "b\ta"]
    assert read_output_lines(tmp_path / "names") == ['a "van der Berg"']
    run(
        "iterate --referrals tsv:{tmp}/edges --output {tmp}/ranks --steps-dir {tmp}/steps"
    )
    assert_same_rows(table("ranks"), [("a", 0.5), ("b", 0.5)])


def test_core_writes_referrals_within_k_core(run, table, odd):
    run("core --referrals {odd}/referrals.parquet --output {tmp}/core --neighbours 7")
    core_nodes = {node for node, _ in brute_force.core(odd.edges(), 7)}
    expected = [row for row in odd.rows("FROM referrals") if set(row[:2]) <= core_nodes]
    assert expected
    assert_same_rows(table("core"), expected)


def test_loads_raw_text_into_tables(run, table):
    run("load-referrals --lines {odd}/referral_lines.parquet --output {tmp}/edges")
    run("load-referrals --lines text:{tmp}/referrals.csv.gz --output {tmp}/edges")
    run("load-directory --lines text:{tmp}/directory.csv --output {tmp}/entries")
    run("load-release --lines text:{tmp}/codes.tsv --output {tmp}/codes")
    assert_same_rows(
        table("edges").select("qty_referred"), [[1], [1], [None], [None], [2]]
    )
    assert_same_rows(table("entries").select("org_name"), [[""], ["Care"], ["Clinic"]])
    assert collect_rows(table("codes")) == [("C0", "Doctors", "General", None)]


def test_malformed_directory_lines_are_quarantined_unchanged(run, table, odd):
    output_args = "--output {tmp}/ok --quarantine {tmp}/bad"
    run(f"load-directory --lines {{odd}}/provider_lines.parquet {output_args}")
    parsed_sql = f"({loading_sql.LOAD_PROVIDER_LINES_QUOTED})"
    valid_sql = f"SELECT * EXCLUDE well_formed FROM {parsed_sql} WHERE well_formed"
    malformed_sql = f"SELECT line_id, line FROM provider_lines ANTI JOIN ({valid_sql}) USING (line_id)"
    assert_same_rows(table("ok"), odd.rows(valid_sql))
    assert_same_rows(table("bad"), odd.rows(malformed_sql))


def test_validate_deduplicates_lines_and_counts_by_verdict(run, table, odd):
    run(
        "validate --lines {odd}/referral_lines.parquet --providers {odd}/providers.parquet "
        "--output {tmp}/ok --quarantine {tmp}/bad --counts-output {tmp}/counts"
    )
    validation_sql = f"({loading_sql.VALIDATE_REFERRAL_LINES})"
    parsed_sql = f"({loading_sql.LOAD_REFERRAL_LINES})"
    valid_sql = f"SELECT DISTINCT t.* FROM {parsed_sql} t NATURAL JOIN {validation_sql} WHERE verdict = 'ok'"
    verdicts_sql = f"SELECT DISTINCT line_id, line, verdict FROM {validation_sql} NATURAL JOIN referral_lines"
    expected_counts = odd.rows(
        f"SELECT verdict, count(*) FROM {validation_sql} GROUP BY ALL"
    )
    assert len(expected_counts) == 6
    assert_same_rows(table("counts"), expected_counts)
    for name, expected_sql in (
        ("ok", valid_sql),
        ("bad", f"{verdicts_sql} WHERE verdict <> 'ok'"),
    ):
        assert_same_rows(
            table(name).drop("referred_at", "received_at"), odd.rows(expected_sql)
        )


def test_predict_types_reports_accuracy(run, table, tmp_path):
    run(
        "predict-types --referrals {odd}/referrals.parquet --providers {odd}/providers.parquet "
        "--taxonomy {odd}/taxonomy.parquet --output {tmp}/types --scorecard {tmp}/score.json"
    )
    labelled_rows = collect_rows(table("types").dropna())
    labels = [label for _, label, _ in labelled_rows]
    assert json.loads((tmp_path / "score.json").read_text()) == {
        "n_labelled": len(labels),
        "held_out_accuracy": sum(
            label == predicted for _, label, predicted in labelled_rows
        )
        / len(labels),
        "most_common_share": max(map(labels.count, labels)) / len(labels),
    }


def test_feed_accepts_batch_and_streaming_input(run, table, odd, tmp_path, capsys):
    lines = make_dirty_tables()["referral_lines"]
    write_parquet_file(tmp_path / "first.parquet", "referral_lines", lines[:100])
    write_parquet_file(
        tmp_path / "inbox" / "rest.parquet", "referral_lines", lines[90:]
    )
    feed_args = "pair-totals --folder {tmp}/pairs"
    run(
        f"merge {feed_args} --base {{odd}}/referrals.parquet --delivery {{tmp}}/first.parquet"
    )
    run(f"follow {feed_args} --inbox {{tmp}}/inbox")
    run(f"export {feed_args} --output {{tmp}}/totals")
    run(f"list-obsolete {feed_args}")
    assert_same_rows(
        table("totals"), odd.rows(incremental_sql.MERGE_REFERRAL_DELIVERIES)
    )
    assert [Path(line).parent.name for line in capsys.readouterr().out.split()] == [
        "pairs"
    ] * 2


def test_named_query_writes_result_table(run, table, odd):
    run("query provider_degrees --data-dir {odd} --output {tmp}/degrees")
    assert_same_rows(table("degrees"), odd.rows(traffic_sql.PROVIDER_DEGREES))


@pytest.mark.parametrize(
    "command",
    [
        "step --state {tmp}/state --state-output file:{tmp}/state/ --max-diff-output {tmp}/d",
        "step --state {tmp}/state --state-output {tmp}/new --max-diff-output {tmp}/new/d",
        "query rank_step --data-dir {tmp} --output {tmp}/saved_ranks.parquet",
    ],
)
def test_rejects_output_that_would_overwrite_another_path(run, command):
    with pytest.raises(ValueError, match="would replace"):
        run(command)


def test_module_entry_point_runs_with_default_paths(tmp_path, monkeypatch):
    write_parquet_file(
        tmp_path / "data" / "referrals.parquet", "referrals", [("a", "b", 1)]
    )
    monkeypatch.setenv("PYTHONPATH", str(Path(carewalk.__file__).parents[1]))
    command = [sys.executable, "-m", "carewalk", "--local", "2", "preprocess"]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    assert read_output_lines(tmp_path / "work" / "node_count") == ["1"]
