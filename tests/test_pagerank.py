import json

import pytest

from carewalk.operators.grouped_pagerank import pagerank_by_damping, pagerank_by_group
from carewalk.operators.pagerank import pagerank, stored_pagerank
from carewalk.operators.rank_rules import RankSettings, UnrankableGraphError
from carewalk.sources.inputs import read_input
from carewalk.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows

CYCLE_EDGES = ["ab", "bc", "ca"]
UNCONVERGED_EDGES = ["ab", "ab", "ac", "ba", "ca"]
THIRD = 1 / 3


def collect_ranks(run):
    return dict(collect_rows(run.ranks()))


@pytest.mark.parametrize(
    ("edges", "steps", "expected"),
    [
        pytest.param(
            [*CYCLE_EDGES, "da"],
            1,
            {"a": 0.4625, "b": 0.25, "c": 0.25, "d": None},
            id="unreferred",
        ),
        pytest.param(
            [*CYCLE_EDGES, "de", "ea"],
            2,
            {"a": 0.37, "b": 0.3445, "c": 0.2, "d": None, "e": None},
            id="null spreads",
        ),
        pytest.param(
            [*CYCLE_EDGES, "az"],
            1,
            {"a": THIRD, "b": 23 / 120, "c": THIRD},
            id="dead end",
        ),
        pytest.param(
            UNCONVERGED_EDGES,
            1,
            {"a": 37 / 60, "b": 43 / 180, "c": 13 / 90},
            id="repeated row",
        ),
        pytest.param(
            ["aa", "ab", "ba"], 1, {"a": 0.7125, "b": 0.2875}, id="self-referral"
        ),
        pytest.param(
            [*CYCLE_EDGES, (None, "b")],
            2,
            {"a": THIRD, "b": THIRD, "c": 0.05 + 0.85 * 37 / 60, None: None},
            id="null follower sends once",
        ),
        pytest.param(
            [*CYCLE_EDGES, ("a", None), ("q", None)],
            1,
            {"a": 0.25, "b": 0.25, "c": 0.25, "q": None},
            id="null targets",
        ),
    ],
)
def test_ranks_match_hand_computed_values(graph, edges, steps, expected):
    run = pagerank(graph(edges), RankSettings(max_steps=steps))
    assert collect_ranks(run) == pytest.approx(expected)


def test_cycle_converges_in_one_step(graph):
    run = pagerank(graph(CYCLE_EDGES))
    assert_same_rows(run.trace(), [(1, 0.0, "converged")])
    assert collect_ranks(run) == pytest.approx(dict.fromkeys("abc", THIRD))


def test_stopping_criteria():
    settings = RankSettings(threshold=0.1, max_steps=3)
    assert settings.status(1, 0.1, node_count=10) == "continue"
    assert settings.status(3, 0.1, node_count=10) == "limit"
    assert settings.status(3, 0.09, node_count=10) == "converged"
    scaled = RankSettings(threshold=0.1, scale_threshold=True)
    assert [scaled.status(1, delta, 10) for delta in (0.09, 0.009)] == [
        "continue",
        "converged",
    ]


@pytest.mark.parametrize(
    "wrong", [{"damping": 1.1}, {"threshold": -1}, {"max_steps": 0}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        RankSettings(**wrong)


def test_uniformly_duplicating_edges_preserves_ranks(graph):
    settings = RankSettings(max_steps=2)
    baseline, duplicated = (
        pagerank(graph(UNCONVERGED_EDGES * n_copies), settings) for n_copies in (1, 3)
    )
    assert collect_ranks(duplicated) == pytest.approx(collect_ranks(baseline))


@pytest.mark.parametrize(
    ("edges", "message"),
    [([(None, "a")], "nothing to rank"), (["ab", "cb"], "cannot be tested")],
)
def test_unrankable_graph_raises_only_in_strict_mode(graph, edges, message):
    with pytest.raises(UnrankableGraphError, match=message):
        pagerank(graph(edges))
    lenient = pagerank(graph(edges), RankSettings(max_steps=2, strict=False))
    assert set(collect_ranks(lenient).values()) == {None}


def test_node_count_and_convergence_are_tracked_per_group(frame, graph):
    graphs = {
        "ring": ["ab", "ba"],
        "knot": UNCONVERGED_EDGES,
        "chain": ["ab"],
        None: CYCLE_EDGES,
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    settings = RankSettings(max_steps=3)
    grouped = pagerank_by_group(
        frame(rows, "name string, follower_id string, user_id string"), "name", settings
    )
    unconverged_ranks = collect_ranks(pagerank(graph(UNCONVERGED_EDGES), settings))
    assert_same_rows(
        grouped,
        [("ring", "a", 0.5, 1), ("ring", "b", 0.5, 1), ("chain", "a", None, 3)]
        + [("knot", node, rank, 3) for node, rank in unconverged_ranks.items()],
    )


def test_zero_damping_gives_uniform_ranks_after_one_step(graph):
    runs = pagerank_by_damping(graph(UNCONVERGED_EDGES), [0])
    assert_same_rows(runs, [(0.0, node, THIRD, 1) for node in "abc"])


class TestStoredRuns:
    settings = RankSettings(max_steps=3)

    @staticmethod
    def files_in(directory):
        return {
            path: path.stat().st_mtime_ns
            for path in directory.rglob("*")
            if path.is_file()
        }

    def test_resume_recomputes_only_the_partially_written_step(self, graph, tmp_path):
        referrals = graph(UNCONVERGED_EDGES)
        checkpoint_dir = tmp_path / "interrupted"
        uninterrupted = stored_pagerank(
            referrals, str(tmp_path / "whole"), self.settings
        )
        stored_pagerank(referrals, str(checkpoint_dir), self.settings, pause_after=1)
        committed_files = self.files_in(checkpoint_dir)

        # Simulate partial output from a crash in the second step.
        for partial_file in (
            "state/step=2/part-00000.parquet",
            "max_diff/step=2/step.json",
        ):
            (checkpoint_dir / "run=1" / partial_file).parent.mkdir()
            (checkpoint_dir / "run=1" / partial_file).write_text('{"max_')
        resumed = stored_pagerank(
            referrals, str(checkpoint_dir), self.settings, resume=True
        )

        assert committed_files.items() <= self.files_in(checkpoint_dir).items()
        assert_same_rows(resumed.history(), collect_rows(uninterrupted.history()))
        assert [step.status for step in resumed.steps] == [
            "continue",
            "continue",
            "limit",
        ]

        final_files = self.files_in(checkpoint_dir)
        resumed_again = stored_pagerank(
            referrals, str(checkpoint_dir), self.settings, resume=True
        )
        assert (self.files_in(checkpoint_dir), resumed_again.steps) == (
            final_files,
            resumed.steps,
        )

    def test_resume_ignores_checkpoints_from_earlier_runs(self, graph, tmp_path):
        stored_pagerank(graph(CYCLE_EDGES), str(tmp_path), self.settings)
        stored_pagerank(
            graph(["xy", "yx"]), str(tmp_path), self.settings, pause_after=0
        )
        resumed = stored_pagerank(
            graph(["xy", "yx"]), str(tmp_path), self.settings, resume=True
        )
        assert collect_ranks(resumed) == pytest.approx({"x": 0.5, "y": 0.5})
        assert (
            json.loads((tmp_path / "run=2/node_count/run.json").read_text())[
                "node_count"
            ]
            == 2
        )

    def test_resume_rejects_different_settings(self, graph, tmp_path):
        stored_pagerank(graph(CYCLE_EDGES), str(tmp_path), pause_after=0)
        with pytest.raises(ValueError, match="other settings"):
            stored_pagerank(
                graph(CYCLE_EDGES),
                str(tmp_path),
                RankSettings(damping=0.5),
                resume=True,
            )

    def test_resume_rejects_different_input_files(self, spark, odd, sample, tmp_path):
        first, second = (
            read_table(spark, dataset.folder, "referrals") for dataset in (odd, sample)
        )
        stored_pagerank(first, str(tmp_path), pause_after=0)
        with pytest.raises(ValueError, match="other input_files"):
            stored_pagerank(second, str(tmp_path), resume=True)

    def test_resume_rejects_overwritten_input_file(self, spark, tmp_path):
        def write_and_read_referrals(text):
            (tmp_path / "new referrals.csv").write_text(text)
            return read_input(spark, "referrals", f"text:{tmp_path}/new referrals.csv")

        stored_pagerank(
            write_and_read_referrals("a,b\nb,a"), str(tmp_path / "steps"), pause_after=0
        )
        with pytest.raises(ValueError, match="other input_files"):
            stored_pagerank(
                write_and_read_referrals("x,y\ny,x"),
                str(tmp_path / "steps"),
                resume=True,
            )

    def test_shorter_rerun_contains_no_stale_steps(self, spark, graph, tmp_path):
        stored_pagerank(graph(UNCONVERGED_EDGES), str(tmp_path), self.settings)
        rerun = stored_pagerank(graph(["xy", "yx"]), str(tmp_path), self.settings)
        states = spark.read.parquet(f"{rerun.folder}/state").select("step", "user_id")
        assert_same_rows(states, [(0, "x"), (0, "y"), (1, "x"), (1, "y")])

    def test_read_once_avoids_recomputing_input(
        self, spark, graph, tmp_path, as_if_large
    ):
        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        rows_read = spark.sparkContext.accumulator(0)
        referrals = graph(UNCONVERGED_EDGES * 9)
        instrumented_df = referrals.mapInArrow(count_rows, referrals.schema)
        stored_pagerank(instrumented_df, str(tmp_path), pause_after=1, read_once=True)
        assert rows_read.value == 45
