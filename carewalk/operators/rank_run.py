"""Progress tracking for PageRank runs, either temporary or checkpointed for resuming."""

import re
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from carewalk.operators.rank_rules import CONTINUE, RankSettings, rank_change
from carewalk.scratch import ScratchTable, materialize
from carewalk.sources import files
from carewalk.sources.tables import write_table

STATE_SCHEMA = (
    "user_id string, pagerank double, previous_pagerank double, out_weight double"
)


@dataclass(frozen=True)
class Step:
    """A completed iteration: its 1-based number, maximum rank change and resulting run status."""

    step: int
    max_diff: float | None
    status: str


class RankRun:
    """Tracks a run's node count, completed steps and latest state, using scratch storage."""

    def __init__(self) -> None:
        self.node_count = 0
        self.steps: list[Step] = []
        self.state: DataFrame | None = None
        self._table: ScratchTable | None = None

    @property
    def finished(self) -> bool:
        """Whether the run has converged or reached its iteration limit."""
        return bool(self.steps) and self.steps[-1].status != CONTINUE

    def start(self, state: DataFrame, node_count: int) -> None:
        """Initialize the run with `state`."""
        self.state, self.node_count, self.steps = state, node_count, []

    def write_state(self, state: DataFrame) -> float | None:
        """Materialize the next step's state and return its maximum rank change."""
        write = self._table.replace if self._table else materialize
        self._table = write(state, max_diff=F.max(rank_change()))
        self.state = self._table.rows
        return self._table.metrics["max_diff"]

    def complete(self, step: Step) -> None:
        """Mark the step whose state was just written as complete."""
        self.steps.append(step)

    def ranks(self) -> DataFrame:
        """Return the latest `pagerank` for each `user_id`."""
        return self.state.select("user_id", "pagerank")

    def trace(self) -> DataFrame:
        """Return one row per step with `step`, `max_diff` and `status`."""
        step_structs = [
            struct(lit(step.step), lit(step.max_diff).cast("double"), lit(step.status))
            for step in self.steps
        ]
        trace_df = self.state.sparkSession.range(1, numPartitions=1).select(
            inline(array(*step_structs))
        )
        return trace_df.toDF("step", "max_diff", "status")


class StoredRankRun(RankRun):
    """A resumable run that checkpoints its node count, states and maximum rank changes.

        <folder>/run=<r>/node_count/run.json
        <folder>/run=<r>/state/step=<n>/             Parquet; step 0 is the initial state
        <folder>/run=<r>/max_diff/step=<n>/step.json

    Each new run uses the next run number, so runs are isolated and earlier ones are never
    overwritten. A JSON record is written after each state and acts as its commit marker.
    """

    def __init__(self, referrals: DataFrame, folder: str, settings: RankSettings):
        super().__init__()
        self._spark = referrals.sparkSession
        self._folder = folder
        run_matches = (
            re.fullmatch(r"run=(\d+)", name)
            for name in files.list_names(self._spark, folder)
        )
        self._number = max((int(match[1]) for match in run_matches if match), default=0)
        input_fingerprint = files.fingerprint(self._spark, referrals.inputFiles())
        self._origin = {"settings": asdict(settings), "input_files": input_fingerprint}

    @property
    def folder(self) -> str:
        """The checkpoint directory for this run."""
        return f"{self._folder}/run={self._number}"

    def resume(self) -> None:
        """Restore the completed steps of the latest run in the folder, if there is one."""
        run_metadata = files.read_record(self._spark, self._run_file())
        if not run_metadata:
            return
        for name, value in self._origin.items():
            if run_metadata[name] != value:
                raise ValueError(
                    f"Cannot resume: the run in {self.folder} used other {name}."
                )
        self.node_count, self.steps = run_metadata["node_count"], []
        while record := files.read_record(
            self._spark, self._step_file(len(self.steps) + 1)
        ):
            self.steps.append(Step(len(self.steps) + 1, **record))
        self.state = self._read_state(len(self.steps))

    def start(self, state: DataFrame, node_count: int) -> None:
        """Start a new run with `state` as step 0."""
        self._number += 1
        super().start(write_table(state, self._state_folder(0)).rows, node_count)
        run_metadata = {"node_count": node_count, **self._origin}
        files.write_record(self._spark, self._run_file(), run_metadata)

    def write_state(self, state: DataFrame) -> float | None:
        """Write the next state, overwriting partial output, and return its maximum rank change."""
        folder = self._state_folder(len(self.steps) + 1)
        state_table = write_table(state, folder, max_diff=F.max(rank_change()))
        self.state = state_table.rows
        return state_table.metrics["max_diff"]

    def complete(self, step: Step) -> None:
        """Mark the step whose state was just written as complete."""
        record = {"max_diff": step.max_diff, "status": step.status}
        files.write_record(self._spark, self._step_file(step.step), record)
        super().complete(step)

    def history(self) -> DataFrame:
        """Return the union of all states from step 0 onward, with a `step` column."""
        steps = range(len(self.steps) + 1)
        states = [
            self._read_state(step).selectExpr(f"{step} AS step", "*") for step in steps
        ]
        return reduce(DataFrame.unionByName, states)

    def _read_state(self, step: int) -> DataFrame:
        return self._spark.read.schema(STATE_SCHEMA).parquet(self._state_folder(step))

    def _run_file(self) -> str:
        return f"{self.folder}/node_count/run.json"

    def _state_folder(self, step: int) -> str:
        return f"{self.folder}/state/step={step}"

    def _step_file(self, step: int) -> str:
        return f"{self.folder}/max_diff/step={step}/step.json"
