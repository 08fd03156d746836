"""Command-line option types and options shared across commands."""

import argparse
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from carewalk.operators.rank_rules import DEFAULT_SETTINGS, RankSettings
from carewalk.plans.ranking import REPORT_PRESETS
from carewalk.scratch import materialize
from carewalk.sources.inputs import read_input, split_location
from carewalk.sources.schemas import TABLE_SCHEMAS
from carewalk.sources.tables import table_path

# A flag and its keyword arguments for `add_argument`.
Option = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Input:
    """An input table's name and location."""

    table: str
    location: str

    @property
    def paths(self) -> list[str]:
        """The input path without its format prefix, as a single-element list."""
        return [split_location(self.location)[1]]

    @property
    def is_text(self) -> bool:
        """Whether the input is text, which must be parsed again on every scan."""
        return split_location(self.location)[0] != "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its declared schema."""
        return read_input(spark, self.table, self.location)

    def read_for_passes(self, spark: SparkSession) -> DataFrame:
        """Read the table for repeated scans, materializing text input so it is parsed only once."""
        return materialize(self.read(spark)).rows if self.is_text else self.read(spark)


class DataDir(str):
    """A folder that contains all tables."""

    @property
    def paths(self) -> list[str]:
        """The paths of all tables a command may read from this folder."""
        return [table_path(self, name) for name in TABLE_SCHEMAS]


class Location(str):
    """An input location whose table type depends on other options."""

    @property
    def paths(self) -> list[str]:
        """The input path without its format prefix, as a single-element list."""
        return [split_location(self)[1]]


class Output(str):
    """A path that the command overwrites."""


class JobFolder(str):
    """A folder that the command both reads from and appends to."""


def option(flag: str, help_text: str, default: Any = None, **kwargs: Any) -> Option:
    """Define an option, inferring its type from the default unless `kwargs` specifies one."""
    if default is not None:
        kwargs = {"default": default, "type": type(default)} | kwargs
        help_text += " (default: %(default)s)"
    return flag, {"help": help_text, **kwargs}


def flag_option(flag: str, help_text: str) -> Option:
    """Define a boolean flag."""
    return option(flag, help_text, action="store_true")


def input_option(
    flag: str, table: str, default: str | None = None, optional: bool = False
) -> Option:
    """Define an option for an input location."""
    required = not (default or optional)
    help_text = f"the {table.replace('_', ' ')} to read"
    return option(
        flag, help_text, default, type=partial(Input, table), required=required
    )


def output_option(
    flag: str, description: str, default: str | None = None, optional: bool = False
) -> Option:
    """Define an option for an output path."""
    required = not (default or optional)
    return option(
        flag, f"where to write {description}", default, type=Output, required=required
    )


REFERRALS_OPTION = input_option("--referrals", "referrals")
DIRECTORY_OPTIONS = [
    input_option("--providers", "providers"),
    input_option("--taxonomy", "taxonomy"),
]
DAMPING_OPTION = option(
    "--damping", "the share of rank that follows referrals", DEFAULT_SETTINGS.damping
)
RANKING_OPTIONS = [
    DAMPING_OPTION,
    option(
        "--threshold",
        "stop once no rank changes by this much",
        DEFAULT_SETTINGS.threshold,
    ),
    flag_option("--scale-threshold", "divide the threshold by the number of nodes"),
    option("--max-steps", "stop here at the latest", DEFAULT_SETTINGS.max_steps),
    output_option("--steps-dir", "the node count and every step", "work/steps"),
    flag_option("--resume", "go on from the last complete step in the steps folder"),
]
RANKS_OUTPUT_OPTION = output_option(
    "--ranks-output", "all ranks as tab-separated text too", optional=True
)
REPORT_OPTIONS = [
    output_option("--output", "the report, as tab-separated text", "out/report"),
    option("--preset", "the length of the report", "top-750", choices=REPORT_PRESETS),
    option("--top-n", "another length than the preset's", type=int),
]


def get_rank_settings(args: argparse.Namespace) -> RankSettings:
    """Build the PageRank settings from the parsed `RANKING_OPTIONS`."""
    return RankSettings(
        args.damping, args.threshold, args.max_steps, args.scale_threshold
    )


def get_report_length(args: argparse.Namespace) -> int:
    """Return the report length from the parsed `REPORT_OPTIONS`; `--top-n` overrides the preset."""
    return REPORT_PRESETS[args.preset] if args.top_n is None else args.top_n
