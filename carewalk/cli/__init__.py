"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import itertools
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from carewalk import scratch
from carewalk.cli.commands import COMMANDS
from carewalk.cli.options import DataDir, Input, JobFolder, Location, Output
from carewalk.session import (
    cluster_session,
    tune_shuffle_partitions,
    is_single_machine,
    local_session,
)
from carewalk.sources import files

logger = logging.getLogger("carewalk")

_FORMATS_HELP = (
    "Inputs are Parquet. Write text:PATH for raw delimited text (plain or gzip), tsv:PATH for "
    "the jobs' own text outputs, and quoted:PATH for a directory whose quoting shall be respected."
)


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments for `run`."""
    parser = argparse.ArgumentParser(
        "carewalk", description="Analytics for referral graphs."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every table that is written"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in COMMANDS.items():
        help_text = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=help_text,
            description=help_text,
            epilog=_FORMATS_HELP,
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate paths, tune shuffle partitions and run the parsed command in the given session."""
    values = vars(args).values()
    sources = [
        value for value in values if isinstance(value, Input | DataDir | Location)
    ]
    inputs = [path for source in sources for path in source.paths]
    _validate_no_path_overlap(
        spark, inputs, [value for value in values if isinstance(value, Output)]
    )
    _validate_shared_storage(
        spark, [value for value in values if isinstance(value, Output | JobFolder)]
    )
    if inputs:
        tune_shuffle_partitions(spark, max(files.size(spark, path) for path in inputs))
    args.job(spark, args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and return the exit code."""
    args = parse(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.DEBUG if args.verbose else logging.INFO)
    app_name = f"carewalk {args.job.__name__}"
    spark = local_session(args.local) if args.local else cluster_session(app_name)
    try:
        run(spark, args)
    except (ValueError, FileExistsError, AnalysisException) as error:
        logger.error("Failed: %s", error, exc_info=args.verbose)
        return 1
    finally:
        scratch.delete_all_folders(spark)
        spark.stop()
    return 0


def _validate_no_path_overlap(
    spark: SparkSession, inputs: list[str], outputs: list[str]
) -> None:
    """Fail fast if writing an output would overwrite an input or another output."""
    for output, other in [
        *itertools.product(outputs, inputs),
        *itertools.permutations(outputs, 2),
    ]:
        if f"{files.qualify_path(spark, other)}/".startswith(
            f"{files.qualify_path(spark, output)}/"
        ):
            raise ValueError(f"The output {output} would replace {other}.")


def _validate_shared_storage(spark: SparkSession, folders: list[str]) -> None:
    """On a cluster, reject paths that implicitly resolve to each node's local file system."""
    for folder in [] if is_single_machine(spark) else folders:
        if files.qualify_path(spark, folder).startswith(
            "file:"
        ) and not folder.startswith("file:"):
            raise ValueError(
                f"{folder} is local to each machine. Name a shared file system, or write "
                "file:PATH if all machines mount that path."
            )
