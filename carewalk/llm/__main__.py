"""Run one of the text queries on a folder of tables: `python -m carewalk.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from carewalk import scratch
from carewalk.llm import queries
from carewalk.session import cluster_session, tune_shuffle_partitions, local_session
from carewalk.sources import files
from carewalk.sources.tables import table_path

QUERIES = (
    queries.url_verdicts,
    queries.pseudo_likelihoods,
    queries.secret_findings,
    queries.exact_copies,
    queries.token_round_trip,
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.near_copies,
    queries.languages,
    queries.license_labels,
)


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse command-line arguments for `run`."""
    parser = argparse.ArgumentParser(
        "carewalk.llm", description="Prepare texts as training data."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data-dir", required=True, help="the folder with <table>.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(query=query)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the query result as Parquet and clean up its intermediate tables."""
    tune_shuffle_partitions(
        spark, files.size(spark, table_path(args.data_dir, "documents"))
    )
    with scratch.scope(spark):
        args.query(spark, args.data_dir).write.parquet(args.output)


def main() -> None:
    """Run a query in its own Spark session."""
    args = parse()
    with (
        local_session(args.local) if args.local else cluster_session("carewalk.llm")
    ) as spark:
        run(spark, args)


if __name__ == "__main__":
    main()
