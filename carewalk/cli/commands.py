"""CLI subcommands. Each reads its inputs and runs one job; its docstring is used as help text."""

from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carewalk.cli.options import (
    DAMPING_OPTION,
    DIRECTORY_OPTIONS,
    RANKING_OPTIONS,
    RANKS_OUTPUT_OPTION,
    REFERRALS_OPTION,
    REPORT_OPTIONS,
    DataDir,
    JobFolder,
    Location,
    Option,
    option,
    get_rank_settings,
    input_option,
    get_report_length,
    output_option,
)
from carewalk.operators import timelines
from carewalk.operators.pagerank import stored_pagerank
from carewalk.operators.popularity import PopularSet
from carewalk.plans import cuts, graph_export, learning, loading, ranking
from carewalk.queries import catalog
from carewalk.sources.inputs import read_input
from carewalk.sources.lines import parse_referrals
from carewalk.sources.tables import write_table
from carewalk.streaming import counts, directory, graph, runner
from carewalk.streaming.feed import Feed

Job = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[Job, tuple[Option, ...]] = {}

FEEDS: dict[str, type[Feed]] = {
    "edges": graph.EdgeIngest,
    "pair-totals": graph.PairTotals,
    "new-pairs": graph.NewPairs,
    "ranks": graph.RankRefresh,
    "most-referred": counts.MostReferred,
    "weekly-volume": counts.WeeklyVolume,
    "state-flows": counts.StateFlows,
    "directory": directory.CurrentDirectory,
    "directory-history": directory.DirectoryHistory,
}
_FEED_OPTIONS = [
    option("feed", "the incremental job", choices=FEEDS),
    option("--folder", "where the job keeps its tables", type=JobFolder, required=True),
]
_BASE_OPTION = option(
    "--base", "the referrals or providers that a new folder starts from", type=Location
)


def _register_command(*options: Option) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        COMMANDS[job] = options
        return job

    return register


def _read_provider_tables(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return args.providers.read(spark), args.taxonomy.read(spark)


def _create_feed(spark: SparkSession, args: Namespace) -> Feed:
    feed_cls = FEEDS[args.feed]
    if not args.base:
        return feed_cls(spark, args.folder)
    if not feed_cls.starts_from:
        raise ValueError(f"{args.feed} takes no --base.")
    return feed_cls(
        spark, args.folder, read_input(spark, feed_cls.starts_from, args.base)
    )


@_register_command(
    REFERRALS_OPTION,
    *DIRECTORY_OPTIONS,
    *REPORT_OPTIONS,
    *RANKING_OPTIONS,
    RANKS_OUTPUT_OPTION,
)
def rank(spark: SparkSession, args: Namespace) -> None:
    """Rank all providers and publish the best with their directory details."""
    ranking.rank_and_report(
        args.referrals.read(spark),
        *_read_provider_tables(spark, args),
        args.output,
        args.steps_dir,
        get_rank_settings(args),
        get_report_length(args),
        resume=args.resume,
        read_once=args.referrals.is_text,
        ranks_output=args.ranks_output,
    )


@_register_command(
    input_option("--referrals", "referrals", "data/referrals.parquet"),
    output_option("--state-output", "the starting state", "work/state"),
    output_option("--count-output", "the node count", "work/node_count"),
)
def preprocess(spark: SparkSession, args: Namespace) -> None:
    """Build the initial PageRank state from the referrals and count the nodes."""
    ranking.preprocess(
        args.referrals.read_for_passes(spark), args.state_output, args.count_output
    )


@_register_command(
    input_option("--state", "saved_ranks"),
    input_option("--referrals", "referrals", optional=True),
    output_option("--state-output", "the new state"),
    output_option("--max-diff-output", "the largest change"),
    RANKS_OUTPUT_OPTION,
    DAMPING_OPTION,
    option(
        "--node-count", "N, if it is not the number of providers in the state", type=int
    ),
)
def step(spark: SparkSession, args: Namespace) -> None:
    """Advance a rank state by one step. A state that a rank run stored needs the referrals."""
    state = ranking.step(
        args.state.read_for_passes(spark),
        args.state_output,
        args.max_diff_output,
        args.damping,
        args.node_count,
        args.referrals.read_for_passes(spark) if args.referrals else None,
    )
    if args.ranks_output:
        ranking.publish_ranks(state, args.ranks_output, as_text=True)


@_register_command(
    REFERRALS_OPTION,
    output_option("--output", "the final ranks", "out/ranks"),
    *RANKING_OPTIONS,
    RANKS_OUTPUT_OPTION,
)
def iterate(spark: SparkSession, args: Namespace) -> None:
    """Compute every referrer's final rank."""
    run = stored_pagerank(
        args.referrals.read(spark),
        args.steps_dir,
        get_rank_settings(args),
        resume=args.resume,
        read_once=args.referrals.is_text,
    )
    ranking.publish_ranks(run.ranks(), args.output)
    if args.ranks_output:
        ranking.publish_ranks(run.ranks(), args.ranks_output, as_text=True)


@_register_command(
    input_option("--ranks", "saved_ranks"), *DIRECTORY_OPTIONS, *REPORT_OPTIONS
)
def postprocess(spark: SparkSession, args: Namespace) -> None:
    """Publish the top N providers from saved ranks with their directory details."""
    ranks = args.ranks.read(spark)
    ranking.postprocess(
        ranks, *_read_provider_tables(spark, args), args.output, get_report_length(args)
    )


@_register_command(
    input_option("--ranks", "saved_ranks"),
    output_option("--output", "the ordered table"),
)
def league(spark: SparkSession, args: Namespace) -> None:
    """Publish the full leaderboard from saved ranks."""
    ranking.publish_leaderboard(args.ranks.read(spark), args.output)


@_register_command(
    REFERRALS_OPTION,
    input_option("--providers", "providers", optional=True),
    input_option("--taxonomy", "taxonomy", optional=True),
    output_option(
        "--edges-output",
        "the kept referrals, as tab-separated text",
        "out/popular_edges",
    ),
    output_option(
        "--names-output", "the names, as space-separated text", "out/popular_names"
    ),
    option("--size", "how many providers to keep", cuts.DEFAULT_POPULAR_SIZE),
)
def popular(spark: SparkSession, args: Namespace) -> None:
    """Filter the graph to the most-referred providers; list their names if given the directory."""
    if bool(args.providers) != bool(args.taxonomy):
        raise ValueError("The names need both --providers and --taxonomy.")
    referrals = args.referrals.read_for_passes(spark)
    popular_set = PopularSet.of(referrals, args.size)
    cuts.publish_popular_edges(referrals, popular_set, args.edges_output)
    if args.providers:
        cuts.publish_popular_names(
            *_read_provider_tables(spark, args), popular_set, args.names_output
        )


@_register_command(
    REFERRALS_OPTION,
    output_option("--output", "the referrals within the core"),
    option("--neighbours", "how many a member needs", cuts.DEFAULT_CORE_NEIGHBOURS),
)
def core(spark: SparkSession, args: Namespace) -> None:
    """Extract the k-core of the referral graph."""
    cuts.publish_core(
        args.referrals.read_for_passes(spark), args.output, args.neighbours
    )


@_register_command(
    REFERRALS_OPTION,
    *DIRECTORY_OPTIONS,
    input_option("--ranks", "saved_ranks"),
    output_option("--nodes-output", "the providers, as comma-separated text"),
    output_option("--edges-output", "the referral pairs, as comma-separated text"),
)
def export_graph(spark: SparkSession, args: Namespace) -> None:
    """Export the full graph as node and edge files for import into graph tools."""
    inputs = (
        args.referrals.read_for_passes(spark),
        *_read_provider_tables(spark, args),
        args.ranks.read(spark),
    )
    graph_export.publish_graph(*inputs, args.nodes_output, args.edges_output)


@_register_command(
    input_option("--lines", "referral_lines"),
    output_option("--output", "when and through whom each provider is reached"),
    option("--origin", "the provider to start from, if not the most-referred one"),
)
def exposure(spark: SparkSession, args: Namespace) -> None:
    """Trace how an infection at one provider could spread through successive referrals."""
    referrals = parse_referrals(args.lines.read(spark).distinct())
    write_table(timelines.exposure(referrals, args.origin), args.output)


@_register_command(
    input_option("--lines", "referral_lines"),
    output_option("--output", "the edge table"),
)
def load_referrals(spark: SparkSession, args: Namespace) -> None:
    """Load raw referral lines into a typed table."""
    loading.load_referrals(args.lines.read(spark), args.output)


@_register_command(
    input_option("--lines", "provider_lines"),
    output_option("--output", "the directory table"),
    output_option(
        "--quarantine", "damaged lines; also has quoting respected", optional=True
    ),
)
def load_directory(spark: SparkSession, args: Namespace) -> None:
    """Load raw provider directory lines into a table with the eight fields used downstream."""
    if args.quarantine:
        loading.load_quoted_directory(
            args.lines.read(spark), args.output, args.quarantine
        )
    else:
        loading.load_directory(args.lines.read(spark), args.output)


@_register_command(
    input_option("--lines", "taxonomy_lines"),
    output_option("--output", "the taxonomy table"),
)
def load_release(spark: SparkSession, args: Namespace) -> None:
    """Load a release of the taxonomy code set."""
    loading.load_release(args.lines.read(spark), args.output)


@_register_command(
    input_option("--lines", "referral_lines"),
    input_option("--providers", "providers"),
    output_option("--output", "the sound lines"),
    output_option("--quarantine", "the other lines"),
    output_option("--counts-output", "the count per verdict"),
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Validate incoming referral lines and quarantine invalid ones with a reason."""
    outputs = args.output, args.quarantine, args.counts_output
    loading.validate_referrals(
        args.lines.read(spark), args.providers.read(spark), *outputs
    )


@_register_command(
    REFERRALS_OPTION,
    *DIRECTORY_OPTIONS,
    output_option("--output", "the predictions"),
    output_option("--scorecard", "the held-out accuracy, as a JSON file"),
)
def predict_types(spark: SparkSession, args: Namespace) -> None:
    """Predict each provider's type from its referral partners."""
    referrals = args.referrals.read_for_passes(spark)
    learning.predict_types(
        referrals, *_read_provider_tables(spark, args), args.output, args.scorecard
    )


@_register_command(
    REFERRALS_OPTION,
    input_option("--later-referrals", "referrals"),
    output_option("--output", "the suggestions"),
    output_option(
        "--scorecard", "the hits of the model and the baseline, as a JSON file"
    ),
    option("--per-referrer", "how many to suggest", learning.DEFAULT_SUGGESTIONS),
)
def recommend(spark: SparkSession, args: Namespace) -> None:
    """Recommend new destinations for each referrer and evaluate them against later referrals."""
    inputs = args.referrals.read_for_passes(spark), args.later_referrals.read(spark)
    learning.recommend(*inputs, args.output, args.scorecard, args.per_referrer)


@_register_command(
    *_FEED_OPTIONS,
    _BASE_OPTION,
    option("--delivery", "the Parquet lines to add", type=Location, required=True),
)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Apply one batch of lines to an incremental job."""
    feed = _create_feed(spark, args)
    feed.apply(read_input(spark, feed.source, args.delivery))


@_register_command(
    *_FEED_OPTIONS,
    _BASE_OPTION,
    option(
        "--inbox",
        "the folder in which Parquet lines arrive",
        type=Location,
        required=True,
    ),
    option("--every", 'keep running and look at this interval, such as "10 minutes"'),
    option("--max-files", "the most files that make up one delivery", type=int),
)
def follow(spark: SparkSession, args: Namespace) -> None:
    """Stream lines from a landing folder into an incremental job."""
    feed = _create_feed(spark, args)
    checkpoint_dir = f"{args.folder}/_progress"
    feed.open()
    runner.follow(
        feed, args.inbox, checkpoint_dir, args.every, args.max_files
    ).awaitTermination()


@_register_command(*_FEED_OPTIONS, output_option("--output", "the result"))
def export(spark: SparkSession, args: Namespace) -> None:
    """Write an incremental job's current result as a plain Parquet table."""
    write_table(FEEDS[args.feed](spark, args.folder).result(), args.output)


@_register_command(*_FEED_OPTIONS)
def list_obsolete(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that an incremental job no longer needs."""
    for folder in FEEDS[args.feed](spark, args.folder).open().obsolete_folders():
        print(folder)


@_register_command(
    option("name", "one of: %(choices)s", choices=catalog(), metavar="NAME"),
    option(
        "--data-dir",
        "the folder that holds <table>.parquet",
        type=DataDir,
        required=True,
    ),
    output_option(
        "--output",
        "the result as Parquet; else its first rows are shown",
        optional=True,
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    result = catalog()[args.name](spark, args.data_dir)
    if args.output:
        write_table(result, args.output)
    else:
        result.show()
