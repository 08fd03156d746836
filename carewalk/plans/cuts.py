"""Jobs that extract subgraphs to be ranked separately."""

from pyspark.sql import DataFrame

from carewalk.operators import cohesion, directory
from carewalk.operators.edges import ENDPOINT_COLUMNS
from carewalk.operators.popularity import PopularSet
from carewalk.sources.tables import write_table
from carewalk.sources.text import write_delimited

DEFAULT_POPULAR_SIZE = 5000
DEFAULT_CORE_NEIGHBOURS = 6


def publish_popular_edges(
    referrals: DataFrame, popular: PopularSet, output_path: str, as_table: bool = False
) -> DataFrame:
    """Write referrals between popular providers as tab-separated text or as a table."""
    subgraph = popular.keep(referrals.select(*ENDPOINT_COLUMNS), *ENDPOINT_COLUMNS)
    return (
        write_table(subgraph, output_path).rows
        if as_table
        else write_delimited(subgraph, output_path)
    )


def publish_popular_names(
    providers: DataFrame, taxonomy: DataFrame, popular: PopularSet, output_path: str
) -> DataFrame:
    """Write the ID and last name of each popular provider as space-separated text.

    As in the rank report, each matching pair of directory and taxonomy rows produces one line.
    """
    details = popular.keep(directory.select_provider_details(providers), "npi_code")
    matched = directory.with_taxonomy(details, taxonomy.select("taxonomy_code"))
    return write_delimited(
        matched.select("npi_code", "last_name"), output_path, delimiter=" "
    )


def publish_core(
    referrals: DataFrame, output_path: str, k: int = DEFAULT_CORE_NEIGHBOURS
) -> DataFrame:
    """Write the k-core's referrals as a table for the PageRank job and return its nodes."""
    core_nodes = cohesion.find_k_core(referrals, k)
    write_table(cohesion.induced_subgraph(referrals, core_nodes), output_path)
    return core_nodes
