"""Read a job's input from a location: a Parquet path, or a text path with a format prefix.

text:PATH     raw delimited text, plain or gzip, split on every delimiter
tsv:PATH      tab-separated job output, such as the popular edges or the ranks
quoted:PATH   the provider directory as text, with quote-aware parsing
"""

from pyspark.sql import DataFrame, SparkSession

from carewalk.sources import lines
from carewalk.sources.schemas import TABLE_SCHEMAS
from carewalk.sources.text import read_delimited, read_lines

# Line parsers, keyed by format and then by table.
_PARSERS = {
    "text": {
        "referrals": lines.parse_referrals,
        "providers": lines.parse_directory,
        "taxonomy": lines.parse_taxonomy,
        "saved_ranks": lines.parse_rank_state,
    },
    "quoted": {"providers": lines.parse_quoted_directory},
}
# Jobs write edges without quantities and ranks without adjacency lists; both are valid inputs.
_OPTIONAL_COLUMNS = {"qty_referred", "following_ids"}


def split_location(location: str) -> tuple[str, str]:
    """Split a location into its format and path, defaulting to Parquet."""
    prefix, colon, path = location.partition(":")
    return (
        (prefix, path)
        if colon and prefix in ("tsv", *_PARSERS)
        else ("parquet", location)
    )


def read_input(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Read an input table using its schema from `TABLE_SCHEMAS`.

    Raw line tables read from text contain only the `line` column.
    """
    file_format, path = split_location(location)
    if file_format == "parquet":
        return _read_parquet(spark, table, path)
    if (file_format, table) == ("tsv", "saved_ranks"):
        ranks = read_delimited(spark, path, "user_id string, pagerank double")
        return ranks.selectExpr("*", "CAST(NULL AS array<string>) AS following_ids")
    if file_format == "tsv":
        return read_delimited(spark, path, TABLE_SCHEMAS[table])
    if file_format == "text" and table.endswith("_lines"):
        return read_lines(spark, path)
    if table not in _PARSERS[file_format]:
        raise ValueError(f"{table} cannot be read as {file_format}.")
    parse = _PARSERS[file_format][table]
    return parse(read_lines(spark, path)).drop("line", "n_fields", "well_formed")


def _read_parquet(spark: SparkSession, table: str, path: str) -> DataFrame:
    # Validate the columns: with an explicit schema, the wrong table silently reads as all nulls.
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
    present_or_optional = _OPTIONAL_COLUMNS.union(spark.read.parquet(path).columns)
    if missing := [name for name in df.columns if name not in present_or_optional]:
        raise ValueError(
            f"{path} does not hold {table}: it has no column {missing[0]}."
        )
    return df
