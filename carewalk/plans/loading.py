"""Jobs that load raw lines into typed tables.

Each job takes a DataFrame with a `line` column and preserves `line_id` if present. Outputs are
overwritten, so no rows from previous loads remain.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from carewalk.operators import directory, quality
from carewalk.operators.edges import ENDPOINT_COLUMNS
from carewalk.scratch import materialize
from carewalk.sources import lines as parsers
from carewalk.sources.schemas import DETAIL_FIELDS, TAXONOMY_COLUMNS
from carewalk.sources.tables import write_table


def load_referrals(lines: DataFrame, output_path: str) -> DataFrame:
    """Write one typed edge per input line, including malformed lines."""
    edges = parsers.parse_referrals(lines).select(
        *_line_id_columns(lines), *ENDPOINT_COLUMNS, "qty_referred"
    )
    return write_table(edges, output_path).rows


def load_directory(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the eight directory fields in use, splitting on every comma like the PageRank jobs."""
    details = directory.select_provider_details(
        parsers.parse_directory(lines), *_line_id_columns(lines)
    )
    return write_table(details, output_path).rows


def load_quoted_directory(
    lines: DataFrame, output_path: str, quarantine_path: str
) -> DataFrame:
    """Write the eight fields using quote-aware parsing, and quarantine malformed lines unchanged.

    Returns one row per input line, with `well_formed` set to false for quarantined lines.
    """
    id_columns = _line_id_columns(lines)
    parsed = materialize(
        parsers.parse_quoted_directory(lines).select(
            *id_columns,
            "well_formed",
            *(directory.detail_field(name).alias(name) for name in DETAIL_FIELDS),
            expr("if(well_formed, NULL, line) AS line"),
        )
    ).rows
    write_table(
        parsed.filter("well_formed").select(*id_columns, *DETAIL_FIELDS), output_path
    )
    write_table(
        parsed.filter("NOT well_formed").select(*id_columns, "line"), quarantine_path
    )
    return parsed.drop("line")


def validate_referrals(
    lines: DataFrame,
    providers: DataFrame,
    output_path: str,
    quarantine_path: str,
    counts_path: str,
) -> DataFrame:
    """Write deduplicated valid lines, rejected lines with their `verdict`, and per-verdict counts.

    Returns each `line_id` with its validation status (`verdict`) and occurrence count (`copies`).
    """
    classified = materialize(quality.classify_referral_lines(lines, providers)).rows
    is_valid = col("verdict") == quality.OK
    write_table(
        classified.filter(is_valid).drop("line", "verdict", "copies"), output_path
    )
    write_table(
        classified.filter(~is_valid).select(*lines.columns, "verdict"), quarantine_path
    )
    write_table(
        classified.groupBy("verdict").agg(count("*").alias("n_lines")), counts_path
    )
    return classified.select("line_id", "verdict", "copies")


def load_release(lines: DataFrame, output_path: str) -> DataFrame:
    """Write a release of the code set as a four-column taxonomy table."""
    return write_table(
        parsers.parse_taxonomy(lines).select(*TAXONOMY_COLUMNS), output_path
    ).rows


def _line_id_columns(lines: DataFrame) -> list[str]:
    return ["line_id"] if "line_id" in lines.columns else []
