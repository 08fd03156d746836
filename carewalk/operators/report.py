"""The published report: the top-ranked providers with their directory details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col

from carewalk.functions.numbers import score_key
from carewalk.operators.directory import display_names, with_taxonomy
from carewalk.operators.skew import broadcast_if_small

REPORT_COLUMNS = [
    "npi_code",
    "org_name",
    "username",
    "doc_city",
    "doc_state",
    "pagerank",
    "taxonomy_code",
]


def top_providers(
    ranks: DataFrame,
    providers: DataFrame,
    taxonomy: DataFrame,
    top_n: int,
    exact_order: bool = False,
) -> DataFrame:
    """Join ranks to the directory and taxonomy, and return the `top_n` rows by descending rank.

    Providers without a match in both are excluded, and duplicate directory or taxonomy rows each
    count toward `top_n`. Null ranks sort last and ties go to the smaller id. Ranks are compared
    at ten significant digits, or at full precision with `exact_order`.

    Every reportable id yields at least one row, so the `top_n` highest-ranked ids cover the report.
    Only ids are shuffled to find them; directory details are then joined for those ids alone.
    """
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1, not {top_n}.")
    rank_key: Column = col("pagerank") if exact_order else score_key("pagerank")
    sort_order = [rank_key.desc_nulls_last(), asc("npi_code")]

    provider_details = with_taxonomy(
        display_names(providers), taxonomy.select("taxonomy_code")
    )
    provider_ranks = ranks.select(col("user_id").alias("npi_code"), "pagerank")
    reportable = provider_ranks.join(
        provider_details.select("npi_code").distinct(), "npi_code"
    )
    top_ranks = broadcast_if_small(reportable.orderBy(*sort_order).limit(top_n), top_n)

    report_rows = provider_details.join(top_ranks, "npi_code").select(*REPORT_COLUMNS)
    detail_cols = [
        name for name in REPORT_COLUMNS if name not in ("npi_code", "pagerank")
    ]
    return report_rows.orderBy(*sort_order, *detail_cols).limit(top_n)
