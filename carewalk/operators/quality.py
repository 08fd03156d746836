"""Data quality checks for input issues that would silently distort the report or drop rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    expr,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from carewalk.functions import text
from carewalk.functions.numbers import parse_int
from carewalk.operators import directory
from carewalk.operators.edges import ENDPOINT_COLUMNS
from carewalk.operators.ordering import with_previous_value
from carewalk.operators.skew import HotKeys, broadcast_if_small
from carewalk.operators.standings import non_null_ranks
from carewalk.scratch import materialize
from carewalk.sources.lines import split_lines
from carewalk.sources.schemas import DIRECTORY_COLUMNS, TAXONOMY_COLUMNS

OK = "ok"


def find_directory_issues(providers: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Find provider ids with duplicate rows, truncated fields, missing names or unknown codes."""
    is_truncated = exists(array(*DIRECTORY_COLUMNS), text.has_unpaired_quote)
    details = directory.select_provider_details(providers, is_truncated.alias("is_cut"))
    has_missing_name = expr(
        "first_name IS NULL OR middle_name IS NULL OR last_name IS NULL"
    )
    return (
        directory.with_known_code(details, taxonomy)
        .groupBy("npi_code")
        .agg(
            count("*").alias("n_rows"),
            count_if("is_cut").alias("n_cut"),
            count_if(has_missing_name).alias("n_nameless"),
            count_if(~col("known_code")).alias("n_unknown_code"),
        )
        .filter("n_rows > 1 OR n_cut + n_nameless + n_unknown_code > 0")
    )


def name_lengths(providers: DataFrame) -> DataFrame:
    """Return the length of each name field per directory row, or null if missing or empty."""
    parts = ["org", "last", "first", "middle"]
    lengths = (
        text.length_or_null(f"{part}_name").alias(f"{part}_length") for part in parts
    )
    return directory.select_provider_details(providers).select("npi_code", *lengths)


def find_unreportable_providers(
    ranks: DataFrame, providers: DataFrame, taxonomy: DataFrame, top_n: int
) -> DataFrame:
    """Find ranked providers dropped by the report's joins, with the reason and a top-N flag."""
    directory_lookup = directory.hint_sort_merge_join(
        directory.with_known_code(
            directory.select_provider_details(providers), taxonomy
        )
        .groupBy(col("npi_code").alias("user_id"))
        .agg(bool_or("known_code").alias("known_code"))
    )
    top_ranks = non_null_ranks(ranks).orderBy(desc("pagerank"), "user_id").limit(top_n)
    top_flags = broadcast_if_small(
        top_ranks.select("user_id", lit(True).alias("in_top")), top_n
    )
    reason = when(isnull("known_code"), "no_directory_row").otherwise(
        "no_taxonomy_match"
    )
    return (
        non_null_ranks(ranks)
        .join(directory_lookup, "user_id", "left")
        .filter("known_code IS NOT TRUE")
        .join(top_flags, "user_id", "left")
        .select("user_id", "pagerank", reason.alias("reason"), "in_top")
        .fillna(False, ["in_top"])
    )


def classify_referral_lines(lines: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per `line_id` with its parsed fields, number of `copies` and `verdict`.

    `verdict` is the first failed validation check, from line format to unknown ids, or "ok".
    """
    if "line_id" not in lines.columns:
        raise ValueError(
            "Without a line_id, a copy cannot be told from a repeated referral."
        )
    deduplicated = lines.groupBy(*lines.columns).agg(count("*").alias("copies"))
    fields = materialize(
        split_lines(deduplicated, ",", [*ENDPOINT_COLUMNS, "qty_text"])
    )

    known_ids = directory.distinct_directory_ids(providers)
    hot_keys = HotKeys.find(fields.rows, *ENDPOINT_COLUMNS, n_rows=fields.count)
    parsed = fields.rows.withColumn("qty_referred", parse_int(col("qty_text")))
    for id_col in ENDPOINT_COLUMNS:
        id_lookup = known_ids.select(
            col("npi_code").alias(id_col), lit(True).alias(f"known_{id_col}")
        )
        parsed = hot_keys.join(parsed, id_lookup, id_col, "left")

    is_valid_qty = text.matches("qty_text", "[0-9]+") & (zeroifnull("qty_referred") > 0)
    status = (
        when(col("line") == "", "blank")
        .when(col("n_fields") != 3, "field_count")
        .when(
            ~(text.is_provider_id("user_id") & text.is_provider_id("follower_id")),
            "bad_id",
        )
        .when(~is_valid_qty, "bad_qty")
        .when(isnull("known_user_id") | isnull("known_follower_id"), "unknown_provider")
        .otherwise(OK)
    )
    return parsed.select(
        *lines.columns,
        *ENDPOINT_COLUMNS,
        "qty_referred",
        status.alias("verdict"),
        "copies",
    )


def count_referrals_while_closed(referrals: DataFrame, records: DataFrame) -> DataFrame:
    """Count the referral lines received between each provider closure and its next directory record.

    `records` is the output of `directory.whole_records`. If a provider has several records with
    the same `issued_at`, the one with the highest `line_id` is used.
    """
    versions = (
        records.groupBy("npi_code", "issued_at")
        .agg(max_by("is_closed", "line_id").alias("is_closed"))
        .selectExpr(
            "npi_code AS user_id", "issued_at AS at", "(issued_at, is_closed) AS record"
        )
    )
    referral_events = referrals.selectExpr(
        *ENDPOINT_COLUMNS, "line_id", "referred_at AS at"
    )
    events = referral_events.dropna(subset=["user_id", "at"]).unionByName(
        versions, allowMissingColumns=True
    )
    # Directory records have a null line_id here, so they sort before referrals with the same timestamp.
    event_order = ["at", asc_nulls_first("line_id")]
    return (
        with_previous_value(
            materialize(events), "user_id", event_order, "in_force", col("record")
        )
        .filter("record IS NULL AND in_force.is_closed")
        .groupBy("user_id", col("in_force.issued_at").alias("closed_at"))
        .agg(
            count("*").alias("n_referrals"),
            count_distinct("follower_id").alias("n_followers"),
            F.max("at").alias("last_referred_at"),
        )
    )


def release_impact(
    release: DataFrame, taxonomy: DataFrame, providers: DataFrame
) -> DataFrame:
    """Return the taxonomy codes a release adds, removes or changes, with their provider counts."""
    new_taxonomy = release.select(*TAXONOMY_COLUMNS, lit(True).alias("is_new"))
    old_taxonomy = taxonomy.select(*TAXONOMY_COLUMNS, lit(False).alias("is_new"))
    definitions = (
        new_taxonomy.unionByName(old_taxonomy)
        .filter("taxonomy_code IS NOT NULL")
        .groupBy(*TAXONOMY_COLUMNS)
        .agg(bool_or("is_new").alias("in_new"), bool_or(~col("is_new")).alias("in_old"))
    )
    change_kind = (
        when(~bool_or("in_old"), "added")
        .when(~bool_or("in_new"), "removed")
        .when(bool_or(col("in_old") != col("in_new")), "changed")
    )
    changes = (
        definitions.groupBy("taxonomy_code")
        .agg(change_kind.alias("change_kind"))
        .dropna()
    )

    provider_counts = (
        directory.with_taxonomy(
            directory.select_provider_details(providers), changes, "left_semi"
        )
        .groupBy("taxonomy_code")
        .agg(count_distinct("npi_code").alias("n_providers"))
    )
    return changes.join(provider_counts, "taxonomy_code", "left").fillna(
        0, ["n_providers"]
    )
