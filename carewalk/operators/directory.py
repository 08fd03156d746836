"""Lookup tables built from the provider directory and the specialty taxonomy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, struct

from carewalk.functions import text
from carewalk.operators.skew import broadcast_if_small
from carewalk.sources.lines import parse_directory
from carewalk.sources.schemas import DETAIL_FIELDS, DIRECTORY_COLUMNS, DIRECTORY_WIDTH


def detail_field(name: str) -> Column:
    """Return the raw directory column for a field in `DETAIL_FIELDS`."""
    return col(DIRECTORY_COLUMNS[DETAIL_FIELDS[name] - 1])


def select_provider_details(
    providers: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Select `extra_columns` and the eight detail fields, unquoted and aliased to readable names."""
    return providers.select(
        *extra_columns,
        *(text.unquoted(detail_field(name)).alias(name) for name in DETAIL_FIELDS)
    )


def whole_records(lines: DataFrame) -> DataFrame:
    """Parse provider details from the directory lines that have all fields and a valid id.

    `is_closed` is true when the provider type (the second field) is null or empty.
    """
    is_closed = (coalesce(text.unquoted("f2"), lit("")) == "").alias("is_closed")
    complete_rows = parse_directory(lines).filter(col("n_fields") >= DIRECTORY_WIDTH)
    records = select_provider_details(complete_rows, "line_id", "issued_at", is_closed)
    return records.filter(text.is_provider_id("npi_code"))


def display_names(providers: DataFrame) -> DataFrame:
    """Return the id, taxonomy code, display name, organisation and location per directory row."""
    username = text.display_name("first_name", "middle_name", "last_name").alias(
        "username"
    )
    return select_provider_details(providers).select(
        "npi_code", "taxonomy_code", username, "org_name", "doc_city", "doc_state"
    )


def with_taxonomy(df: DataFrame, taxonomy: DataFrame, how: str = "inner") -> DataFrame:
    """Join on `taxonomy_code`. Duplicate codes in `taxonomy` fan out an inner or left join."""
    return df.join(broadcast_if_small(taxonomy), "taxonomy_code", how)


def with_known_code(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Add a `known_code` flag for codes found in the taxonomy, without duplicating rows."""
    codes = taxonomy.select("taxonomy_code", lit(True).alias("known_code")).distinct()
    return with_taxonomy(df, codes, "left").fillna(False, ["known_code"])


def hint_sort_merge_join(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join on a per-provider table to prevent it from being broadcast.

    Spark estimates its size from the fraction of directory columns read, but most of the pruned
    columns are nearly empty. Millions of rows would be estimated at a few megabytes, collected on
    the driver and held in memory by every task.
    """
    return lookup.hint("merge")


def distinct_directory_ids(providers: DataFrame) -> DataFrame:
    """Return the distinct non-null ids in the directory as `npi_code`."""
    return hint_sort_merge_join(
        select_provider_details(providers).select("npi_code").dropna().distinct()
    )


def provider_names(providers: DataFrame) -> DataFrame:
    """Return one `name` per `provider_id`: the minimum organisation name, or else last name."""
    name = coalesce(
        *(F.min(nullif(column, lit(""))) for column in ("org_name", "last_name"))
    )
    by_id = select_provider_details(providers).groupBy(
        col("npi_code").alias("provider_id")
    )
    return hint_sort_merge_join(by_id.agg(name.alias("name")))


def provider_states(providers: DataFrame) -> DataFrame:
    """Return one `doc_state` per `provider_id`: the alphabetically first valid state code."""
    valid_rows = select_provider_details(providers).filter(
        text.is_state_code("doc_state")
    )
    return hint_sort_merge_join(
        valid_rows.filter("npi_code IS NOT NULL")
        .groupBy(col("npi_code").alias("provider_id"))
        .agg(F.min("doc_state").alias("doc_state"))
    )


def provider_specialties(
    providers: DataFrame, taxonomy: DataFrame, *levels: str
) -> DataFrame:
    """Return one row per `provider_id` with the given taxonomy columns, such as `classification`.

    Duplicate ids or codes resolve to the smallest combination of values that has no nulls.
    """
    labels_by_code = (
        taxonomy.dropna(subset=list(levels))
        .groupBy("taxonomy_code")
        .agg(F.min(struct(*levels)).alias("labels"))
    )
    return hint_sort_merge_join(
        with_taxonomy(
            select_provider_details(providers).filter("npi_code IS NOT NULL"),
            labels_by_code,
        )
        .groupBy(col("npi_code").alias("provider_id"))
        .agg(F.min("labels").alias("labels"))
        .select("provider_id", "labels.*")
    )
