"""Parse raw lines into typed columns.

Every parser takes a DataFrame with a `line` column and returns one row per input row, with the
parsed columns appended. Text files, raw line tables and streams therefore share the same parsing
rules. Lines are split on every delimiter, even inside quotes, and empty or missing fields become
null. Only `parse_quoted_directory` is quote-aware.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    lit,
    nullif,
    regexp_extract_all,
    split,
    transform,
    when,
)

from carewalk.functions.numbers import parse_int
from carewalk.functions.text import matches
from carewalk.sources.schemas import (
    DIRECTORY_COLUMNS,
    DIRECTORY_WIDTH,
    TAXONOMY_COLUMNS,
)

# Matches a quoted field with inner quotes doubled, or an unquoted field with no quotes or commas.
# Possessive quantifiers prevent a regex stack overflow on very long fields.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _evaluate_once(fields: Column) -> Column:
    # Spark would inline a plain expression into every downstream filter on a field, splitting
    # each line repeatedly. A generator acts as an optimization barrier.
    return explode(array(fields))


def split_lines(lines: DataFrame, delimiter: str, names: Sequence[str]) -> DataFrame:
    """Add each line's leading fields as columns `names` and its total field count as `n_fields`."""
    split_df = lines.withColumn(
        "_fields", _evaluate_once(split("line", re.escape(delimiter)))
    )
    fields = [
        f"nullif(get(_fields, {index}), '') AS {name}"
        for index, name in enumerate(names)
    ]
    return split_df.selectExpr("*", "size(_fields) AS n_fields", *fields).drop(
        "_fields"
    )


def parse_referrals(lines: DataFrame) -> DataFrame:
    """Add `user_id`, `follower_id` and `qty_referred`. Invalid quantities do not affect the IDs."""
    split_df = split_lines(lines, ",", ["user_id", "follower_id", "qty_referred"])
    return split_df.withColumn("qty_referred", parse_int(col("qty_referred")))


def parse_directory(lines: DataFrame) -> DataFrame:
    """Add the 49 directory columns without stripping quotes."""
    return split_lines(lines, ",", DIRECTORY_COLUMNS)


def parse_quoted_directory(lines: DataFrame) -> DataFrame:
    """Add `well_formed` and the 49 directory columns using quote-aware parsing.

    A line is well formed if it has at least 49 fields, each properly quoted or unquoted;
    otherwise its columns are null. Lines are parsed independently, so an unclosed quote cannot
    consume subsequent lines as it would in a CSV reader.
    """
    # Prepend a comma so that every field starts with one and no match is empty.
    raw_fields = regexp_extract_all(concat(lit(","), "line"), lit(f",({_CSV_FIELD})"))
    is_valid = matches("line", f"{_CSV_FIELD}(?:,{_CSV_FIELD})*+")
    split_df = lines.withColumn(
        "_fields", _evaluate_once(when(is_valid, raw_fields))
    ).withColumn(
        "well_formed", coalesce(array_size("_fields") >= DIRECTORY_WIDTH, lit(False))
    )
    fields = [
        f"if(well_formed, {_unquote_field(f'_fields[{index}]')}, NULL) AS {name}"
        for index, name in enumerate(DIRECTORY_COLUMNS)
    ]
    return split_df.selectExpr("*", *fields).drop("_fields")


def _unquote_field(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if(startswith({field}, '"'), {unquoted}, nullif({field}, ''))"""


def parse_taxonomy(lines: DataFrame) -> DataFrame:
    """Add the four taxonomy columns from tab-separated text."""
    return split_lines(lines, "\t", TAXONOMY_COLUMNS)


def parse_rank_state(lines: DataFrame) -> DataFrame:
    """Add `user_id`, `pagerank` and `following_ids` from tab-separated text.

    The ID list is optional and formatted as `{(a),(b)}`.
    """
    split_df = split_lines(lines, "\t", ["user_id", "pagerank", "following_ids"])
    raw_ids = regexp_extract_all("following_ids", lit(r"\(([^)]*)\)"))
    return split_df.withColumns(
        {
            "pagerank": col("pagerank").try_cast("double"),
            "following_ids": transform(raw_ids, lambda raw_id: nullif(raw_id, lit(""))),
        }
    )
