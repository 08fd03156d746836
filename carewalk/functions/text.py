"""String column expressions. No trimming, case folding or normalization is applied unless stated."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    octet_length,
    regexp_like,
    replace,
    upper,
)


def unquoted(text: Column | str) -> Column:
    """Remove every double quote, so that a quoted empty field becomes the empty string."""
    return replace(text, lit('"'), lit(""))


def has_unpaired_quote(text: Column | str) -> Column:
    """Check for an odd number of double quotes, which indicates that a quoted value was split."""
    return (octet_length(text) - octet_length(unquoted(text))) % 2 == 1


def display_name(
    first: Column | str, middle: Column | str, last: Column | str
) -> Column:
    """Join the uppercased name parts with single spaces; return null if any part is null."""
    space = lit(" ")
    return concat(upper(first), space, upper(middle), space, upper(last))


def length_or_null(text: Column | str) -> Column:
    """Return the length in code points, or null for an empty string."""
    return nullif(length(text), lit(0))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression; return false for null."""
    return coalesce(regexp_like(text, lit(rf"\A(?:{pattern})\z")), lit(False))


def is_provider_id(text: Column | str) -> Column:
    """Check whether the string is exactly ten ASCII digits."""
    return matches(text, "[0-9]{10}")


def is_state_code(text: Column | str) -> Column:
    """Check whether the string is exactly two uppercase letters."""
    return matches(text, "[A-Z]{2}")
