"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, log10, rint, try_divide, when

from carewalk.functions.text import matches

SIGNIFICANT_DIGITS = 10


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer; return null for anything else.

    Stricter than a cast, which also accepts whitespace-padded values.
    """
    return when(matches(text, "[+-]?[0-9]+"), text.try_cast("int"))


def score_key(score: Column | str) -> Column:
    """Return an integer sort key for a positive score rounded to ten significant digits.

    The last digits of a floating-point sum depend on task completion order. Sorting by this key
    makes equal scores tie, so row selection is deterministic across runs. The key is the mantissa
    plus the exponent times the size of the mantissa range. It is null for null and zero scores.
    """
    exponent = floor(log10(score))
    mantissa = rint(
        try_divide(score, F.pow(lit(10.0), exponent + (1 - SIGNIFICANT_DIGITS)))
    )
    return exponent * (9 * 10 ** (SIGNIFICANT_DIGITS - 1)) + mantissa.cast("long")
