from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from carewalk.functions import dates, numbers, text
from tests.support.datasets import INT_MAX, timestamp_at_day


@pytest.fixture
def evaluate(frame):
    def apply_to_values(function, values, data_type="string"):
        result_df = frame([[value] for value in values], f"x {data_type}").select(
            function(col("x"))
        )
        return [row[0] for row in result_df.collect()]

    return apply_to_values


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.unquoted,
            {'"a"': "a", '""': "", 'O""Neil': "ONeil", " a ": " a ", None: None},
        ),
        (text.has_unpaired_quote, {'"a': True, '"a"': False, '"é""': True, None: None}),
        (
            text.length_or_null,
            {"abc": 3, " ": 1, "é\U0001f3e5": 2, "": None, None: None},
        ),
        (
            text.is_provider_id,
            {"0123456789": True, "0123456789\n": False, "1": False, None: False},
        ),
        (text.is_state_code, {"XA": True, "xa": False, "XAB": False, "ÄB": False}),
        (
            numbers.parse_int,
            {"+7": 7, "-0003": -3, str(INT_MAX): INT_MAX, str(INT_MAX + 1): None},
        ),
        (
            numbers.parse_int,
            dict.fromkeys([" 4", "4 ", "1.0", "1e3", "-", "", "٣", None]),
        ),
    ],
)
def test_text_functions(evaluate, function, cases):
    assert evaluate(function, cases) == list(cases.values())


def test_display_name_keeps_spaces_for_empty_parts_and_propagates_nulls(evaluate):
    def build_display_name(middle_name):
        return text.display_name(lit("zoë"), middle_name, lit("Straße"))

    assert evaluate(build_display_name, ["q", "", None]) == [
        "ZOË Q STRASSE",
        "ZOË  STRASSE",
        None,
    ]


def test_score_key_ignores_noise_beyond_ten_digits_even_at_a_power_of_ten(evaluate):
    keys = evaluate(
        numbers.score_key, [0.1 + 0.2, 0.3, 0.00099999999999999, 0.001], "double"
    )
    assert keys[0] == keys[1] > keys[2] == keys[3]


def test_score_key_preserves_order_of_distinct_scores(evaluate):
    scores = [
        1e-200,
        1.000000001e-12,
        1.000000002e-12,
        9.999999999e-5,
        1e-4,
        0.5,
        1.0,
        12345.0,
    ]
    keys = evaluate(numbers.score_key, scores, "double")
    assert keys == sorted(set(keys))


def test_period_start_uses_utc_regardless_of_session_time_zone(spark, evaluate):
    timestamps = [
        timestamp_at_day(0.999),
        timestamp_at_day(1),
        timestamp_at_day(89.999),
        timestamp_at_day(90),
    ]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        weeks = evaluate(
            lambda x: dates.period_start(x, "week"), timestamps[:2], "timestamp"
        )
        quarters = evaluate(
            lambda x: dates.period_start(x, "quarter"), timestamps[2:], "timestamp"
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert weeks == [date(2022, 12, 26), date(2023, 1, 2)]
    assert quarters == [date(2023, 1, 1), date(2023, 4, 1)]
