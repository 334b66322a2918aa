"""Boundary-value tests for column expressions, using hand-written expected results."""

from collections.abc import Callable, Iterable
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallyworks.functions import arrays, departures, numbers, parsing, places, text
from tallyworks.functions.sql import register_sql_functions
from tallyworks.session import temporary_settings
from tests.support import create_df, collect_tuples

SESSION_CONFIGS = {
    "defaults": {},
    "legacy": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
}


@pytest.fixture(params=SESSION_CONFIGS)
def check(request, spark):
    """Check an expression against (input, expected) pairs under each session config."""

    def assert_cases(
        build_expr: Callable[[Column], Column], data_type: str, cases: Iterable[tuple]
    ) -> None:
        cases = list(cases)
        df = create_df(spark, [case[:1] for case in cases], {"value": data_type})
        assert collect_tuples(df.select("value", build_expr(F.col("value")))) == cases

    with temporary_settings(spark, SESSION_CONFIGS[request.param]):
        yield assert_cases


def null_result_cases(*invalid_values: str) -> list[tuple]:
    return [(value, None) for value in (None, "", *invalid_values)]


def test_strict_int_cast_accepts_only_sign_and_digits_in_range(check):
    valid = [("007", 7), ("+5", 5), ("-2147483648", -(2**31))]
    invalid = null_result_cases(" 5", "5 ", "5\n", "1.0", "1e3", "2147483648", "+", "٣")
    check(lambda col: parsing.strict_cast(col, "int"), "string", valid + invalid)


def test_strict_float_cast_accepts_only_decimal_numbers(check):
    valid = [("1.5", 1.5), (".5", 0.5), ("2.", 2.0), ("-1E2", -100.0)]
    invalid = null_result_cases("NaN", "Infinity", "1d", "0x10", ".", "1e", "3 min")
    check(lambda col: parsing.strict_cast(col, "float"), "string", valid + invalid)


def test_strict_boolean_cast_accepts_only_true_or_false_ignoring_case(check):
    cases = [
        ("TRUE", True),
        ("False", False),
        *null_result_cases("Y", "1", "t", " true"),
    ]
    check(lambda col: parsing.strict_cast(col, "boolean"), "string", cases)


def test_us_date_parses_strictly(check):
    valid = [("02/29/2016", date(2016, 2, 29)), ("12/31/9999", date(9999, 12, 31))]
    invalid = null_result_cases(
        "02/29/2018", "00/10/2018", "1/2/2018", "01/02/18", "01/02/2018 ", "01-02-20"
    )
    check(parsing.us_date, "string", valid + invalid)


def test_us_timestamp_parses_12_hour_times_without_time_zone(check):
    valid = [
        ("01/11/2002 12:00:00 AM", datetime(2002, 1, 11, 0, 0, 0)),
        ("01/11/2002 12:59:59 pm", datetime(2002, 1, 11, 12, 59, 59)),
        ("01/11/2002 11:01:02 PM", datetime(2002, 1, 11, 23, 1, 2)),
        # This time falls in the daylight saving gap in America/Los_Angeles.
        ("03/11/2018 02:30:00 AM", datetime(2018, 3, 11, 2, 30, 0)),
    ]
    invalid_times = (
        "00:10:00 AM",
        "13:10:00 PM",
        "01:60:00 AM",
        "01:10:00",
        "1:10:00 AM",
    )
    check(
        parsing.us_timestamp,
        "string",
        valid + null_result_cases(*(f"01/11/2002 {t}" for t in invalid_times)),
    )


def test_flight_dates_are_validated_field_by_field(check):
    valid = [(value, True) for value in ("01010000", "12312359", "02310000")]
    invalid_dates = (
        "00010000",
        "13010000",
        "01000000",
        "01320000",
        "01012400",
        "01010060",
        "010100000",
    )
    check(
        departures.is_valid_flight_date,
        "string",
        valid + [(value, False) for value in invalid_dates],
    )


def test_readable_flight_date_matches_in_python_and_sql(spark, check):
    cases = [
        ("11230745", "11/23 07:45"),
        ("abcdefghi", "ab/cd ef:gh"),
        *null_result_cases("1123074"),
    ]
    register_sql_functions(spark)
    check(departures.readable_flight_date, "string", cases)
    check(lambda _: expr("readable_flight_date(value)"), "string", cases)


def test_cubed_matches_in_python_and_sql_and_returns_null_on_overflow(spark, check):
    cases = [
        (3, 27),
        (2097151, 2097151**3),
        (2097152, None),
        (-2097152, -(2**63)),
        (None, None),
    ]
    register_sql_functions(spark)
    check(numbers.cubed, "bigint", cases)
    check(lambda _: expr("cubed(value)"), "bigint", cases)


def test_report_band_bounds_are_exclusive(check):
    delays_by_band = {
        "No Delays": (None, -1, 0, 60, 120, 360),
        "Tolerable Delays": (1, 59),
        "Short Delays": (61, 119),
        "Long Delays ": (121, 359),
        "Very Long Delays": (361,),
    }
    check(
        departures.report_band,
        "int",
        [(delay, band) for band in delays_by_band for delay in delays_by_band[band]],
    )


def test_gapless_band_upper_bounds_are_inclusive(check):
    cases = [
        (None, "unknown"),
        (0, "none"),
        (60, "tolerable"),
        (120, "short"),
        (360, "long"),
    ]
    check(departures.gapless_band, "int", cases)


def test_flight_status_treats_null_delay_as_delayed(check):
    check(
        departures.flight_status,
        "int",
        [(10, "On-time"), (11, "Delayed"), (None, "Delayed")],
    )


def test_fahrenheit_truncates_toward_zero_and_cannot_overflow(check):
    cases = [
        ([-1, 37, None, 2**31 - 1], [31, 98, None, 3865470596]),
        ([], []),
        (None, None),
    ]
    check(arrays.all_to_fahrenheit, "array<int>", cases)


def test_array_functions_follow_sql_null_semantics(check):
    series = [[38, None, 40], [1, None], [39, 39], []]
    check(arrays.total, "array<int>", zip(series, [None, None, 78, 0]))
    check(
        lambda col: arrays.holds(col, 38),
        "array<int>",
        zip(series, [True, None, False, False]),
    )
    check(
        lambda col: arrays.filter_above(col, 38),
        "array<int>",
        zip(series, [[40], [], [39, 39], []]),
    )


def test_longest_run_resets_on_null_or_non_matching_element(check):
    cases = [([1, 1, None, 1, 1, 1, 0, 1], 3), ([0], 0), ([], 0), (None, None)]
    check(
        lambda col: arrays.longest_run(col, lambda value: value > 0),
        "array<int>",
        cases,
    )


def test_tokenization_and_truncation_use_unicode_code_points(check):
    check(text.words, "string", [("l'eau 2nd café", ["l", "eau", "nd", "café"])])
    cases = [("🚒" * 5, "🚒" * 5), ("🚒" * 6, "🚒🚒...")]
    check(lambda col: text.truncate_text(col, 5), "string", cases)


def test_is_location_rejects_out_of_range_coordinates_and_origin(check):
    cases = [("(-90, 180.0)", True), ("(0.0, -0)", False), ("(90.1, 0)", False)]
    check(
        places.is_location,
        "string",
        cases + null_result_cases("unknown", "(1,2)", "(1e1, 2)", "(1, 2) "),
    )


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1] * 199 + [2], "1.01"),
        ([-1] * 199 + [-2], "-1.01"),
        ([100] * 199 + [99], None),
        ([], None),
    ],
)
def test_decimal_mean_rounds_half_away_from_zero(spark, values, mean):
    df = create_df(spark, [(value,) for value in values], {"value": "int"})
    actual = df.agg(numbers.decimal_mean(F.col("value"), "decimal(4,2)")).first()[0]
    assert actual == (mean and Decimal(mean))
