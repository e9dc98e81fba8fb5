"""Edge-case tests for the column expression helpers."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from holdshort.functions import bands, clock, geo, statistics, text
from holdshort.sources.tables import create_small_dataframe
from tests.comparing import collect_rows


def assert_rule_cases(spark, schema, expr, cases):
    """Assert that a column expression maps each input in `cases` to its expected value."""
    inputs = [
        case_input if isinstance(case_input, tuple) else (case_input,)
        for case_input in cases
    ]
    results = [
        value
        for (value,) in collect_rows(
            create_small_dataframe(spark, inputs, schema).select(expr)
        )
    ]
    assert dict(zip(cases, results, strict=True)) == cases


def test_minute_of_day_converts_hhmm_to_minutes(spark):
    valid_cases = {0: 0, 59: 59, 1435: 875, 2359: 1439, 2400: 0}
    invalid_cases = dict.fromkeys([60, 1260, 2401, -5, None])
    assert_rule_cases(
        spark, "hhmm int", clock.minute_of_day("hhmm"), valid_cases | invalid_cases
    )


def test_calendar_date_returns_null_for_invalid_dates(spark):
    valid_cases = {
        parts: date(*parts) for parts in [(2015, 12, 31), (2016, 2, 29), (2000, 2, 29)]
    }
    invalid_dates = [(2015, 2, 29), (1900, 2, 29), (2015, 4, 31), (2015, 13, 1)]
    invalid_dates += [(0, 1, 1), (10000, 1, 1)]
    expr = clock.calendar_date("y", "m", "d")
    assert_rule_cases(
        spark, "y int, m int, d int", expr, valid_cases | dict.fromkeys(invalid_dates)
    )


def test_utc_timestamp_requires_exact_format_and_valid_time(spark):
    malformed = [
        "2015-03-09 14:52:00",
        "2015-03-09T14:52:00\n",
        "2015-3-9T14:52:00",
        "2015-02-30T14:52:00",
        "2015-03-09T24:00:00",
        "2015-03-09T14:52:60",
        "",
    ]
    cases = {
        "2015-03-09T14:52:00": datetime(2015, 3, 9, 14, 52),
        **dict.fromkeys(malformed),
    }
    assert_rule_cases(spark, "written string", clock.utc_timestamp("written"), cases)


def test_local_hour_in_utc_handles_daylight_saving_time(spark):
    cases = {
        (date(2015, 1, 15), 8, "America/New_York"): datetime(2015, 1, 15, 13),
        (date(2015, 7, 15), 23, "America/New_York"): datetime(2015, 7, 16, 3),
        (date(2015, 3, 8), 2, "America/New_York"): datetime(2015, 3, 8, 7),
        (date(2015, 11, 1), 1, "America/New_York"): datetime(2015, 11, 1, 5),
        (date(2015, 1, 15), 8, "Asia/Kolkata"): datetime(2015, 1, 15, 2),
        (date(2015, 1, 15), 8, None): None,
    }
    assert_rule_cases(
        spark, "d date, h int, z string", clock.local_hour_in_utc("d", "h", "z"), cases
    )


def test_band_lower_bounds_are_inclusive(spark):
    cases = {-1: "early", 0: "it's fine", 14: "it's fine", 15: "late", None: None}
    assert_rule_cases(
        spark, "x int", bands.band("x", (0, 15), ("early", "it's fine", "late")), cases
    )


def test_parse_numeric_field_accepts_only_digits_with_optional_sign(spark):
    valid_cases = {
        "1,0031,9": 31,
        "1,-0011": -11,
        "1,+7": 7,
        "1,-9999": -9999,
        f"1,1{'0' * 25}": 1e25,
    }
    missing = ["1,9999", "1,+09999", "1", "1,", "", None]
    invalid_fields = [" 7", "7 ", "7\n", "\x7f7", "1.5", "1e3", "7d", "+", "٣", "--7"]
    malformed = [f"1,{field}" for field in invalid_fields]
    cases = valid_cases | dict.fromkeys(missing + malformed)
    assert_rule_cases(
        spark, "packed string", text.parse_numeric_field("packed", 2, 9999), cases
    )


def test_parse_decimal_is_stricter_than_cast(spark):
    cases = {
        " -083.321 ": -83.321,
        "+4": 4,
        **dict.fromkeys(["4e1", "NaN", "4d", "", "N/A"]),
    }
    assert_rule_cases(spark, "written string", text.parse_decimal("written"), cases)


def test_great_circle_distance_handles_date_line_antipodes_and_pole(spark):
    expr = F.round(geo.great_circle_km("a", "b", "c", "d"))
    cases = {(0, 179.5, 0, -179.5): 111, (10, 20, -10, -160): 20015, (90, 0, 90, 77): 0}
    assert_rule_cases(spark, "a double, b double, c double, d double", expr, cases)


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 6), (2, 4), (3, 2)], -1),
        ([(1, 5), (2, 5), (None, 9)], None),
        ([(1, 2)], None),
    ],
)
def test_correlation_is_null_for_zero_variance(spark, pairs, expected):
    result_df = create_small_dataframe(spark, pairs, "a int, b int").agg(
        statistics.correlation("a", "b")
    )
    assert result_df.first()[0] == pytest.approx(expected)
