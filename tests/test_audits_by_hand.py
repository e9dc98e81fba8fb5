"""Test audits on synthetic flights with hand-computed results: boundaries, nulls, ties and types."""

import pytest

from holdshort.quality import queries as quality
from tests.building import codes, make_leg, with_flight_numbers, write_tables
from tests.comparing import assert_rows_equal, format_column_types


@pytest.fixture
def audit(spark, tmp_path):
    def run_audit(query, flights, airports=codes("AAA", "BBB"), airlines=codes("AA")):
        tables = {"flights": flights, "airports": airports, "airlines": airlines}
        return query(spark, write_tables(tmp_path, **tables))

    return run_audit


def test_raw_audit_counts_flight_in_every_matching_finding(audit):
    flights = with_flight_numbers(
        [
            {"departure_delay": -1},
            {"departure_delay": 15},
            {"departure_delay": 16},
            {"cancelled": 1, "arrival_delay": None},
            {
                "cancelled": 1,
                "arrival_delay": None,
                "departure_delay": None,
                "tail_number": None,
            },
            make_leg("10397", "AAA", diverted=1),
            make_leg("aaa", "BBB"),
            make_leg("BBB", "AAA"),
        ]
    )
    flights += [flights[0], flights[0] | {"tail_number": "N2"}]
    findings_df = audit(
        quality.raw_quality_audit,
        flights,
        [{}, {"iata_code": "BBB", "longitude": None}],
    )
    expected = {
        "total": 10,
        "exact_duplicates": 1,
        "key_collisions": 2,
        "non_iata_origin": 1,
        "unmatched_origin": 2,
        "origin_without_coordinates": 1,
        "cancelled": 2,
        "diverted": 1,
        "cancelled_after_pushback": 1,
        "null_tail_number": 1,
        "null_arrival_delay": 2,
        "departed_early": 3,
        "departed_on_time": 5,
        "departed_late": 1,
    }
    assert_rows_equal(
        findings_df,
        [(finding, count, 10 * count) for finding, count in expected.items()],
    )
    assert format_column_types(findings_df) == "string bigint double"


def test_empty_input_returns_all_findings_with_null_percentage(audit):
    assert_rows_equal(
        audit(quality.raw_quality_audit, []).drop("finding"), [(0, None)] * 14
    )


def test_null_profile_breaks_ties_by_name_and_treats_empty_string_as_non_null(audit):
    profile_df = audit(
        quality.null_profile, [{"cancellation_reason": ""}, {"air_time": None}]
    )
    all_null_causes = ["air_system", "airline", "late_aircraft", "security", "weather"]
    expected = [(f"{cause}_delay", 2, 100) for cause in all_null_causes]
    expected += [("air_time", 1, 50), ("cancellation_reason", 1, 50), ("airline", 0, 0)]
    assert_rows_equal(
        profile_df.filter("position <= 8"),
        [(*row, n) for n, row in enumerate(expected, 1)],
    )
    assert (
        profile_df.count() == 31
        and format_column_types(profile_df) == "string bigint double int"
    )


def test_structural_nulls_are_grouped_by_first_matching_outcome(audit):
    flights = [
        {
            "cancelled": 1,
            "diverted": 1,
            "departure_delay": None,
            "cancellation_reason": "Z",
        },
        {"diverted": 1, "arrival_delay": 99, "air_time": None},
        {"arrival_delay": None},
        {"arrival_delay": 15, "air_system_delay": 0, "weather_delay": 15},
        *[{"arrival_delay": 14}] * 2,
    ]
    assert_rows_equal(
        audit(quality.structural_nulls, flights),
        [
            ("cancelled", 1, 1, 0, 0, 1, 0, 0, 0, 0, 0),
            ("diverted", 1, 0, 0, 1, 0, 0, 0, 0, 0, 0),
            ("unknown", 1, 0, 1, 0, 0, 0, 0, 0, 0, 0),
            ("late", 1, 0, 0, 0, 0, 1, 0, 0, 0, 1),
            ("on_time", 2, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_key_collisions_distinguish_duplicates_from_conflicts_and_match_keys_exactly(
    audit,
):
    flights = [
        {},
        {},
        {"airline": "aa"},
        {"origin_airport": "AAA "},
        *({"flight_number": 2, "tail_number": tail} for tail in (None, None, "N2")),
        *(
            {"flight_number": 3, "scheduled_departure": midnight}
            for midnight in (0, 2400)
        ),
    ]
    collisions_df = audit(quality.key_collisions, flights)
    actual_df = collisions_df.select(
        "flight_number", "copies", "versions", "conflicting"
    )
    assert_rows_equal(actual_df, [(1, 2, 1, False), (2, 3, 2, True)])
    assert (
        format_column_types(collisions_df)
        == "int int int string bigint string int bigint bigint boolean"
    )


def test_code_format_audit_counts_code_points_and_aggregates_across_years(audit):
    flights = [
        {},
        {"year": 2016},
        make_leg("ÅÅÅ", "BBB"),
        make_leg("AAA ", "BBB"),
        make_leg("10397", "BBB", month=10),
    ]
    formats_df = audit(quality.code_format_by_month, flights)
    assert_rows_equal(formats_df, [(3, 4, 3, 1, 2, 50), (10, 1, 0, 1, 1, 100)])
    assert format_column_types(formats_df) == "int bigint bigint bigint bigint double"


def test_referential_integrity_reports_unmatched_and_unused_keys(audit):
    flights = [{}, *[make_leg("XXX", "BBB", airline="aa")] * 2, make_leg("AAA", "XXX")]
    airports = [
        {"latitude": None},
        *codes("BBB"),
        {"iata_code": "CCC", "longitude": None},
    ]
    assert_rows_equal(
        audit(quality.referential_integrity, flights, airports, codes("AA", "ZZ")),
        [
            ("unknown_airline", "aa", 2),
            ("unused_airline", "ZZ", 0),
            ("unknown_origin", "XXX", 2),
            ("unknown_destination", "XXX", 1),
            ("unused_airport", "CCC", 0),
            ("no_coordinates", "AAA", 2),
            ("no_coordinates", "CCC", 0),
        ],
    )


def test_numeric_profile_requires_two_values_for_stddev_and_one_for_mean(audit):
    flights = [
        {
            "departure_delay": departure_delay,
            "arrival_delay": arrival_delay,
            "air_time": None,
        }
        for departure_delay, arrival_delay in (
            (-4, 7),
            (2, None),
            (8, None),
            (None, None),
        )
    ]
    profile_df = audit(quality.numeric_profile, flights)
    assert_rows_equal(
        profile_df.filter("known < 4 OR column_name = 'distance'"),
        [
            ("departure_delay", 3, 2, 6, -4, 8),
            ("arrival_delay", 1, 7, None, 7, 7),
            ("air_time", 0, None, None, None, None),
            ("distance", 4, 300, 0, 300, 300),
        ],
    )
    assert format_column_types(profile_df) == "string bigint double double int int"


def test_clock_range_audit_flags_values_just_out_of_range(audit):
    times = (None, -61, -1, 0, 59, 60, 2400, 2401, 2460)
    flights = [{"departure_time": time, "arrival_time": None} for time in times]
    assert_rows_equal(
        audit(quality.clock_range_audit, flights),
        [
            ("departure_time", 1, -61, 2460, 4, 2, 1),
            ("arrival_time", 9, None, None, 0, 0, 0),
            ("scheduled_departure", 0, 800, 800, 0, 0, 0),
            ("scheduled_arrival", 0, 900, 900, 0, 0, 0),
        ],
    )


def test_cardinality_counts_null_once_and_does_not_normalise_strings(audit):
    tail_numbers = (None, None, "N1", "N1", "n1", "N1 ", "é", "é")
    cardinality_df = audit(
        quality.column_cardinality, [{"tail_number": tail} for tail in tail_numbers]
    )
    constant_columns = (
        "airline",
        "origin_airport",
        "destination_airport",
        "month",
        "day_of_week",
    )
    expected = [("tail_number", 6, True), ("cancellation_reason", 1, True)]
    assert_rows_equal(
        cardinality_df, [*expected, *((name, 1, False) for name in constant_columns)]
    )


def test_extreme_delays_keep_duplicates_and_sort_null_arrival_delays_last(audit):
    flights = [
        {"departure_delay": None, "arrival_delay": 9999},
        {"departure_delay": 2000, "arrival_delay": None, "cancelled": 1},
        *[{"departure_delay": 2000, "arrival_delay": 1990}] * 2,
        *({"departure_delay": 5, "day": day} for day in range(12, 0, -1)),
    ]
    top_delays_df = audit(quality.extreme_delays, flights).select(
        "position", "day", "arrival_delay"
    )
    longest_delays = [(1, 9, 1990), (2, 9, 1990), (3, 9, None)]
    assert_rows_equal(
        top_delays_df, [*longest_delays, *((3 + day, day, 0) for day in range(1, 8))]
    )
