"""Report tests with hand-computed results, covering ties, boundaries, empty groups and types."""

from datetime import date

import pytest

from holdshort.analytics import airlines, airports
from holdshort.analytics import queries as analytics
from holdshort.analytics.measures import MinSample
from holdshort.analytics.selection import FlightFilter, selection_kpis
from holdshort.curation.columns import standardise
from holdshort.ml.drift import monthly_drift
from holdshort.ml.evaluation import threshold_sweep
from holdshort.operators.paths import find_most_probable_paths
from holdshort.quality import audits
from holdshort.rotation import propagation
from holdshort.sources.tables import create_small_dataframe
from holdshort.weather.reports import WEATHER_COLUMNS
from tests.building import codes, make_leg, with_flight_numbers, table
from tests.comparing import assert_rows_equal, format_column_types

LATE = {"arrival_delay": 15}
ALMOST_LATE = {"arrival_delay": 14}
CANCELLED = {"cancelled": 1, "arrival_delay": None}
MIN_TWO_FLIGHTS = MinSample(flights=2, one_in=1)


@pytest.fixture
def flown(spark):
    return lambda *overrides: standardise(
        table(spark, "flights", with_flight_numbers(overrides))
    )


def test_airline_metrics_rank_ties_equally_and_leave_null_rates_unranked(spark, flown):
    flights = flown(
        LATE,
        ALMOST_LATE,
        CANCELLED,
        make_leg("BBB", "AAA", diverted=1, arrival_delay=99),
        {"airline": "BB", "arrival_delay": 40},
        {"airline": "BB", "arrival_delay": -2},
        {"airline": "CC", **LATE},
        {"airline": "DD", **CANCELLED},
    )
    mart = airlines.airline_metrics(flights, table(spark, "airlines", [{}]))
    assert_rows_equal(
        mart,
        [
            ("AA", "Alpha Air", 4, 2, 50, 0, 14.5, 14, 25, 25, 50, 300, 2, 1),
            ("BB", None, 2, 2, 50, 0, 19, -2, 0, 0, 50, 300, 1, 1),
            ("CC", None, 1, 1, 0, 0, 15, 15, 0, 0, 100, 300, 1, 3),
            ("DD", None, 1, 0, None, None, None, None, 100, 0, None, 300, 1, None),
        ],
    )
    metric_types = "double double double int double double double double"
    assert (
        format_column_types(mart)
        == f"string string bigint bigint {metric_types} bigint int"
    )


def test_peak_hour_is_earliest_worst_hour_meeting_min_sample(flown):
    def make_flights_at(hour, *outcomes):
        return [{"scheduled_departure": 100 * hour, **outcome} for outcome in outcomes]

    null_delay = {"arrival_delay": None}
    rows = [
        *make_flights_at(1, null_delay, null_delay),
        *make_flights_at(5, LATE, CANCELLED),
        *make_flights_at(7, LATE, {}),
    ]
    flights = flown(
        *rows, *make_flights_at(9, LATE, LATE, {}, {}), make_leg("BBB", "AAA")
    )
    assert_rows_equal(
        airports.peak_hours(flights, MIN_TWO_FLIGHTS), [("AAA", 7, 50, 4 / 8)]
    )


def test_worst_airports_break_ties_by_code_and_apply_min_completed_flights(
    spark, flown
):
    late_legs = [make_leg(origin, "X", **LATE) for origin in "AABBC"]
    flights = flown(*late_legs, make_leg("C", "X", **CANCELLED))
    airports_df = table(spark, "airports", codes(*"ABC"))
    rankings = airports.rank_worst_airports(
        flights, airports_df, gated=3, ungated=3, sample=MIN_TWO_FLIGHTS
    )
    gated = [("gated", 1, "A"), ("gated", 2, "B")]
    ungated = [("ungated", 1, "A"), ("ungated", 2, "B"), ("ungated", 3, "C")]
    assert_rows_equal(
        rankings.select("ranking", "position", "airport_code"), gated + ungated
    )
    assert_rows_equal(
        airports.worst_per_state(flights, airports_df, MIN_TWO_FLIGHTS),
        [("AL", "A", 2, 100)],
    )


def test_selection_kpis_apply_inclusive_date_range_and_airline_filter(flown):
    def make_flight(month, day, delay, **overrides):
        return {"month": month, "day": day, "arrival_delay": delay, **overrides}

    in_range = [
        make_flight(4, 15, 15),
        make_flight(8, 15, 3),
        make_flight(6, 1, None, cancelled=1, airline="BB"),
    ]
    flights = flown(
        *in_range,
        make_flight(4, 14, 100),
        make_flight(8, 16, 100),
        make_flight(6, 31, 82),
    )
    kpis = selection_kpis(flights, analytics.MID_YEAR)
    in_range_kpis = (3, 2, 1, 50, 50, 0, 9, 3, 100 / 3, 0)
    assert_rows_equal(
        kpis,
        [
            ("all", "", "", 6, 5, 4, 20, 80, 0, 60, 82, 100 / 6, 0),
            ("network", "", "", *in_range_kpis),
            ("airline", "AA", "", 2, 2, 1, 50, 50, 0, 9, 3, 0, 0),
            ("airline", "BB", "", 1, 0, 0, None, None, None, None, None, 100, 0),
            ("airport", "AAA", "", *in_range_kpis),
            ("route", "AAA", "BBB", *in_range_kpis),
        ],
    )
    assert format_column_types(kpis).endswith(
        "bigint double double double double int double double"
    )
    airline_kpis = selection_kpis(
        flights, FlightFilter(analytics.MID_YEAR.dates, airline_code="BB")
    )
    assert sorted(row.total_flights for row in airline_kpis.collect()) == [
        1,
        1,
        1,
        1,
        6,
    ]


def test_compare_airports_defaults_to_two_busiest_and_accepts_explicit_pair(flown):
    flights = flown(
        make_leg("C", "X", **LATE),
        make_leg("C", "X"),
        make_leg("B", "X"),
        make_leg("A", "X", **CANCELLED),
    )
    measures = [
        ("total_flights", 2, 1, None),
        ("delay_rate", 50, None, None),
        ("on_time_pct", 50, None, None),
        ("cancellation_rate", 0, 100, 100),
        ("avg_arr_delay", 7.5, None, None),
    ]
    assert_rows_equal(
        airports.compare_airports(flights),
        [("C", "A", *measure) for measure in measures],
    )
    unknown_airport_df = airports.compare_airports(flights, ("B", "?")).filter(
        "metric = 'total_flights'"
    )
    assert_rows_equal(unknown_airport_df, [("B", "?", "total_flights", 1, 0, None)])
    assert airports.compare_airports(flown({})).isEmpty()


def test_disruption_day_is_detected_at_z_score_of_exactly_three(flown):
    # The other day sets a 50% baseline, so 9 of 9 disrupted flights gives z = (9 - 4.5) / 1.5 = 3.
    tied_causes = LATE | {"weather_delay": 7, "airline_delay": 7}
    disrupted_flights = [tied_causes, *[CANCELLED] * 7, {"diverted": 1}]
    flights = flown(
        *disrupted_flights, {"day": 1, **LATE}, {"day": 1, "arrival_delay": None}
    )
    disruptions = airports.detect_disruption_days(flights, min_flights=9)
    assert_rows_equal(
        disruptions, [("AAA", date(2015, 3, 9), 9, 9, 7, 100, 50, 3, "carrier")]
    )
    assert airports.detect_disruption_days(flights, min_flights=10).isEmpty()
    assert airports.detect_disruption_days(
        flights, min_flights=1, min_z=3.001
    ).isEmpty()


def test_cluster_size_includes_airports_without_coordinates(spark):
    rows = [("A", 1.0, 0), ("B", None, 0), ("C", 2.0, 1), ("D", 3.0, None)]
    mart = create_small_dataframe(
        spark, rows, "airport_code string, lat double, cluster_id int"
    ).selectExpr(
        "*",
        "'' airport_name",
        "0d lon",
        "1L total_flights",
        "0d delay_rate",
        "'' cluster_label",
    )
    map_df = airports.cluster_map(mart).select("airport_code", "cluster_airports")
    assert_rows_equal(map_df, [("A", 2), ("C", 1)])


def test_most_probable_paths_allow_any_length_and_exclude_cycles(spark):
    cycle_edges = [(a, b, 1.0) for a, b in ("AB", "BC", "CD", "DA", "BB")]
    schema = "origin string, destination string, chance double"
    edges = create_small_dataframe(
        spark, [*cycle_edges, ("A", "D", 0.9), ("A", "C", 1.0)], schema
    )
    paths = find_most_probable_paths(
        edges, create_small_dataframe(spark, [("A",)], "origin string")
    )
    assert_rows_equal(
        paths.select("path", "chance"), [([*path], 1) for path in ("AB", "AC", "ACD")]
    )


def test_propagation_bounds_are_inclusive(flown):
    legs = flown(*[LATE] * 4, *[{}] * 4).selectExpr(
        "*",
        "array(-1, 0, 44, 45, 90, 180, 600, 601)[int(flight_number) - 1] AS scheduled_turnaround",
        "array(15, 29, 14, 30, 120, 120, -1, 60)[int(flight_number) - 1] AS prev_arr_delay",
        "if(flight_number = 1, 8, 9) AS leg_number",
        "1 AS has_inbound",
    )
    turnaround_counts = propagation.by_turnaround(legs).drop("delay_rate")
    assert_rows_equal(
        turnaround_counts,
        zip(propagation.TURNAROUND_BUCKETS, (2, 1, 1, 2), strict=True),
    )
    assert_rows_equal(
        propagation.by_inbound_delay(legs, 2), [(3, 2, 100, 50, 50), (6, 2, 0, 50, -50)]
    )
    assert_rows_equal(propagation.by_leg(legs), [(8, 1, 100, 15)])


def test_threshold_sweep_is_inclusive_and_breaks_ties_by_lowest_threshold(spark):
    scores = [{"is_delayed": 1, "probability": 0.35}, {"probability": 0.25}]
    sweep = threshold_sweep(
        table(spark, "model_scores", scores), "model_step", (25, 30, 35, 40)
    )
    assert_rows_equal(
        sweep.select("threshold_pct", "tp", "fp", "f1", "is_best"),
        [
            (25, 1, 1, 2 / 3, False),
            (30, 1, 0, 1, True),
            (35, 1, 0, 1, False),
            (40, 0, 0, 0, False),
        ],
    )


def test_audit_separates_duplicates_from_key_collisions_and_counts_15_minutes_as_on_time(
    spark,
):
    departures = [{"departure_delay": minutes} for minutes in (-1, 0, 15, 16, 16)]
    findings = audits.count_findings(
        table(spark, "flights", departures), table(spark, "airports", [{}])
    )
    assert dict(findings.filter("affected > 0").drop("pct").collect()) == {
        "total": 5,
        "departed_early": 1,
        "departed_on_time": 2,
        "departed_late": 2,
        "exact_duplicates": 1,
        "key_collisions": 4,
    }


def test_drift_is_flagged_only_above_threshold(spark):
    values_by_month = {
        1: [*range(10)],
        10: [*range(1, 11)],
        11: [n + 4e-7 for n in range(10)],
        12: [2, 9],
    }
    rows = [
        (month, float(value))
        for month, values in values_by_month.items()
        for value in values
    ]
    features_df = create_small_dataframe(spark, rows, "month int, x double")
    features_df = features_df.selectExpr(
        "*", "if(month < 10, 'train', 'test') AS split"
    )
    assert_rows_equal(
        monthly_drift(features_df, ["x"]),
        [
            (10, "x", 10, 10, 4.5, 5.5, 0.1, False),
            (11, "x", 10, 10, 4.5, 4.5 + 4e-7, 0, False),
            (12, "x", 10, 2, 4.5, 5.5, 0.4, True),
        ],
    )
    assert monthly_drift(features_df.filter("month > 1"), ["x"]).isEmpty()
