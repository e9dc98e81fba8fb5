"""Rotation tests with hand-computed results for one aircraft's daily schedule."""

import pytest
from pyspark.sql.functions import spark_partition_id

from holdshort.operators import ordering
from holdshort.rotation.legs import Rotations
from tests.building import make_leg, with_flight_numbers, table
from tests.comparing import assert_rows_equal, collect_rows


def make_timed_flight(departure, arrival, delay, **overrides):
    times = {"scheduled_departure": departure, "scheduled_arrival": arrival}
    return {**times, "arrival_delay": delay, **overrides}


SINGLE_DAY_FLIGHTS = with_flight_numbers(
    [
        make_timed_flight(2400, 100, 20, **make_leg("AAA", "BBB")),
        make_timed_flight(200, 300, 35, **make_leg("BBB", "CCC")),
        make_timed_flight(400, 575, None, cancelled=1),
        make_timed_flight(700, 830, 60, **make_leg("CCC", "AAA")),
        make_timed_flight(800, 900, 50),
        make_timed_flight(2300, 30, 15, **make_leg("BBB", "DDD")),
        make_timed_flight(600, 700, 90, day=10),
        make_timed_flight(600, 700, 90, tail_number=None),
        make_timed_flight(900, 1000, 90, tail_number=None),
        make_timed_flight(1275, 1400, 90),
    ]
)


@pytest.fixture(params=[3, 100_000], ids=["sliced", "whole"])
def rotations(spark, request):
    return Rotations.of_raw(
        table(spark, "flights", [*SINGLE_DAY_FLIGHTS, SINGLE_DAY_FLIGHTS[1]]),
        crowded_rows=request.param,
    )


def test_with_inbound_adds_previous_leg_columns(rotations):
    columns = (
        "leg_number",
        "prev_arr_delay",
        "prev_status",
        "scheduled_turnaround",
        "has_inbound",
    )
    assert_rows_equal(
        rotations.with_inbound().select("flight_number", *columns),
        [
            (1, 1, None, None, None, 0),
            (2, 2, 20, "completed", 60, 1),
            (3, 3, 35, "completed", 60, 1),
            (4, 4, None, "cancelled", None, 0),
            (5, 5, 60, "completed", -30, 1),
            (6, 6, 50, "completed", 840, 1),
            (7, 1, None, None, None, 0),
            *[(number, None, None, None, None, 0) for number in (8, 9, 10)],
        ],
    )


def test_non_delayed_leg_ends_delay_chain(rotations):
    assert_rows_equal(
        rotations.delay_chains().drop("tail_number", "year", "month", "root_airline"),
        [(9, 1, "AAA", 20, 2, 35, "CCC"), (9, 4, "CCC", 60, 3, 65, "DDD")],
    )


@pytest.fixture
def fleet(spark):
    """Return flights for 50 aircraft per core, with two delayed legs per aircraft."""
    tail_numbers = [
        f"N{number}" for number in range(50 * spark.sparkContext.defaultParallelism)
    ]
    legs = [
        make_timed_flight(hhmm, hhmm + 100, 30, tail_number=tail)
        for tail in tail_numbers
        for hhmm in (600, 900)
    ]
    return table(spark, "flights", with_flight_numbers(legs))


def max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def test_partition_count_scales_with_legs_to_bound_partition_size(monkeypatch, fleet):
    expected = collect_rows(Rotations.of_raw(fleet).with_inbound())
    monkeypatch.setattr(ordering, "TASK_ROWS", 20)
    legs = Rotations.of_raw(fleet).with_inbound()
    assert_rows_equal(legs, expected)
    assert max_partition_rows(legs.filter("leg_number > 0")) < 60
