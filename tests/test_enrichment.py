"""Test weather enrichment in monthly batches, which must match a single full-table join."""

import pytest

from holdshort.curation.columns import standardise
from holdshort.schema import PERIOD_COLUMNS
from holdshort.session import session_setting
from holdshort.sources.tables import read_table, write_table
from holdshort.weather import joins
from holdshort.weather.reports import read_hourly_weather
from tests.building import with_flight_numbers, table, write_tables

NEW_YEARS_EVE = {"month": 12, "day": 31, "scheduled_departure": 2300}
FLIGHTS = [{}, {"year": 2016}, NEW_YEARS_EVE, {"year": None}, {"month": None}]
WEATHER_HOURS = ["2015-03-09T08", "2015-03-09T12", "2016-03-09T08", "2016-01-01T04"]


def write_curated_tables(spark, path, flights):
    observations = [{"observed_at": f"{hour}:52:00"} for hour in WEATHER_HOURS]
    lookups = dict.fromkeys(("airports", "stations", "airport_zones"), [{}])
    curated_dir = write_tables(path / "curated", observations=observations, **lookups)
    write_table(
        standardise(table(spark, "flights", with_flight_numbers(flights))),
        curated_dir,
        "flights",
        PERIOD_COLUMNS,
    )
    return curated_dir


def test_weather_join_uses_broadcast_without_shuffling_flights(spark, tmp_path, capsys):
    curated_dir = write_curated_tables(spark, tmp_path, FLIGHTS)
    join_inputs = read_table(spark, curated_dir, "flights"), read_hourly_weather(
        spark, curated_dir
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        (march_batch,) = joins.build_monthly_batches(*join_inputs)[3]
        joins.with_weather(*march_batch).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
