"""Test curation on a small flight network with one instance of each data quality defect."""

import json
from pathlib import Path

import pytest
from holdshort.curation import queries
from holdshort.curation.columns import standardise
from holdshort.errors import ValidationError
from holdshort.sources.tables import read_table, write_table
from tests.building import codes, make_leg, table, write_tables
from tests.comparing import assert_rows_equal

NETWORK_FLIGHTS = [make_leg("AAA", "BBB"), make_leg("AAA", "CCC", distance=700)] * 11
OCTOBER_FLIGHTS = [
    make_leg("10001", "10002", month=10),
    make_leg("10001", "10003", month=10, distance=700),
]


def write_raw_tables(path: Path, flights: list[dict]) -> str:
    lookups = {"airlines": codes("AA"), "airports": codes("AAA", "BBB", "CCC")}
    return write_tables(path / "raw", flights=flights, **lookups)


@pytest.mark.parametrize(
    "job", [queries.flights_deduplicate, queries.curate_row_ledger]
)
def test_job_fails_when_duplicates_remain(spark, tmp_path, monkeypatch, job):
    monkeypatch.setattr("holdshort.curation.flights.first_per_key", lambda df, _key: df)
    with pytest.raises(ValidationError, match="2 rows instead of 1|stage deduplicated"):
        job(spark, write_raw_tables(tmp_path, [{}, {}]))


def test_standardise_preserves_structural_nulls(spark):
    flights = [
        {"arrival_delay": 14, "weather_delay": 14},
        {"arrival_delay": 15, "weather_delay": 15},
        {"arrival_delay": None},
        {"diverted": 1, "arrival_delay": 200},
        {"cancelled": 1, "diverted": 1, "cancellation_reason": "B"},
    ]
    columns = ["status", "is_delayed", "delay_category", "delay_weather", "delay_nas"]
    outcomes_df = standardise(table(spark, "flights", flights)).select(
        *columns, "cancellation_reason"
    )
    assert_rows_equal(
        outcomes_df,
        [
            ("completed", 0, "on_time", None, None, None),
            ("completed", 1, "15-30 min", 15, 0, None),
            ("completed", None, None, None, None, None),
            ("diverted", None, None, None, None, None),
            ("cancelled", None, None, None, None, "Weather"),
        ],
    )
