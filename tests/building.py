"""Test data builders that create source rows from defaults and per-row overrides."""

from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from holdshort.schema import DELAY_CAUSES

_DEFAULT_ROWS = {
    "flights": {
        "year": 2015,
        "month": 3,
        "day": 9,
        "day_of_week": 1,
        "airline": "AA",
        "flight_number": 1,
        "tail_number": "N1",
        "origin_airport": "AAA",
        "destination_airport": "BBB",
        "scheduled_departure": 800,
        "departure_time": 800,
        "departure_delay": 0,
        "taxi_out": 10,
        "wheels_off": 810,
        "scheduled_time": 60,
        "elapsed_time": 60,
        "air_time": 45,
        "distance": 300,
        "wheels_on": 855,
        "taxi_in": 5,
        "scheduled_arrival": 900,
        "arrival_time": 900,
        "arrival_delay": 0,
        "diverted": 0,
        "cancelled": 0,
        "cancellation_reason": None,
        "air_system_delay": None,
        "security_delay": None,
        "airline_delay": None,
        "late_aircraft_delay": None,
        "weather_delay": None,
    },
    "airlines": {"iata_code": "AA", "airline": "Alpha Air"},
    "airports": {
        "iata_code": "AAA",
        "airport": "Alpha Field",
        "city": "Alpha",
        "state": "AL",
        "country": "USA",
        "latitude": 40.0,
        "longitude": -80.0,
    },
    "airport_zones": {"iata_code": "AAA", "time_zone": "America/New_York"},
    "stations": {
        "usaf": "000001",
        "wban": "00001",
        "station_name": "ALPHA",
        "ctry": "US",
        "state": "AL",
        "icao": "KAAA",
        "lat": "+40.000",
        "lon": "-080.000",
        "elev_m": "+0010.0",
        "begin_date": "20000101",
        "end_date": "20201231",
    },
    "observations": {
        "station": "00000100001",
        "observed_at": "2015-03-09T08:52:00",
        "report_type": "FM-15",
        "wnd": "330,1,N,0031,1",
        "cig": "22000,5,9,N",
        "vis": "016000,1,9,9",
        "tmp": "+0061,1",
        "dew": "-0011,1",
        "slp": "10219,5",
        "aa1": "01,0000,9,5",
        "rem": "METAR KAAA 090852Z 33006KT 10SM CLR",
    },
    "flight_feed": {
        "batch_no": 1,
        "airline_code": "AA",
        "airline_name": "Alpha Air",
        "origin": "AAA",
        "destination": "BBB",
        "sched_dep_hour": 8,
        "dep_delay": 0,
        "arr_delay": 0,
        "is_delayed": 0,
        "distance": 300,
        "event_time": datetime(2015, 7, 15, 8),
    },
    "risk_requests": {
        "request_id": 1,
        "airline_code": "AA",
        "origin": "AAA",
        "destination": "BBB",
        "month": 3,
        "day_of_week": 1,
        "sched_dep_hour": 8,
        "conditions": "typical",
        "wind_speed": 3.0,
        "temp_c": 10.0,
    },
    "model_scores": {"model_step": 0, "is_delayed": 0, "probability": 0.5},
}
_ARROW_TYPE_BY_PYTHON_TYPE = {
    int: pa.int32(),
    float: pa.float64(),
    str: pa.string(),
    datetime: pa.timestamp("us"),
}
_ARROW_TYPE_BY_COLUMN = {
    "flight_number": pa.int64(),
    "request_id": pa.int64(),
    "cancellation_reason": pa.string(),
    **dict.fromkeys(DELAY_CAUSES.values(), pa.int32()),
}


def make_arrow_table(table_name: str, overrides: Iterable[dict]) -> pa.Table:
    """Build an Arrow source table with one row per dict of overrides."""
    defaults, overrides = _DEFAULT_ROWS[table_name], list(overrides)
    assert all(override.keys() <= defaults.keys() for override in overrides)
    schema = pa.schema(
        (
            column,
            _ARROW_TYPE_BY_COLUMN.get(column)
            or _ARROW_TYPE_BY_PYTHON_TYPE[type(value)],
        )
        for column, value in defaults.items()
    )
    return pa.Table.from_pylist([defaults | override for override in overrides], schema)


def table(spark: SparkSession, table_name: str, overrides: Iterable[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a Spark DataFrame."""
    arrow_table = make_arrow_table(table_name, overrides)
    return spark.createDataFrame(arrow_table)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write source tables to `data_dir` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, overrides in tables.items():
        pq.write_table(
            make_arrow_table(table_name, overrides), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def with_flight_numbers(overrides: Iterable[dict]) -> list[dict]:
    """Add a sequential flight number to each override that does not already set one."""
    return [
        {"flight_number": number, **override}
        for number, override in enumerate(overrides, start=1)
    ]


def make_leg(origin: str, destination: str, **overrides: object) -> dict:
    """Return the overrides for a flight from `origin` to `destination`."""
    return {"origin_airport": origin, "destination_airport": destination, **overrides}


def codes(*iata_codes: str) -> list[dict]:
    """Return overrides for one lookup row per IATA code."""
    return [{"iata_code": code} for code in iata_codes]
