"""Queries that run a job on source tables, write to scratch storage and return the output."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from holdshort.analytics import airports
from holdshort.curation.columns import read_flights
from holdshort.ml import features
from holdshort.ml.queries import FLIGHT_SPLIT_COLUMNS
from holdshort.plans import marts
from holdshort.session import run_in_parallel
from holdshort.sources.marts import MartStore
from holdshort.sources.scratch import new_scratch_path
from holdshort.sources.tables import read_table, read_tables
from holdshort.weather.reports import WEATHER_COLUMNS, read_hourly_weather


def inference_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six smoothed delay rates and the global default, as stored for scoring."""
    store = MartStore(spark, new_scratch_path(spark, "marts"))
    return marts.write_scoring_lookups(
        store, read_flights(spark, data_dir)
    ).history.as_table()
