"""Standalone weather transformations and reports that run on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.curation.columns import read_flights
from holdshort.schema import SOURCE_KEY_ALIASES
from holdshort.sources.drifting_csv import parse_lines_by_header
from holdshort.sources.marts import MartStore
from holdshort.sources.scratch import materialize, new_scratch_path
from holdshort.sources.tables import read_table
from holdshort.weather import reports
from holdshort.weather.joins import with_local_weather


def station_files_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw station files into one table, handling schema drift between files."""
    return parse_lines_by_header(
        read_table(spark, data_dir, "station_files"), reports.FILE_COLUMNS
    )


def observations_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse routine reports into typed measurements."""
    parsed = reports.with_measurements(
        reports.filter_routine_reports(reports.read_observations(spark, data_dir))
    )
    return parsed.select(
        "station", "observed_at", "obs_ts", *reports.PACKED_FIELDS, "plausible"
    )


def weather_phenomena(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the weather phenomena mentioned in each routine report's free text."""
    flagged = reports.with_phenomena(
        reports.filter_routine_reports(reports.read_observations(spark, data_dir))
    )
    return flagged.select("station", "observed_at", *reports.PHENOMENA)


def weather_text_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampled METAR texts with their extracted flags, for manual review of the rules."""
    sample = reports.sample_metar_texts(reports.read_observations(spark, data_dir))
    return reports.with_phenomena(sample, text="metar_text")


def station_report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data quality metrics for each station's reports."""
    return reports.summarize_station_quality(reports.read_observations(spark, data_dir))


def airport_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one weather row per airport and hour."""
    return reports.read_hourly_weather(spark, data_dir)


def weather_local_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight to the weather at its scheduled departure hour, adjusted for time zone."""
    flights = with_local_weather(
        read_flights(spark, data_dir),
        materialize(reports.read_hourly_weather(spark, data_dir), "hourly-weather"),
        read_table(spark, data_dir, "airport_zones"),
    )
    return flights.selectExpr(*SOURCE_KEY_ALIASES, "utc_hour", *reports.WEATHER_COLUMNS)
