"""Queries that run individual curation steps on a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession
from holdshort.curation.columns import CAUSE_COLUMNS, CLOCK_MINUTES, read_flights
from holdshort.curation.flights import read_curation, write_deduplicated
from holdshort.schema import SOURCE_KEY_ALIASES
from holdshort.sources.scratch import new_scratch_path
from holdshort.sources.tables import read_table


def flights_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate source flights and validate the result against the distinct key count."""
    raw = read_table(spark, data_dir, "flights")
    return write_deduplicated(raw, new_scratch_path(spark, "deduplicated"))


def flight_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's status, delay flags and delay causes."""
    return read_flights(spark, data_dir).selectExpr(
        *SOURCE_KEY_ALIASES,
        "status",
        "cancelled_after_pushback",
        "cancellation_reason",
        "is_delayed",
        "is_delayed_dep",
        "delay_category",
        *CAUSE_COLUMNS,
    )


def flight_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's date, clock times in minutes, and calendar and route dimensions."""
    return read_flights(spark, data_dir).selectExpr(
        *SOURCE_KEY_ALIASES,
        "flight_date",
        *CLOCK_MINUTES,
        "sched_dep_hour",
        "time_of_day",
        "season",
        "is_weekend",
        "route",
    )


def curate_row_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows dropped at each curation stage."""
    curation = read_curation(spark, data_dir)
    return curation.ledger(curation.flights.count(), curation.quarantine()).table(spark)


def curate_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined flights with rejection reasons, for reporting to the data provider."""
    return read_curation(spark, data_dir).quarantine()


def curated_month_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly data quality metrics before and after curation."""
    return read_curation(spark, data_dir).month_health()
