"""Standard column names and derived columns for all analyses. Row counts are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdshort.functions import clock
from holdshort.functions.bands import band, decode
from holdshort.schema import (
    CANCELLATION_REASONS,
    DELAY_BUCKETS,
    DELAY_CAUSES,
    DELAY_BUCKET_EDGES,
    DELAY_THRESHOLD_MINUTES,
    COLUMN_RENAMES,
)
from holdshort.sources.tables import read_table

# Maps each minutes-since-midnight column to its HHMM source column.
CLOCK_MINUTES = {
    "sched_dep_min": "scheduled_departure",
    "actual_dep_min": "departure_time",
    "sched_arr_min": "scheduled_arrival",
    "actual_arr_min": "arrival_time",
}
CAUSE_COLUMNS = tuple(f"delay_{cause}" for cause in DELAY_CAUSES)


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and standardise the source flights table without filtering any rows."""
    return standardise(read_table(spark, data_dir, "flights"))


def standardise(
    raw: DataFrame, threshold_minutes: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Rename the source columns and add the outcome and calendar columns.

    Spark prunes any derived columns that are not used downstream.
    """
    return with_calendar(with_outcome(rename_columns(raw), threshold_minutes))


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename the source columns to their curated names."""
    return raw.toDF(*[COLUMN_RENAMES.get(name, name) for name in raw.columns])


def with_outcome(
    flights: DataFrame, threshold_minutes: int = DELAY_THRESHOLD_MINUTES
) -> DataFrame:
    """Add status, delay flags and delay causes, preserving meaningful nulls.

    Delay flags are null for cancelled and diverted flights. Delay cause minutes are populated
    only for delayed flights, where a missing value defaults to 0.
    """
    is_completed = "NOT (cancelled <=> 1 OR diverted <=> 1)"
    is_delayed = f"{is_completed} AND arr_delay >= {threshold_minutes}"
    return flights.withColumns(
        {
            "status": expr(
                "CASE 1 WHEN cancelled THEN 'cancelled' WHEN diverted THEN 'diverted'"
                " ELSE 'completed' END"
            ),
            "cancelled_after_pushback": expr(
                "cancelled <=> 1 AND dep_delay IS NOT NULL"
            ),
            "cancellation_reason": decode("cancellation_reason", CANCELLATION_REASONS),
            "is_delayed": expr(
                f"if({is_completed}, int(arr_delay >= {threshold_minutes}), NULL)"
            ),
            "is_delayed_dep": expr(
                f"if({is_completed}, int(dep_delay >= {threshold_minutes}), NULL)"
            ),
            "delay_category": band(
                f"if({is_completed}, arr_delay, NULL)",
                DELAY_BUCKET_EDGES,
                DELAY_BUCKETS,
            ),
            **{
                f"delay_{cause}": expr(
                    f"if({is_delayed}, ifnull({source_col}, 0), NULL)"
                )
                for cause, source_col in DELAY_CAUSES.items()
            },
        }
    )


def with_calendar(flights: DataFrame) -> DataFrame:
    """Add the flight date, times in minutes since midnight, and calendar and route dimensions."""
    flights_with_times = flights.withColumns(
        {
            "flight_date": clock.calendar_date("year", "month", "day"),
            **{name: clock.minute_of_day(hhmm) for name, hhmm in CLOCK_MINUTES.items()},
            "sched_dep_hour": clock.hour_of_day("scheduled_departure"),
            "route": expr("origin || '-' || destination"),
        }
    )
    return with_periods(flights_with_times)


def with_periods(df: DataFrame) -> DataFrame:
    """Add time of day, season and weekend, from `sched_dep_hour`, `month` and `day_of_week`."""
    return df.withColumns(
        {
            "time_of_day": clock.time_of_day("sched_dep_hour"),
            "season": clock.season("month"),
            "is_weekend": clock.is_weekend("day_of_week"),
        }
    )
