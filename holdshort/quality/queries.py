"""Data quality audit queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.operators import profiling
from holdshort.operators.sampling import sample_rows
from holdshort.quality import audits
from holdshort.schema import SOURCE_KEY
from holdshort.sources.tables import read_table, read_tables

MEASURE_COLUMNS = (
    "departure_delay",
    "arrival_delay",
    "distance",
    "air_time",
    "taxi_out",
    "taxi_in",
    "scheduled_time",
    "elapsed_time",
)
CATEGORY_COLUMNS = (
    "airline",
    "origin_airport",
    "destination_airport",
    "tail_number",
    "cancellation_reason",
    "month",
    "day_of_week",
)
DISTINCT_COUNT_COLUMNS = {
    "aircraft": ("tail_number",),
    "routes": ("origin_airport", "destination_airport"),
    "flight_keys": SOURCE_KEY,
}


def raw_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data quality issues and class balance for the raw flights in one table."""
    return audits.count_findings(*read_tables(spark, data_dir, "flights", "airports"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls in each column of the flights table."""
    return profiling.profile_nulls(read_table(spark, data_dir, "flights"))


def structural_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether flight status explains the nulls in the delay and cause columns."""
    return audits.audit_structural_nulls(read_table(spark, data_dir, "flights"))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flight keys, distinguishing exact duplicates from conflicting records."""
    return audits.key_collisions(read_table(spark, data_dir, "flights"))


def code_format_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report origin code formats by month to identify the month with a different code system."""
    return audits.audit_code_format_by_month(
        *read_tables(spark, data_dir, "flights", "airports")
    )


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between flights and each lookup table, in both directions."""
    tables = read_tables(spark, data_dir, "flights", "airlines", "airports")
    return audits.audit_referential_integrity(*tables)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the delay, duration and distance columns."""
    return profiling.profile_numeric_columns(
        read_table(spark, data_dir, "flights"), MEASURE_COLUMNS
    )


def clock_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range values in the HHMM time columns."""
    return audits.audit_clock_ranges(read_table(spark, data_dir, "flights"))


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts for the key and categorical columns."""
    return profiling.profile_cardinality(
        read_table(spark, data_dir, "flights"), CATEGORY_COLUMNS
    )


def monthly_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft, routes and flights per month; cheap enough for every load."""
    flights = read_table(spark, data_dir, "flights")
    return profiling.estimate_distinct_counts(flights, "month", DISTINCT_COUNT_COLUMNS)


def extreme_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest departure delays."""
    return audits.get_extreme_delays(read_table(spark, data_dir, "flights"))


def flight_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible 10% sample of the flights for trial runs."""
    flights = read_table(spark, data_dir, "flights")
    selected_df = flights.select(*SOURCE_KEY, "destination_airport", "arrival_delay")
    return sample_rows(selected_df, fraction=0.1, seed=42)
