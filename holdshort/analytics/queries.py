"""Mart and report queries. Each reads all source flights unless documented as using curated data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdshort.analytics import airlines, airports, dashboard, selection, views
from holdshort.analytics.measures import AIRPORT_SAMPLE, aggregate_performance
from holdshort.analytics.selection import FlightFilter
from holdshort.curation.columns import read_flights, standardise
from holdshort.curation.flights import read_curation
from holdshort.ml.history import SMOOTHING
from holdshort.sources.tables import read_table, read_tables

MID_YEAR = FlightFilter(dates=(date(2015, 4, 15), date(2015, 8, 15)))
SUMMER_AFTERNOONS = FlightFilter(MID_YEAR.dates, season="summer", hours=(12, 17))


def selection_kpis(
    spark: SparkSession, data_dir: str, flight_filter: FlightFilter = MID_YEAR
) -> DataFrame:
    """Compute KPIs, including median delay, filtered by date, airline, airport or route."""
    return selection.selection_kpis(read_flights(spark, data_dir), flight_filter)


def punctuality_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most and least punctual airlines, and airports meeting the minimum sample."""
    flights = read_flights(spark, data_dir)
    origin_metrics = aggregate_performance(
        flights.withColumnRenamed("origin", "airport_code"), "airport_code"
    )
    flagged = origin_metrics.withColumn(
        "meets_min_sample", AIRPORT_SAMPLE.reached("total_flights", flights)
    )
    return dashboard.get_best_and_worst(
        aggregate_performance(flights, "airline_code"), flagged
    )


def airline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airline mart."""
    return airlines.airline_metrics(
        *_read_flights_and_table(spark, data_dir, "airlines")
    )


def airline_airport_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for each airline-airport pair that meets the minimum sample."""
    return airlines.airline_airport_metrics(
        *_read_flights_and_table(spark, data_dir, "airlines")
    )


def airline_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines on each of six metrics."""
    return airlines.rank_airlines(read_flights(spark, data_dir))


def airline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every pair of airlines."""
    return airlines.compare_airline_pairs(read_flights(spark, data_dir))


def airline_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's monthly performance with the network."""
    return airlines.monthly_trends(read_flights(spark, data_dir))


def airline_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's delay rate on its main routes with each route's overall rate."""
    return airlines.compare_on_shared_routes(read_flights(spark, data_dir))


def departure_vs_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare departure and arrival delays for each airline."""
    return airlines.departure_vs_arrival(read_flights(spark, data_dir))


def late_beyond_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's share of flights delayed by at least 15, 30 and 60 minutes."""
    return airlines.delay_rates_by_threshold(read_flights(spark, data_dir))


def filtered_airline_kpis(
    spark: SparkSession,
    data_dir: str,
    flight_filter: FlightFilter = SUMMER_AFTERNOONS,
    threshold_minutes: int = 30,
) -> DataFrame:
    """Compute airline KPIs for the given dates, season, hours and delay threshold."""
    return airlines.filtered_kpis(
        read_flights(spark, data_dir), flight_filter, threshold_minutes
    )


def airline_sql_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delays per airline using SQL views, validated against the DataFrame API result."""
    names = ("flights", "airlines", "airports")
    raw, *lookups = tables = read_tables(spark, data_dir, *names)
    views.register_views(spark, dict(zip(names, tables, strict=True)))
    expected = views.airline_summary(standardise(raw), *lookups)
    return views.run_validated_sql(spark, views.AIRLINE_SUMMARY_SQL, expected)


def airport_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport mart."""
    return airports.airport_metrics(
        *_read_flights_and_table(spark, data_dir, "airports")
    )


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's peak delay hour and peak-hour congestion ratio."""
    return airports.peak_hours(read_flights(spark, data_dir))


def airport_hour_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport-by-hour heatmap table."""
    return airports.hourly_heatmap(read_flights(spark, data_dir))


def worst_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by highest delay rate, with and without a minimum sample."""
    return airports.rank_worst_airports(
        *_read_flights_and_table(spark, data_dir, "airports")
    )


def worst_airport_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airport with the highest delay rate per state, subject to the minimum sample."""
    return airports.worst_per_state(
        *_read_flights_and_table(spark, data_dir, "airports")
    )


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten airports with the most departures."""
    return airports.get_busiest_airports(read_flights(spark, data_dir))


def airport_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the airport map."""
    return airports.map_points(*_read_flights_and_table(spark, data_dir, "airports"))


def airport_comparison(
    spark: SparkSession, data_dir: str, codes: tuple[str, str] | None = None
) -> DataFrame:
    """Compare two airports on five metrics, defaulting to the two busiest."""
    return airports.compare_airports(read_flights(spark, data_dir), codes)


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each airport's unusually disrupted days and their main cause, from curated flights."""
    return airports.detect_disruption_days(read_curation(spark, data_dir).flights)


def origin_vs_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare outbound and inbound metrics for each airport."""
    return airports.origin_vs_destination(read_flights(spark, data_dir))


def airport_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare punctuality across airport size classes."""
    return airports.aggregate_by_size(read_flights(spark, data_dir))


def airport_cancellation_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each airport's cancellations by reason."""
    return airports.cancellation_patterns(read_flights(spark, data_dir))


def _read_flights_and_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    return read_flights(spark, data_dir), read_table(spark, data_dir, table_name)
