"""Airline performance marts and reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct, when

from holdshort.analytics.measures import (
    ARRIVAL_MINUTES,
    COMPLETED,
    LABELLED,
    MEDIAN_DELAY,
    PAIR_SAMPLE,
    MinSample,
    aggregate_performance,
    roll_up,
    aggregate_two_grains,
)
from holdshort.analytics.selection import FlightFilter
from holdshort.functions.bands import percent
from holdshort.functions.statistics import correlation
from holdshort.operators.ordering import rank_in_small_group
from holdshort.schema import DELAY_THRESHOLD_MINUTES
from holdshort.sources.marts import with_key_metadata
from holdshort.sources.scratch import materialize

HIGHER_IS_BETTER = ("total_flights", "on_time_pct")
LOWER_IS_BETTER = ("delay_rate", "cancellation_rate", "avg_arr_delay", "avg_dep_delay")
COMPARISON_METRICS = (
    "total_flights",
    "delay_rate",
    "on_time_pct",
    "cancellation_rate",
    "avg_arr_delay",
)
DELAY_THRESHOLDS = (DELAY_THRESHOLD_MINUTES, 30, 60)

# The airline self-join is split into blocks so that no task forms more pairs than this squared.
_AIRLINES_PER_BLOCK = 256


def select_airline_names(airlines: DataFrame) -> DataFrame:
    """Select the airline code and name, aliased to the mart column names."""
    return airlines.selectExpr("iata_code AS airline_code", "airline AS airline_name")


def airline_metrics(flights: DataFrame, airlines: DataFrame) -> DataFrame:
    """Build the airline mart: volume, punctuality, median delay, route count and rank."""
    with_minutes = flights.selectExpr("*", ARRIVAL_MINUTES)
    totals = aggregate_two_grains(
        with_minutes, ["airline_code"], ["origin", "destination"], "minutes"
    )
    route_count_sql = "count_if(NOT second_grain)"
    mart = (
        roll_up(
            totals,
            "airline_code",
            routes_served=route_count_sql,
            median_delay=MEDIAN_DELAY,
        )
        .join(select_airline_names(airlines), "airline_code", "left")
        .withColumn("rank_by_delay_rate", rank_in_small_group("delay_rate"))
        .select(
            "airline_code",
            "airline_name",
            "total_flights",
            "completed_flights",
            "on_time_pct",
            "avg_dep_delay",
            "avg_arr_delay",
            "median_delay",
            "cancellation_rate",
            "diversion_rate",
            "delay_rate",
            "avg_distance",
            "routes_served",
            "rank_by_delay_rate",
        )
    )
    return with_key_metadata(mart, "airline_code")


def airline_airport_metrics(
    flights: DataFrame, airlines: DataFrame, sample: MinSample = PAIR_SAMPLE
) -> DataFrame:
    """Build the drill-down mart, ranking the airlines that meet the minimum sample per airport."""
    mart = (
        aggregate_performance(flights, "airline_code", "origin")
        .filter(sample.reached("total_flights", flights))
        .join(select_airline_names(airlines), "airline_code", "left")
        .withColumn(
            "rank_at_airport", rank_in_small_group("delay_rate", within=["origin"])
        )
        .selectExpr(
            "airline_code",
            "origin AS airport_code",
            "airline_name",
            "total_flights",
            "avg_arr_delay AS avg_delay",
            "delay_rate",
            "rank_at_airport",
        )
    )
    return with_key_metadata(mart, "airline_code", "airport_code")


def rank_airlines(flights: DataFrame) -> DataFrame:
    """Rank airlines on six metrics; rank 1 is best, whether higher or lower values are better."""
    sign = f"if(metric IN {HIGHER_IS_BETTER}, -1, 1)"
    return (
        aggregate_performance(flights, "airline_code")
        .unpivot(
            "airline_code",
            [*HIGHER_IS_BETTER, *LOWER_IS_BETTER],
            "metric",
            "metric_value",
        )
        .withColumn(
            "metric_rank",
            rank_in_small_group(f"{sign} * metric_value", within=["metric"]),
        )
        .select("metric", "airline_code", "metric_value", "metric_rank")
    )


def compare_pair(flights: DataFrame, key: str, code_a: str, code_b: str) -> DataFrame:
    """Compare two airlines or airports, identified by their codes in `key`, on five metrics."""
    key_col = col(key)

    def get_value(metric: str, code: str) -> Column:
        value = F.max(when(key_col == code, col(metric).cast("double")))
        return coalesce(value, lit(0.0)) if metric == "total_flights" else value

    rows = (
        struct(lit(name), get_value(name, code_a), get_value(name, code_b))
        for name in COMPARISON_METRICS
    )
    pair_metrics = aggregate_performance(
        flights.filter(key_col.isin(code_a, code_b)), key
    )
    comparison = pair_metrics.agg(array(*rows).alias("rows"))
    return _with_delta(
        comparison.selectExpr("inline(rows) AS (metric, value_a, value_b)")
    )


def compare_airline_pairs(
    flights: DataFrame, block_size: int = _AIRLINES_PER_BLOCK
) -> DataFrame:
    """Compare all airline pairs as in `compare_pair`, self-joining only the aggregated rows."""
    airlines = materialize(aggregate_performance(flights, "airline_code"), "airlines")
    num_blocks = airlines.count() // block_size + 1
    metrics = airlines.unpivot(
        "airline_code", list(COMPARISON_METRICS), "metric", "value"
    )

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return metrics.selectExpr(
            "metric",
            f"airline_code AS airline_{suffix}",
            f"value AS value_{suffix}",
            f"pmod(hash(airline_code), {num_blocks}) AS block_{suffix}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_suffix}",
        )

    return _with_delta(
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["metric", "block_a", "block_b"])
        .filter("airline_a < airline_b")
        .select("airline_a", "airline_b", "metric", "value_a", "value_b")
    )


def _with_delta(comparison: DataFrame) -> DataFrame:
    # Flight volume is context rather than a performance metric, so its delta is null.
    return comparison.selectExpr(
        "*", "if(metric != 'total_flights', value_b - value_a, NULL) delta"
    )


def departure_vs_arrival(flights: DataFrame) -> DataFrame:
    """Compare departure and arrival delays per airline, including time recovered en route."""
    delay_classes = {
        "late_both": (1, 1),
        "late_departure_only": (1, 0),
        "late_arrival_only": (0, 1),
        "late_neither": (0, 0),
    }
    return (
        flights.filter(f"{LABELLED} AND dep_delay IS NOT NULL")
        .groupBy("airline_code")
        .agg(
            expr("count(*) AS flights"),
            *[
                expr(
                    f"count_if(is_delayed_dep = {dep_flag} AND is_delayed = {arr_flag}) AS {name}"
                )
                for name, (dep_flag, arr_flag) in delay_classes.items()
            ],
            expr("avg(bigint(dep_delay) - arr_delay) AS avg_minutes_made_up"),
            correlation("dep_delay", "arr_delay").alias("correlation"),
        )
    )


def delay_rates_by_threshold(
    flights: DataFrame, thresholds: Sequence[int] = DELAY_THRESHOLDS
) -> DataFrame:
    """Compute airline and network delay rates at each threshold (in minutes, inclusive)."""
    counts_sql = ", ".join(
        f"struct({minutes} AS threshold_minutes, count_if(arr_delay >= {minutes}) AS late_flights)"
        for minutes in thresholds
    )
    window = "OVER (PARTITION BY threshold_minutes)"
    return (
        flights.filter(LABELLED)
        .groupBy("airline_code")
        .agg(expr("count(*) AS flights"), expr(f"array({counts_sql}) AS counts"))
        .selectExpr("airline_code", "flights", "inline(counts)")
        .select(
            "airline_code",
            "threshold_minutes",
            "flights",
            "late_flights",
            percent("late_flights", "flights").alias("late_pct"),
            percent(f"sum(late_flights) {window}", f"sum(flights) {window}").alias(
                "network_pct"
            ),
        )
    )


def filtered_kpis(
    flights: DataFrame,
    flight_filter: FlightFilter,
    threshold_minutes: int = DELAY_THRESHOLD_MINUTES,
) -> DataFrame:
    """Compute airline KPIs for the filtered flights using a custom delay threshold."""
    is_delayed = expr(
        f"if({COMPLETED}, int(arr_delay >= {int(threshold_minutes)}), NULL)"
    )
    relabelled = flights.filter(flight_filter.condition()).withColumn(
        "is_delayed", is_delayed
    )
    return aggregate_performance(relabelled, "airline_code").select(
        "airline_code",
        "total_flights",
        "avg_arr_delay",
        "delay_rate",
        "cancellation_rate",
    )


def monthly_trends(flights: DataFrame) -> DataFrame:
    """Compute each airline's monthly metrics, rank and difference from the network delay rate."""
    window = "OVER (PARTITION BY year, month)"
    network_rate = percent(
        f"sum(late_flights) {window}", f"sum(labelled_flights) {window}"
    )
    return aggregate_performance(flights, "airline_code", "year", "month").select(
        "airline_code",
        "year",
        "month",
        "total_flights",
        "avg_arr_delay",
        "delay_rate",
        "cancellation_rate",
        (col("delay_rate") - network_rate).alias("vs_network_pp"),
        rank_in_small_group("delay_rate", within=["year", "month"]).alias(
            "rank_in_month"
        ),
    )


def compare_on_shared_routes(
    flights: DataFrame, sample: MinSample = PAIR_SAMPLE
) -> DataFrame:
    """Compare airlines that meet the minimum sample on a route with its overall delay rate."""
    window = "OVER (PARTITION BY origin, destination)"
    route_rate = percent(
        f"sum(late_flights) {window}", f"sum(labelled_flights) {window}"
    )
    return (
        aggregate_performance(flights, "airline_code", "origin", "destination")
        .withColumn("route_delay_rate", route_rate)
        .filter(sample.reached("total_flights", flights))
        .select(
            "airline_code",
            "origin",
            "destination",
            "total_flights",
            "avg_arr_delay",
            "delay_rate",
            "route_delay_rate",
            rank_in_small_group("delay_rate", within=["origin", "destination"]).alias(
                "rank_on_route"
            ),
        )
    )
