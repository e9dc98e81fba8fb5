"""Airport performance marts and reports. Metrics cover departures unless stated otherwise."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from holdshort.analytics.airlines import compare_pair
from holdshort.analytics.measures import (
    AIRPORT_SAMPLE,
    CELL_SAMPLE,
    STATE_AIRPORT_SAMPLE,
    MinSample,
    aggregate_performance,
    roll_up,
    aggregate_totals,
    aggregate_two_grains,
    with_rates,
)
from holdshort.functions.bands import band, percent, tone
from holdshort.functions.expressions import aliased_columns
from holdshort.operators.ordering import top_n_per_group, top_n
from holdshort.schema import DELAY_CAUSES
from holdshort.sources.marts import with_key_metadata

log = logging.getLogger(__name__)

# Bucket boundaries for airport size classes, as a percentage of all departures.
SIZE_EDGES = (0.05, 0.25, 1)
SIZE_CLASSES = ("non-hub", "small hub", "medium hub", "large hub")


def select_airport_locations(airports: DataFrame) -> DataFrame:
    """Select the airport code, name and location, aliased to the mart column names."""
    return airports.selectExpr(
        "iata_code AS airport_code",
        "airport AS airport_name",
        "city",
        "state",
        "latitude AS lat",
        "longitude AS lon",
    )


def _key_by_origin(flights: DataFrame) -> DataFrame:
    return flights.withColumnRenamed("origin", "airport_code")


def _aggregate_hourly(flights: DataFrame) -> DataFrame:
    with_dep_hour = _key_by_origin(flights).filter("sched_dep_hour IS NOT NULL")
    return aggregate_performance(with_dep_hour, "airport_code", "sched_dep_hour")


def compute_operating_metrics(flights: DataFrame) -> DataFrame:
    """Compute the airport mart columns that depend only on flight data."""
    return _aggregate_with_peak_hours(flights).selectExpr(
        "airport_code",
        "total_flights",
        "avg_dep_delay",
        "avg_arr_delay AS avg_delay",
        "delay_rate",
        "cancellation_rate",
        "airlines_served",
        "destinations_served",
        "peak_delay_hour",
        "peak_hour_congestion_ratio",
        "meets_min_sample",
    )


def airport_metrics(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Build the airport mart: location, volume, delays, cancellations and peak hour."""
    locations = select_airport_locations(airports)
    metrics = compute_operating_metrics(flights)
    mart = metrics.join(locations, "airport_code", "left").select(
        *locations.columns, *metrics.drop("airport_code").columns
    )
    return with_key_metadata(mart, "airport_code")


def peak_hours(flights: DataFrame, sample: MinSample = CELL_SAMPLE) -> DataFrame:
    """Return each airport's peak delay hour and the traffic share of its busiest hour.

    Only hours that meet the minimum sample are considered.
    """
    peaks = _aggregate_with_peak_hours(flights, sample).filter(
        "peak_delay_hour IS NOT NULL"
    )
    return peaks.select(
        "airport_code",
        "peak_delay_hour",
        "peak_delay_rate",
        "peak_hour_congestion_ratio",
    )


def _aggregate_with_peak_hours(
    flights: DataFrame, hour_sample: MinSample = CELL_SAMPLE
) -> DataFrame:
    """Compute overall and peak-hour metrics per airport in a single scan."""
    totals = aggregate_two_grains(
        _key_by_origin(flights),
        ["airport_code"],
        ["airline_code", "destination"],
        "sched_dep_hour",
    )
    hour_struct = (
        "struct(delay_rate, -sched_dep_hour AS earliness, completed_flights AS flights)"
    )
    airports = roll_up(
        with_rates(totals),
        "airport_code",
        airlines_served="bigint(size(collect_set(airline_code)))",
        destinations_served="bigint(size(collect_set(destination)))",
        hours=f"collect_list({hour_struct}) FILTER (WHERE sched_dep_hour IS NOT NULL)",
    )
    thresholds = {
        "per_airport": AIRPORT_SAMPLE.of_mart(),
        "per_hour": hour_sample.of_mart(),
    }
    return airports.withColumns(thresholds).selectExpr(
        "*",
        "total_flights >= per_airport AS meets_min_sample",
        "filter(hours, cell -> cell.flights >= per_hour) AS busy",
        "-array_max(busy).earliness AS peak_delay_hour",
        "array_max(busy).delay_rate AS peak_delay_rate",
        "try_divide(array_max(busy.flights), aggregate(busy.flights, 0L, (sum, n) -> sum + n))"
        " AS peak_hour_congestion_ratio",
    )


def hourly_heatmap(flights: DataFrame) -> DataFrame:
    """Compute traffic, delay rate and cancellation rate by airport and hour."""
    share = percent(
        "total_flights", "sum(total_flights) OVER (PARTITION BY airport_code)"
    )
    return _aggregate_hourly(flights).select(
        "airport_code",
        "sched_dep_hour",
        "total_flights",
        share.alias("share_of_airport_pct"),
        "delay_rate",
        "cancellation_rate",
    )


def _airports_with_delay_rate(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return metrics for airports in the lookup table that have a non-null delay rate."""
    return (
        aggregate_performance(_key_by_origin(flights), "airport_code")
        .filter("delay_rate IS NOT NULL")
        .join(select_airport_locations(airports), "airport_code")
    )


def rank_worst_airports(
    flights: DataFrame,
    airports: DataFrame,
    gated: int = 10,
    ungated: int = 5,
    sample: MinSample = AIRPORT_SAMPLE,
) -> DataFrame:
    """Rank airports by highest delay rate, with (gated) and without (ungated) a minimum sample.

    The ungated ranking is for comparison only, as small samples make it misleading.
    """
    candidates = (
        _airports_with_delay_rate(flights, airports)
        .withColumn("enough", sample.reached("completed_flights", flights))
        .selectExpr(
            "*",
            "explode(if(enough, array('gated', 'ungated'), array('ungated'))) ranking",
        )
    )
    order = [desc("delay_rate"), "airport_code"]
    return (
        top_n_per_group(candidates, ["ranking"], order, max(gated, ungated))
        .filter(f"position <= if(ranking = 'gated', {gated}, {ungated})")
        .selectExpr(
            "ranking",
            "position",
            "airport_code",
            "airport_name",
            "city",
            "state",
            "completed_flights AS departures",
            "avg_dep_delay",
            "delay_rate",
        )
    )


def worst_per_state(
    flights: DataFrame, airports: DataFrame, sample: MinSample = STATE_AIRPORT_SAMPLE
) -> DataFrame:
    """Return the airport with the highest delay rate per state, subject to the minimum sample."""
    eligible = (
        _airports_with_delay_rate(flights, airports)
        .filter("state IS NOT NULL")
        .filter(sample.reached("completed_flights", flights))
    )
    return top_n_per_group(
        eligible, ["state"], [desc("delay_rate"), "airport_code"]
    ).selectExpr("state", "airport_code", "completed_flights AS flights", "delay_rate")


def get_busiest_airports(flights: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top airports by departures, with their mean and maximum reported arrival delay."""
    volumes = (
        _key_by_origin(flights)
        .groupBy("airport_code")
        .agg(
            expr("count(*) AS departures"),
            percent("count(*)", "sum(count(*)) OVER ()").alias("share_pct"),
            expr("avg(arr_delay) AS avg_arr_delay"),
            expr("max(arr_delay) AS max_arr_delay"),
        )
    )
    return top_n(volumes, [desc("departures"), "airport_code"], limit)


def map_points(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return volume, delay rate and traffic-light status for each airport with coordinates."""
    locations = select_airport_locations(airports).filter(
        "lat IS NOT NULL AND lon IS NOT NULL"
    )
    return (
        aggregate_performance(_key_by_origin(flights), "airport_code")
        .join(locations, "airport_code")
        .select(
            "airport_code", "airport_name", "lat", "lon", "total_flights", "delay_rate"
        )
        .withColumn("tone", tone("delay_rate"))
    )


def cluster_map(mart: DataFrame) -> DataFrame:
    """Return clustered airports that have coordinates, along with their cluster size.

    Cluster sizes include airports without coordinates.
    """
    clustered = mart.filter("cluster_id IS NOT NULL")
    has_coords = "lat IS NOT NULL AND lon IS NOT NULL"
    log.info(
        "%d clustered airports lack coordinates",
        clustered.filter(f"NOT ({has_coords})").count(),
    )
    return clustered.selectExpr(
        "airport_code",
        "airport_name",
        "lat",
        "lon",
        "total_flights",
        "delay_rate",
        "cluster_id",
        "cluster_label",
        "count(*) OVER (PARTITION BY cluster_id) AS cluster_airports",
    ).filter(has_coords)


def compare_airports(
    flights: DataFrame, codes: tuple[str, str] | None = None
) -> DataFrame:
    """Compare the two airports in `codes`, defaulting to the two busiest.

    Without `codes`, the result is empty if the data has fewer than two airports.
    """
    airport_codes = codes or [
        row.airport_code for row in sorted(get_busiest_airports(flights, 2).collect())
    ]
    code_a, code_b, *_ = *airport_codes, "", ""
    code_cols = lit(code_a).alias("airport_a"), lit(code_b).alias("airport_b")
    comparison = compare_pair(flights, "origin", code_a, code_b).select(*code_cols, "*")
    return comparison if len(airport_codes) == 2 else comparison.limit(0)


def detect_disruption_days(
    flights: DataFrame, min_flights: int = 20, min_z: float = 3
) -> DataFrame:
    """Find days when an airport's disruption rate was significantly above its rate on other days.

    A flight is disrupted if it is delayed, cancelled or diverted. `z_score` is the excess in
    binomial standard deviations. `main_cause` is the cause with the most delay minutes across
    that day's delayed flights.
    """
    causes_sql = ", ".join(
        f"(-sum(delay_{cause}), '{cause}')" for cause in DELAY_CAUSES
    )
    daily_totals = (
        _key_by_origin(flights)
        .groupBy("airport_code", "flight_date")
        .agg(
            *aliased_columns(
                flights="count(*)",
                disrupted="count_if(status != 'completed' OR is_delayed = 1)",
                cancelled="count_if(status = 'cancelled')",
                main_cause=f"array_min(filter(array({causes_sql}), cause -> cause.col1 < 0)).col2",
            )
        )
    )
    baseline_sums = (
        f"sum({col}) OVER (PARTITION BY airport_code) - {col}"
        for col in ("disrupted", "flights")
    )
    return (
        daily_totals.selectExpr("*", f"try_divide({', '.join(baseline_sums)}) AS usual")
        .selectExpr(
            "airport_code",
            "flight_date",
            "flights",
            "disrupted",
            "cancelled",
            "100d * disrupted / flights AS disrupted_pct",
            "100 * usual AS usual_pct",
            "try_divide(disrupted - flights * usual, sqrt(flights * usual * (1 - usual))) z_score",
            "main_cause",
        )
        .filter(
            f"flights >= {int(min_flights)} AND round(z_score, 9) >= {float(min_z)}"
        )
    )


def origin_vs_destination(flights: DataFrame) -> DataFrame:
    """Compare outbound and inbound metrics for each airport."""
    endpoint_totals = aggregate_totals(flights, "origin", "destination").selectExpr(
        "*", "stack(2, true, origin, false, destination) AS (outbound, airport_code)"
    )
    return (
        roll_up(endpoint_totals, "airport_code", "outbound")
        .groupBy("airport_code")
        .agg(
            expr("sum(if(outbound, total_flights, 0)) AS departures"),
            expr("sum(if(outbound, 0, total_flights)) AS arrivals"),
            expr("max(delay_rate) FILTER (WHERE outbound) AS outbound_delay_rate"),
            expr("max(delay_rate) FILTER (WHERE NOT outbound) AS inbound_delay_rate"),
            expr("max(avg_arr_delay) FILTER (WHERE outbound) AS outbound_avg_delay"),
            expr("max(avg_arr_delay) FILTER (WHERE NOT outbound) AS inbound_avg_delay"),
        )
    )


def aggregate_by_size(flights: DataFrame) -> DataFrame:
    """Aggregate metrics by airport size class, bucketed by share of all departures."""
    bucketed = (
        aggregate_totals(flights, "origin")
        .withColumn("share", percent("total_flights", "sum(total_flights) OVER ()"))
        .withColumn("size_class", band("share", SIZE_EDGES, SIZE_CLASSES))
    )
    return roll_up(bucketed, "size_class", airports="count(*)").select(
        "size_class",
        "airports",
        "total_flights",
        "avg_dep_delay",
        "avg_arr_delay",
        "delay_rate",
        "cancellation_rate",
    )


def cancellation_patterns(flights: DataFrame) -> DataFrame:
    """Compute each cancellation reason's share of an airport's cancellations and flights."""
    is_cancelled = "status = 'cancelled'"
    window = "OVER (PARTITION BY airport_code)"
    return (
        _key_by_origin(flights)
        .groupBy(
            "airport_code",
            expr(f"if({is_cancelled}, cancellation_reason, NULL) AS reason"),
        )
        .agg(
            expr("count(*) AS flights"),
            expr(f"count_if({is_cancelled}) AS cancellations"),
        )
        .select(
            "airport_code",
            "reason",
            "cancellations",
            percent("cancellations", f"sum(cancellations) {window}").alias(
                "pct_of_cancellations"
            ),
            percent("cancellations", f"sum(flights) {window}").alias("pct_of_flights"),
        )
        .filter("cancellations > 0")
    )
