"""Reports on delay propagation within an aircraft's daily rotation.

Every report expects flights with the columns added by `Rotations.with_inbound`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdshort.analytics.measures import COMPLETED, LABELLED, aggregate_performance
from holdshort.functions.bands import band, percent
from holdshort.functions.statistics import correlation
from holdshort.schema import DELAY_BUCKET_EDGES

# Scheduled turnaround buckets, in minutes. Stops above the maximum do not count as turnarounds.
TURNAROUND_BUCKET_EDGES = (45, 90, 180)
TURNAROUND_BUCKETS = (
    "1. under 45 min",
    "2. 45-90 min",
    "3. 90-180 min",
    "4. over 3 hours",
)
MAX_TURNAROUND_MINUTES = 600

_LABELLED_WITH_INBOUND_FILTER = f"{LABELLED} AND has_inbound = 1"


def summary(legs: DataFrame) -> DataFrame:
    """Summarise inbound leg coverage and the correlation between inbound and arrival delay."""
    arr_delay_sql = f"if({COMPLETED}, arr_delay, NULL)"
    return legs.agg(
        expr("count(*) AS flights"),
        expr("count_if(has_inbound = 1) AS with_inbound"),
        percent("sum(has_inbound)", "count(*)").alias("inbound_pct"),
        expr("count_if(leg_number = 1) AS first_legs"),
        expr("count_if(leg_number IS NULL) AS unchained"),
        expr("count_if(prev_status = 'cancelled') AS after_cancelled_leg"),
        expr(f"count_if({_LABELLED_WITH_INBOUND_FILTER}) AS pairs"),
        correlation("prev_arr_delay", arr_delay_sql).alias("correlation"),
    )


def by_inbound_delay(legs: DataFrame, min_flights: int = 100) -> DataFrame:
    """Compare the delay rate of each inbound delay bucket with the network-wide rate."""
    network_rate = percent("sum(late_flights) OVER ()", "sum(total_flights) OVER ()")
    return (
        aggregate_performance(
            legs.filter(LABELLED),
            band("prev_arr_delay", DELAY_BUCKET_EDGES).alias("band"),
        )
        .withColumn("network_rate", network_rate)
        .filter(f"band IS NOT NULL AND total_flights >= {min_flights}")
        .selectExpr(
            "band",
            "total_flights AS flights",
            "delay_rate",
            "network_rate",
            "delay_rate - network_rate AS lift_pp",
        )
    )


def by_turnaround(legs: DataFrame) -> DataFrame:
    """Compute the delay rate for each scheduled turnaround bucket."""
    turnarounds_df = legs.filter(
        f"{_LABELLED_WITH_INBOUND_FILTER} AND scheduled_turnaround BETWEEN 0 AND {MAX_TURNAROUND_MINUTES}"
    )
    turn_band = band(
        "scheduled_turnaround", TURNAROUND_BUCKET_EDGES, TURNAROUND_BUCKETS
    ).alias("turn_band")
    return aggregate_performance(turnarounds_df, turn_band).selectExpr(
        "turn_band", "total_flights AS flights", "delay_rate"
    )


def by_leg(legs: DataFrame, last_leg: int = 8) -> DataFrame:
    """Compute the delay rate and average arrival delay by leg number."""
    legs_with_inbound = legs.filter(
        f"{_LABELLED_WITH_INBOUND_FILTER} AND leg_number <= {last_leg}"
    )
    return aggregate_performance(legs_with_inbound, "leg_number").selectExpr(
        "leg_number", "total_flights AS flights", "delay_rate", "avg_arr_delay"
    )
