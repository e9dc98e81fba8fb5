"""Dashboard queries served from the published marts, without scanning flight-level data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from holdshort.analytics.airlines import HIGHER_IS_BETTER, LOWER_IS_BETTER
from holdshort.functions.bands import tone
from holdshort.operators.ordering import top_n_per_group
from holdshort.sources.documents import DocumentStore
from holdshort.sources.marts import MartStore


def get_best_and_worst(
    airlines: DataFrame, airports: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the airlines and airports with the lowest and highest delay rates.

    Airports below the minimum sample are excluded.
    """
    metric_cols = ("total_flights", "delay_rate")
    combined = airlines.selectExpr(
        "'airline' AS kind", "airline_code AS code", *metric_cols
    ).union(
        airports.filter("meets_min_sample").selectExpr(
            "'airport'", "airport_code", *metric_cols
        )
    )
    candidates = combined.filter("delay_rate IS NOT NULL").selectExpr(
        "*", "stack(2, 'best', delay_rate, 'worst', -delay_rate) AS (side, standing)"
    )
    return top_n_per_group(
        candidates, ["kind", "side"], ["standing", "code"], limit
    ).select("kind", "side", "position", "code", *metric_cols)


@dataclass(frozen=True)
class Dashboard:
    """Reads from the document store, falling back to the Parquet marts for missing collections."""

    documents: DocumentStore
    marts: MartStore

    def table(self, name: str) -> DataFrame:
        """Read a full mart by name."""
        return self.documents.read(name, fallback=self.marts)

    def leaders(self, limit: int = 5) -> DataFrame:
        """Return the most and least punctual airlines and airports."""
        return get_best_and_worst(
            self.table("airline_metrics"), self.table("airport_metrics"), limit
        )

    def trend(self, dimension: str) -> DataFrame:
        """Return the trend for one time dimension, ordered by period."""
        trends = self.table("time_trends")
        return trends.filter(col("dimension") == dimension).orderBy("period_order")

    def airlines_by(self, metric: str) -> DataFrame:
        """Return the airline mart sorted by `metric`, best first."""
        if metric not in (*HIGHER_IS_BETTER, *LOWER_IS_BETTER):
            raise ValueError(f"airlines are not ranked by {metric}")
        direction = desc_nulls_last if metric in HIGHER_IS_BETTER else asc_nulls_last
        return self.table("airline_metrics").orderBy(direction(metric), "airline_code")

    def airlines_at(self, airport: str) -> DataFrame:
        """Return the airlines that meet the minimum sample at an airport, most punctual first."""
        metrics = self.table("airline_airport_metrics").filter(
            col("airport_code") == airport
        )
        return metrics.orderBy(asc_nulls_last("rank_at_airport"), "airline_code")

    def mapped_airports(self, clustered_only: bool = False) -> DataFrame:
        """Return airports with coordinates, optionally only those assigned to a cluster."""
        with_coords = self.table("airport_metrics").dropna(subset=["lat", "lon"])
        if not clustered_only:
            return with_coords
        has_clusters = "cluster_id" in with_coords.columns
        return (
            with_coords.filter("cluster_id IS NOT NULL")
            if has_clusters
            else with_coords.limit(0)
        )

    def airport(self, code: str) -> DataFrame:
        """Return an airport's record with the traffic-light status of its delay rate."""
        metrics = self.table("airport_metrics").filter(col("airport_code") == code)
        return metrics.withColumn("tone", tone("delay_rate"))

    def route(self, origin: str, destination: str) -> DataFrame:
        """Return a route's record, or no rows if it has no flights.

        The rank is null for routes below the minimum sample.
        """
        predicate = (col("origin") == origin) & (col("destination") == destination)
        return self.table("route_metrics").filter(predicate)
