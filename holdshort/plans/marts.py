"""Build the dashboard and scoring marts from curated flights."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdshort.analytics import airlines, airports, network, routes
from holdshort.analytics.measures import aggregate_totals
from holdshort.errors import require
from holdshort.functions.expressions import aliased_columns, sql_string_literal
from holdshort.ml.history import DelayHistory
from holdshort.ml.whatif import Background, route_distances
from holdshort.schema import DELAY_THRESHOLD_MINUTES
from holdshort.session import run_in_parallel
from holdshort.sources.marts import MartStore
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import read_table, read_tables
from holdshort.weather import impact
from holdshort.weather.reports import WEATHER_COLUMNS

# The marts in which every flight is counted exactly once.
COMPLETE_MARTS = ("overall_kpis", "airline_metrics", "airport_metrics", "route_metrics")
_FLIGHT_COUNT_COLUMNS = ("total_flights", "flights")

# Recompute the KPI rates independently of the pre-aggregation that the marts share.
_RECONCILIATION_EXPRS = {
    "delay_rate": f"100 * avg(if(status = 'completed', int(arr_delay >= {DELAY_THRESHOLD_MINUTES}), NULL))",
    "on_time_pct": f"100 * avg(if(status = 'completed', int(arr_delay < {DELAY_THRESHOLD_MINUTES}), NULL))",
    "cancellation_rate": "100 * avg(int(status = 'cancelled'))",
    "diversion_rate": "100 * avg(int(status = 'diverted'))",
}
RATE_TOLERANCE = 0.01


def build_dashboard_marts(
    flights: DataFrame, airline_lookup: DataFrame, airport_lookup: DataFrame
) -> dict[str, DataFrame]:
    """Build the eight dashboard marts from standardised flights; three share a pre-aggregation."""
    grain = ("airline_code", "origin", "destination", "sched_dep_hour")
    totals = materialize(aggregate_totals(flights, *grain), "tallies")
    return {
        "overall_kpis": network.overall_kpis(totals),
        "airline_metrics": airlines.airline_metrics(flights, airline_lookup),
        "airport_metrics": airports.airport_metrics(totals, airport_lookup),
        "route_metrics": routes.route_metrics(flights, airport_lookup),
        "time_trends": network.time_trends(flights),
        "delay_distribution": network.delay_distribution(flights),
        "delay_causes": network.delay_causes(flights),
        "airline_airport_metrics": airlines.airline_airport_metrics(
            totals, airline_lookup
        ),
    }


def build_marts(
    spark: SparkSession, curated_dir: str, mart_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the dashboard marts, provided that they reconcile with the curated flights."""
    flights, *lookups = read_tables(
        spark, curated_dir, "flights", "airlines", "airports"
    )
    marts = build_dashboard_marts(flights, *lookups)
    return MartStore(spark, mart_dir).replace(marts, check=partial(reconcile, flights))


def reconcile(flights: DataFrame, marts: dict[str, DataFrame]) -> None:
    """Raise unless the marts' flight counts and KPI rates match values recomputed from `flights`."""
    expected_df = flights.selectExpr(
        "count(*) AS rows",
        *[f"{expr} AS {name}" for name, expr in _RECONCILIATION_EXPRS.items()],
    )
    expected, actual_kpis, mart_summaries = run_in_parallel(
        flights.sparkSession,
        [
            expected_df.first,
            marts["overall_kpis"].first,
            summarize_marts({name: marts[name] for name in COMPLETE_MARTS}).collect,
        ],
    )
    for summary in mart_summaries:
        require(
            summary.flights == expected.rows,
            f"{summary.mart} counts {summary.flights} flights; the curated table has {expected.rows}",
        )
    for rate in _RECONCILIATION_EXPRS:
        require(
            abs((actual_kpis[rate] or 0) - (expected[rate] or 0)) <= RATE_TOLERANCE,
            f"the marts give {rate} as {actual_kpis[rate]}; a recount gives {expected[rate]}",
        )


def summarize_marts(marts: dict[str, DataFrame]) -> DataFrame:
    """Return each mart's row count and total flights (null if it has no flight count column)."""

    def summarize_mart(name: str) -> DataFrame:
        count_columns = [
            column for column in marts[name].columns if column in _FLIGHT_COUNT_COLUMNS
        ]
        flights_expr = (
            f"ifnull(sum({count_columns[0]}), 0)" if count_columns else "bigint(NULL)"
        )
        return marts[name].select(
            aliased_columns(
                mart=sql_string_literal(name),
                row_count="count(*)",
                flights=flights_expr,
            )
        )

    return reduce(lambda acc, df: acc.union(df), map(summarize_mart, marts))


def build_scoring_lookups(
    flights: DataFrame, exposure: DataFrame | None = None
) -> Background:
    """Build the scoring lookups, including climatology when weather data is available."""
    if exposure is None and set(WEATHER_COLUMNS) <= set(flights.columns):
        exposure = impact.exposure_of_enriched(flights)
    climatology = None if exposure is None else impact.climatology(exposure)
    return Background(DelayHistory.fit(flights), route_distances(flights), climatology)


def build_lookups(spark: SparkSession, curated_dir: str, mart_dir: str) -> Background:
    """Rebuild and overwrite the scoring lookups from curated or enriched flights."""
    return write_scoring_lookups(
        MartStore(spark, mart_dir), read_table(spark, curated_dir, "flights")
    )


def write_scoring_lookups(
    store: MartStore, flights: DataFrame, exposure: DataFrame | None = None
) -> Background:
    """Write the output of `build_scoring_lookups` as marts and read it back."""
    store.replace(build_scoring_lookups(flights, exposure).marts())
    return Background.load(store)
