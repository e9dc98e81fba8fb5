"""Punctuality metric definitions shared by all marts and reports.

Flights are first aggregated into additive totals, which can be rolled up to any coarser grain.
Rates and means are derived from the totals last. Spark prunes aggregates that a query does not use.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping, least, lit

from holdshort.functions.expressions import aliased_columns
from holdshort.operators.ordering import histogram_median_sql

COMPLETED = "status = 'completed'"
LABELLED = "is_delayed IS NOT NULL"

# Grouping by this column produces a delay histogram, from which `roll_up` can compute the median.
ARRIVAL_MINUTES = f"if({COMPLETED}, arr_delay, NULL) AS minutes"
MEDIAN_DELAY = histogram_median_sql("minutes", "total_flights")

_ADDITIVE_AGGREGATES = {
    "total_flights": "count(*)",
    "completed_flights": f"count_if({COMPLETED})",
    "cancelled_flights": "count_if(status = 'cancelled')",
    "labelled_flights": "count(is_delayed)",
    "late_flights": "count_if(is_delayed = 1)",
    "arr_delay_minutes": f"sum(if({COMPLETED}, arr_delay, NULL))",
    "dep_delay_minutes": f"sum(if({COMPLETED}, dep_delay, NULL))",
    "dep_delay_flights": f"count(if({COMPLETED}, dep_delay, NULL))",
    "miles": "sum(distance)",
}
_SUMS = {name: f"ifnull(sum({name}), 0)" for name in _ADDITIVE_AGGREGATES}
_FIRST_GRAIN_SUMS = {
    name: f"ifnull(sum(if(second_grain, 0, {name})), 0)"
    for name in _ADDITIVE_AGGREGATES
}

# Delay metrics cover completed flights only; cancellation and diversion rates cover all flights.
_RATES = {
    "delay_rate": "try_divide(100d * late_flights, labelled_flights)",
    "on_time_pct": "100 - try_divide(100d * late_flights, labelled_flights)",
    "avg_arr_delay": "try_divide(arr_delay_minutes, labelled_flights)",
    "avg_dep_delay": "try_divide(dep_delay_minutes, dep_delay_flights)",
    "cancellation_rate": "try_divide(100d * cancelled_flights, total_flights)",
    "diversion_rate": (
        "try_divide(100d * (total_flights - completed_flights - cancelled_flights), total_flights)"
    ),
    "avg_distance": "try_divide(miles, total_flights)",
}


@dataclass(frozen=True)
class MinSample:
    """Minimum number of flights required to rank a group's rate.

    The threshold is the smaller of `flights` and the total flight count divided by `one_in`,
    so it scales down for small datasets.
    """

    flights: int
    one_in: int

    def reached(self, count_col: str, df: DataFrame) -> Column:
        """Check `count_col` against the threshold for `df`, which may be pre-aggregated."""
        total = df.agg(F.sum("total_flights") if _is_aggregated(df) else count("*"))
        return col(count_col) >= least(lit(self.flights), total.scalar() / self.one_in)

    def of_mart(self) -> Column:
        """Return the threshold as a window expression, avoiding a second scan.

        The input rows must count every flight exactly once.
        """
        return expr(
            f"least({self.flights}, sum(total_flights) OVER () / {self.one_in})"
        )


AIRPORT_SAMPLE = MinSample(10_000, one_in=100)
STATE_AIRPORT_SAMPLE = MinSample(5_000, one_in=200)
ROUTE_SAMPLE = MinSample(1_000, one_in=1_000)
PAIR_SAMPLE = MinSample(500, one_in=2_000)
CELL_SAMPLE = MinSample(100, one_in=10_000)


def aggregate_totals(
    flights: DataFrame, *keys: str | Column, **extra_aggs: str
) -> DataFrame:
    """Compute additive counts and sums per group, from flights or finer-grained totals."""
    aggs = _SUMS if _is_aggregated(flights) else _ADDITIVE_AGGREGATES
    return flights.groupBy(*keys).agg(*aliased_columns(**aggs, **extra_aggs))


def aggregate_two_grains(
    flights: DataFrame,
    keys: Sequence[str],
    first_grain_cols: Sequence[str],
    second_grain_col: str,
) -> DataFrame:
    """Compute totals at two grains finer than `keys` in a single scan, using grouping sets.

    The `second_grain` column flags rows from the second grouping set.
    """
    grains = [[*keys, *first_grain_cols], [*keys, second_grain_col]]
    aggs = aliased_columns(
        **(_SUMS if _is_aggregated(flights) else _ADDITIVE_AGGREGATES)
    )
    grouped = flights.groupingSets(grains, *keys, *first_grain_cols, second_grain_col)
    return grouped.agg(*aggs, (grouping(second_grain_col) == 0).alias("second_grain"))


def roll_up(totals: DataFrame, *keys: str | Column, **extra_aggs: str) -> DataFrame:
    """Roll up totals to a coarser grain and derive rates; `extra_aggs` adds named aggregates."""
    sums = _FIRST_GRAIN_SUMS if "second_grain" in totals.columns else _SUMS
    return with_rates(totals.groupBy(*keys).agg(*aliased_columns(**sums, **extra_aggs)))


def with_rates(totals: DataFrame) -> DataFrame:
    """Add rate (percentage) and mean columns, which are null when the denominator is zero."""
    return totals.selectExpr("*", *[f"{sql} AS {name}" for name, sql in _RATES.items()])


def aggregate_performance(flights: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute totals, rates and means per group."""
    return with_rates(aggregate_totals(flights, *keys))


def _is_aggregated(df: DataFrame) -> bool:
    return "total_flights" in df.columns
