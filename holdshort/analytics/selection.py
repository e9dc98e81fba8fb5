"""KPIs for flights matching a user-defined filter."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from holdshort.analytics.measures import (
    ARRIVAL_MINUTES,
    MEDIAN_DELAY,
    roll_up,
    aggregate_totals,
)
from holdshort.sources.tables import create_small_dataframe

_SCOPE = ["scope", "key1", "key2"]
_SCOPES = {
    "all": "'', ''",
    "network": "'', ''",
    "airline": "airline_code, ''",
    "airport": "origin, ''",
    "route": "origin, destination",
}


@dataclass(frozen=True)
class FlightFilter:
    """Flight filter criteria. Ranges are inclusive and unset fields are ignored.

    Set `origin` to select an airport, or both `origin` and `destination` to select a route.
    """

    dates: tuple[date, date] | None = None
    season: str | None = None
    hours: tuple[int, int] | None = None
    airline_code: str | None = None
    origin: str | None = None
    destination: str | None = None

    def condition(self) -> Column:
        """Build the predicate. An invalid date or time never matches a filter on that field."""
        field_names = ("season", "airline_code", "origin", "destination")
        criteria = {
            name: value
            for name in field_names
            if (value := getattr(self, name)) is not None
        }
        predicates = [col(name) == value for name, value in criteria.items()]
        if self.dates:
            start, end = self.dates
            # Stored columns enable partition and row-group pruning; flight_date is the exact filter.
            predicates.append(col("year").between(start.year, end.year))
            if start.year == end.year:
                predicates.append(col("month").between(start.month, end.month))
            predicates.append(col("flight_date").between(start, end))
        if self.hours:
            predicates.append(col("sched_dep_hour").between(*self.hours))
        return reduce(and_, predicates, lit(True))


def selection_kpis(flights: DataFrame, flight_filter: FlightFilter) -> DataFrame:
    """Compute KPIs for the filtered flights, overall ('network') and by airline, airport and route.

    Flights are scanned once. The 'all' row is the unfiltered baseline. The 'all' and 'network'
    rows are always returned, even when their counts are zero.
    """
    key_cols = ("airline_code", "origin", "destination")
    flagged = flights.withColumn("chosen", flight_filter.condition())
    # Non-matching flights count only towards 'all', so their grouping keys can be set to null.
    flagged = flagged.withColumns(
        {name: when(col("chosen"), col(name)) for name in key_cols}
    )
    scopes_sql = ", ".join(f"'{scope}', {keys}" for scope, keys in _SCOPES.items())
    placeholder_rows = [("all", "", ""), ("network", "", "")]
    scoped_totals = (
        aggregate_totals(flagged, "chosen", *key_cols, expr(ARRIVAL_MINUTES))
        .selectExpr(
            "*", f"stack({len(_SCOPES)}, {scopes_sql}) AS ({', '.join(_SCOPE)})"
        )
        .filter("chosen OR scope = 'all'")
        .unionByName(
            create_small_dataframe(
                flights.sparkSession,
                placeholder_rows,
                "scope string, key1 string, key2 string",
            ),
            allowMissingColumns=True,
        )
    )
    histograms = aggregate_totals(scoped_totals, *_SCOPE, "minutes")
    return roll_up(histograms, *_SCOPE, median_delay=MEDIAN_DELAY).selectExpr(
        *_SCOPE,
        "total_flights",
        "completed_flights",
        "late_flights AS delayed_flights",
        "on_time_pct",
        "delay_rate",
        "avg_dep_delay",
        "avg_arr_delay",
        "median_delay",
        "cancellation_rate",
        "diversion_rate",
    )
