"""Historical delay rates by airport, airline, route and hour."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from holdshort.analytics.measures import LABELLED
from holdshort.functions.expressions import aliased_columns
from holdshort.sources.marts import MartStore, with_key_metadata
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import create_small_dataframe

# Pseudo-count of flights at the global rate added to every key, so that low-volume keys (such as
# a route with three flights) do not get extreme rates.
SMOOTHING = 100


@dataclass(frozen=True)
class RateLookup:
    """Definition of a delay rate lookup table: its name, output feature and key columns."""

    name: str
    feature: str
    keys: tuple[str, ...]

    def text_keys(self) -> tuple[str, str]:
        """Return the keys as two SQL string expressions, the second `''` for single-key lookups."""
        first, second, *_ = [*(f"string({key})" for key in self.keys), "''"]
        return first, second


RATE_LOOKUPS = (
    RateLookup("origin", "origin_delay_rate", ("origin",)),
    RateLookup("destination", "dest_delay_rate", ("destination",)),
    RateLookup("airline", "airline_delay_rate", ("airline_code",)),
    RateLookup("route", "route_delay_rate", ("origin", "destination")),
    RateLookup("origin_hour", "origin_hour_delay_rate", ("origin", "sched_dep_hour")),
    RateLookup(
        "airline_origin", "airline_origin_delay_rate", ("airline_code", "origin")
    ),
)
_LOOKUP_KEYS = tuple(
    dict.fromkeys(key for lookup in RATE_LOOKUPS for key in lookup.keys)
)
_DEFAULTS_TABLE = "inference_defaults"


@dataclass(frozen=True)
class DelayHistory:
    """The six smoothed delay rate tables, with the global rate as a fallback for unseen keys."""

    tables: dict[RateLookup, DataFrame]
    flights: int
    global_rate: float | None
    smoothing: int

    @classmethod
    def fit(cls, flights: DataFrame, smoothing: int = SMOOTHING) -> "DelayHistory":
        """Compute all six rate tables in a single scan of the labelled flights."""
        base_counts = (
            flights.filter(LABELLED)
            .groupBy(*_LOOKUP_KEYS)
            .agg(expr("count(*) AS flights"), expr("sum(is_delayed) AS late"))
        )
        grains = ", ".join(
            f"'{lookup.name}', "
            + ", ".join(k if k in lookup.keys else "NULL" for k in _LOOKUP_KEYS)
            for lookup in RATE_LOOKUPS
        )
        stack_expr = f"stack({len(RATE_LOOKUPS)}, {grains}) AS (lookup, {', '.join(_LOOKUP_KEYS)})"
        counts = materialize(
            base_counts.selectExpr(stack_expr, "flights", "late")
            .groupBy("lookup", *_LOOKUP_KEYS)
            .agg(expr("sum(flights) AS flights"), expr("sum(late) AS late")),
            "delay-history",
        )
        total, delayed = (
            counts.filter("lookup = 'origin'")
            .agg(F.sum("flights"), F.sum("late"))
            .first()
        )
        global_rate = delayed / total if total else None
        smoothed_rate = (
            f"(late + {smoothing * (global_rate or 0)!r}d) / (flights + {smoothing})"
        )
        tables = {
            lookup: counts.filter(f"lookup = '{lookup.name}'")
            .dropna(subset=lookup.keys)
            .selectExpr(*lookup.keys, "flights", f"{smoothed_rate} AS {lookup.feature}")
            for lookup in RATE_LOOKUPS
        }
        return cls(tables, total or 0, global_rate, smoothing)

    @classmethod
    def load(cls, store: MartStore) -> "DelayHistory":
        """Load a history from the saved output of `marts`."""
        tables = {lookup: store.read(f"rate_{lookup.name}") for lookup in RATE_LOOKUPS}
        return cls(tables, *store.read(_DEFAULTS_TABLE).first())

    def marts(self) -> dict[str, DataFrame]:
        """Return one mart per lookup, plus a single-row table of defaults."""
        rates = {
            f"rate_{lookup.name}": with_key_metadata(table, *lookup.keys)
            for lookup, table in self.tables.items()
        }
        defaults = create_small_dataframe(
            self.tables[RATE_LOOKUPS[0]].sparkSession,
            [(self.flights, self.global_rate, self.smoothing)],
            "flights bigint, global_delay_rate double, smoothing int",
        )
        return {**rates, _DEFAULTS_TABLE: defaults}

    def attach(self, df: DataFrame) -> DataFrame:
        """Join the six rate features onto `df`, using the global rate for unseen or null keys."""
        for lookup, table in self.tables.items():
            df = df.join(table.drop("flights"), list(lookup.keys), "left")
        if self.global_rate is None:
            return df
        return df.fillna(self.global_rate, [lookup.feature for lookup in RATE_LOOKUPS])

    def as_table(self) -> DataFrame:
        """Return all rates, including the global rate, as `(lookup, key1, key2, flights, rate)`."""
        global_keys = aliased_columns(lookup="'global'", key1="''", key2="''")
        global_df = (
            self.marts()[_DEFAULTS_TABLE]
            .filter("flights > 0")
            .select(*global_keys, "flights", col("global_delay_rate").alias("rate"))
        )
        rates = (
            table.selectExpr(
                f"'{lookup.name}'", *lookup.text_keys(), "flights", lookup.feature
            )
            for lookup, table in self.tables.items()
        )
        return reduce(lambda acc, table: acc.union(table), rates, global_df)
