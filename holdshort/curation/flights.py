"""Build the curated flights table, the quarantine table and the ledger that reconciles them."""

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, make_date, when, xxhash64

from holdshort.curation.airport_codes import CodeRecovery
from holdshort.curation.columns import (
    CAUSE_COLUMNS,
    rename_columns,
    with_calendar,
    with_outcome,
)
from holdshort.curation.ledger import RowLedger
from holdshort.errors import require
from holdshort.functions import clock
from holdshort.functions.bands import percent
from holdshort.functions.expressions import aliased_columns
from holdshort.operators.duplicates import (
    repartition_duplicate_candidates,
    first_per_key,
    flag_duplicate_candidates,
    find_duplicate_key_hashes,
)
from holdshort.operators.reshape import flag_lookup_matches
from holdshort.schema import SOURCE_KEY
from holdshort.session import run_in_parallel
from holdshort.sources import files
from holdshort.sources.scratch import materialize
from holdshort.sources.tables import read_back, read_tables, write_new_table

# Maps each origin/destination column suffix to its source column in the airports lookup.
_AIRPORT_COLUMNS = {
    "name": "airport",
    "city": "city",
    "state": "state",
    "lat": "latitude",
    "lon": "longitude",
}

CURATED_COLUMNS = (
    "flight_date",
    "year",
    "month",
    "day",
    "day_of_week",
    "airline_code",
    "airline_name",
    "flight_number",
    "tail_number",
    "origin",
    *(f"origin_{suffix}" for suffix in _AIRPORT_COLUMNS),
    "destination",
    *(f"dest_{suffix}" for suffix in _AIRPORT_COLUMNS),
    "route",
    "scheduled_departure",
    "sched_dep_min",
    "sched_dep_hour",
    "actual_dep_min",
    "sched_arr_min",
    "actual_arr_min",
    "sched_duration",
    "actual_duration",
    "air_time",
    "distance",
    "taxi_out",
    "taxi_in",
    "status",
    "cancelled_after_pushback",
    "cancellation_reason",
    "dep_delay",
    "arr_delay",
    "is_delayed",
    "is_delayed_dep",
    "delay_category",
    *CAUSE_COLUMNS,
    "time_of_day",
    "season",
    "is_weekend",
)

# Validation stages in order, each mapped to the quarantine reason for rows that fail it.
VALIDATION_CHECKS = {
    "times_valid": "invalid_time",
    "airlines_matched": "unknown_airline",
    "airports_matched": "unknown_airport",
}
_FIRST_FAILURE = " ".join(
    f"WHEN {check} IS NOT TRUE THEN '{reason}'"
    for check, reason in VALIDATION_CHECKS.items()
)
_REASON = f"CASE {_FIRST_FAILURE} END AS reason"


def deduplicate(raw: DataFrame) -> DataFrame:
    """Deterministically keep one row per flight key, sorting only the duplicate candidates."""
    duplicate_hashes = find_duplicate_key_hashes(raw, SOURCE_KEY)
    flagged = flag_duplicate_candidates(raw, SOURCE_KEY, duplicate_hashes)
    candidates = repartition_duplicate_candidates(
        flagged.filter("contested"), SOURCE_KEY, duplicate_hashes
    )
    deduplicated_candidates = first_per_key(candidates, SOURCE_KEY)
    return (
        flagged.filter("NOT contested").union(deduplicated_candidates).drop("contested")
    )


def write_deduplicated(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write deduplicated flights, publishing only if the row and distinct key counts match."""
    spark = raw.sparkSession
    deduplicated = deduplicate(raw)
    with files.staging_folder(spark, output_dir) as staging_dir:
        write = partial(write_new_table, deduplicated, staging_dir, "flights")
        row_count, key_count = run_in_parallel(
            spark, [write, raw.select(*SOURCE_KEY).distinct().count]
        )
        require(
            row_count == key_count,
            f"deduplication left {row_count} rows instead of {key_count}",
        )
        files.promote_staged_paths(
            spark, staging_dir, output_dir, files.list_folder(spark, staging_dir)
        )
    return read_back(deduplicated, output_dir, "flights")


class Curation:
    """Pipeline that applies airport code recovery, deduplication and lookup joins to raw flights.

    The curated rows, quarantined rows and expected counts each use a separate implementation of
    the validation checks, so that row count reconciliation catches a bug in any one of them.
    """

    def __init__(
        self,
        raw: DataFrame,
        airlines: DataFrame,
        airports: DataFrame,
        other_months: DataFrame | None = None,
    ):
        self.recovery = CodeRecovery(raw, other_months)
        self.airlines = airlines
        self.airports = airports

    @cached_property
    def flights(self) -> DataFrame:
        """The curated table. The inner joins drop only rows that appear in `quarantine`."""
        airline_names = self.airlines.selectExpr(
            "iata_code AS airline_code", "airline AS airline_name"
        )
        deduplicated_candidates = self._doubtful.filter("contested").drop("reason")
        deduplicated = self._flagged.filter("NOT contested").unionByName(
            deduplicated_candidates
        )
        valid_time_flights = rename_columns(deduplicated.filter(_has_valid_times()))
        flights = with_outcome(valid_time_flights.join(airline_names, "airline_code"))
        for join_key, prefix in (("origin", "origin"), ("destination", "dest")):
            airport_cols = [
                f"{source} AS {prefix}_{suffix}"
                for suffix, source in _AIRPORT_COLUMNS.items()
            ]
            flights = flights.join(
                self.airports.selectExpr(f"iata_code AS {join_key}", *airport_cols),
                join_key,
            )
        # Dates are already validated. Rechecking them generates a method too large to compile.
        flight_date = make_date("year", "month", "day")
        return (
            with_calendar(flights)
            .withColumn("flight_date", flight_date)
            .selectExpr(*CURATED_COLUMNS)
        )

    def quarantine(self) -> DataFrame:
        """Return rejected rows with their source columns and the first failure reason."""
        return self._doubtful.filter("reason IS NOT NULL").drop("contested")

    def ledger(self, curated_count: int, quarantined: DataFrame) -> RowLedger:
        """Reconcile row counts per stage, given the `flights` count and the `quarantine` rows.

        Raises if the number of rows a stage drops disagrees with the expected counts in `_census`.
        """
        sum_exprs = [
            f"ifnull(sum({name}), 0) AS {name}" for name in self._census.columns[1:]
        ]
        count_actions = [
            self.recovery.raw_rows,
            self._census.selectExpr(*sum_exprs).first,
            lambda: dict(quarantined.groupBy("reason").count().collect()),
        ]
        raw_count, expected, reason_counts = run_in_parallel(
            self.airlines.sparkSession, count_actions
        )
        ledger = RowLedger(raw_count)
        ledger.record("codes_recovered", expected.rows, lost=0)
        ledger.record(
            "deduplicated",
            curated_count + sum(reason_counts.values()),
            lost=expected.surplus,
        )
        for stage, reason in VALIDATION_CHECKS.items():
            ledger.record(
                stage,
                ledger.rows - reason_counts.get(reason, 0),
                lost=expected[f"surely_{reason}"],
                at_most=expected[f"maybe_{reason}"],
            )
        return ledger

    def month_health(self) -> DataFrame:
        """Return monthly data quality metrics before and after curation.

        The month with recovered airport codes should be consistent with the other months.
        """
        origin_counts = self.recovery.raw.groupBy("month", "origin_airport").count()
        raw_stats = (
            flag_lookup_matches(
                origin_counts, "origin_airport", self.airports, "iata_code", "listed"
            )
            .groupBy("month")
            .agg(
                expr("sum(count) AS raw_flights"),
                expr("sum(if(listed, count, 0)) AS raw_with_metadata"),
            )
        )
        curated_stats = self.flights.groupBy("month").agg(
            expr("count(*) AS flights"),
            expr("count(DISTINCT origin) AS airports"),
            percent("sum(is_delayed)", "count(is_delayed)").alias("delay_rate"),
        )
        return raw_stats.join(curated_stats, "month", "left").fillna(
            0, ["flights", "airports"]
        )

    @cached_property
    def _recovered(self) -> DataFrame:
        return self.recovery.recovered_flights()

    @cached_property
    def _repeated(self) -> DataFrame:
        return self._census.selectExpr("key_hash", "rows AS key_rows").dropna()

    @cached_property
    def _flagged(self) -> DataFrame:
        return flag_duplicate_candidates(self._recovered, SOURCE_KEY, self._repeated)

    @cached_property
    def _doubtful(self) -> DataFrame:
        """One materialized row per flight that has duplicates or a quarantine `reason`."""
        df = self._flagged.withColumn("times_valid", _has_valid_times())
        df = flag_lookup_matches(
            df, "airline", self.airlines, "iata_code", "airlines_matched"
        )
        df = flag_lookup_matches(
            df, "origin_airport", self.airports, "iata_code", "from_listed"
        )
        df = flag_lookup_matches(
            df, "destination_airport", self.airports, "iata_code", "to_listed"
        )
        df = df.withColumn("airports_matched", expr("from_listed AND to_listed"))
        df = df.selectExpr(*self._flagged.columns, _REASON)
        duplicate_or_invalid = df.filter("contested OR reason IS NOT NULL")
        deduplicated = first_per_key(
            repartition_duplicate_candidates(
                duplicate_or_invalid, SOURCE_KEY, self._repeated
            ),
            SOURCE_KEY,
        )
        return materialize(deduplicated, "doubtful-flights")

    @cached_property
    def _census(self) -> DataFrame:
        """Expected drop counts per stage, computed from flight keys independently of deduplication.

        Each duplicated flight has its own row, keyed by `key_hash`; all other flights share one.
        If a flight's duplicates have different destinations, only lower and upper bounds are known.
        """
        airline_codes, airport_codes = (
            table.select("iata_code") for table in (self.airlines, self.airports)
        )
        origin = col("origin_airport")
        destination = col("destination_airport")
        checks = {
            "times_valid": _has_valid_times(),
            "airlines_matched": col("airline").isin(airline_codes),
            "airports_matched": origin.isin(airport_codes)
            & destination.isin(airport_codes),
        }
        failure_flags = {
            f"{prefix}_{reason}": f"{agg_func}(reason <=> '{reason}')"
            for reason in VALIDATION_CHECKS.values()
            for prefix, agg_func in (("surely", "every"), ("maybe", "some"))
        }
        failure_counts = {flag: f"count_if({flag})" for flag in failure_flags}
        return materialize(
            self._recovered.withColumns(checks)
            .selectExpr(*SOURCE_KEY, _REASON)
            .groupBy(*SOURCE_KEY)
            .agg(*aliased_columns(copies="count(*)", **failure_flags))
            .groupBy(when(col("copies") > 1, xxhash64(*SOURCE_KEY)).alias("key_hash"))
            .agg(
                *aliased_columns(
                    rows="sum(copies)", surplus="sum(copies - 1)", **failure_counts
                )
            ),
            "census",
        )


def read_curation(spark: SparkSession, raw_dir: str) -> Curation:
    """Create a `Curation` from the flights and lookup tables in `raw_dir`."""
    return Curation(*read_tables(spark, raw_dir, "flights", "airlines", "airports"))


def _has_valid_times() -> Column:
    return clock.is_real_date("year", "month", "day") & clock.is_clock_time(
        "scheduled_departure"
    )
