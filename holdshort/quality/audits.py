"""Data quality checks that report defects and structural nulls in the raw flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from holdshort.functions.bands import percent
from holdshort.operators.duplicates import repeated_keys
from holdshort.operators.ordering import top_n
from holdshort.operators.reshape import aggregate_rows, flag_lookup_matches
from holdshort.schema import DELAY_CAUSES, DELAY_THRESHOLD_MINUTES, SOURCE_KEY

CLOCK_COLUMNS = (
    "scheduled_departure",
    "departure_time",
    "scheduled_arrival",
    "arrival_time",
)

_ROW_CHECKS = {
    "total": "true",
    "non_iata_origin": "length(origin_airport) != 3",
    "unmatched_origin": "located IS NULL",
    "origin_without_coordinates": "NOT located",
    "cancelled": "cancelled = 1",
    "diverted": "diverted = 1",
    "cancelled_after_pushback": "cancelled = 1 AND departure_delay IS NOT NULL",
    "null_tail_number": "tail_number IS NULL",
    "null_arrival_delay": "arrival_delay IS NULL",
    "departed_early": "departure_delay < 0",
    "departed_on_time": f"departure_delay BETWEEN 0 AND {DELAY_THRESHOLD_MINUTES}",
    "departed_late": f"departure_delay > {DELAY_THRESHOLD_MINUTES}",
}
_DUPLICATE_CHECKS = {
    "exact_duplicates": "copies - versions",
    "key_collisions": "copies - 1",
}
_HAS_COORDINATES = "latitude IS NOT NULL AND longitude IS NOT NULL"


def count_findings(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Count the rows matching each defect or category; a row may match several findings."""
    origins = airports.selectExpr(
        "iata_code AS origin_airport", f"{_HAS_COORDINATES} AS located"
    )
    row_findings = aggregate_rows(
        raw.join(origins, "origin_airport", "left"),
        "finding",
        {
            name: {"affected": f"count_if({condition})"}
            for name, condition in _ROW_CHECKS.items()
        },
    )
    duplicate_findings = aggregate_rows(
        key_collisions(raw),
        "finding",
        {
            name: {"affected": f"ifnull(sum({expr}), 0)"}
            for name, expr in _DUPLICATE_CHECKS.items()
        },
    )
    total_expr = "max(if(finding = 'total', affected, NULL)) OVER ()"
    return row_findings.unionByName(duplicate_findings).withColumn(
        "pct", percent("affected", total_expr)
    )


def key_collisions(raw: DataFrame) -> DataFrame:
    """Return duplicate flight keys, flagged as `conflicting` when their records differ."""
    return repeated_keys(raw, SOURCE_KEY).selectExpr("*", "versions > 1 AS conflicting")


def audit_structural_nulls(raw: DataFrame) -> DataFrame:
    """Profile nulls by flight outcome. Nulls explained by the outcome must not be imputed."""
    outcome = F.expr(
        f"""CASE WHEN cancelled = 1 THEN 'cancelled' WHEN diverted = 1 THEN 'diverted'
                 WHEN arrival_delay IS NULL THEN 'unknown'
                 WHEN arrival_delay >= {DELAY_THRESHOLD_MINUTES} THEN 'late' ELSE 'on_time' END AS outcome"""
    )
    usually_populated = ("departure_delay", "arrival_delay", "air_time")
    usually_null = (
        "cancellation_reason",
        *(c for c in raw.columns if c in DELAY_CAUSES.values()),
    )
    return raw.groupBy(outcome).agg(
        F.expr("count(*) AS flights"),
        *[
            F.expr(f"count_if({column} IS NULL) AS null_{column}")
            for column in usually_populated
        ],
        *[F.expr(f"count({column}) AS has_{column}") for column in usually_null],
    )


def audit_code_format_by_month(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Count origin code formats per month, and the flights an inner join to airports would drop."""
    origin_counts = raw.groupBy("month", "origin_airport").agg(
        F.expr("count(*) AS rows")
    )
    return (
        flag_lookup_matches(
            origin_counts, "origin_airport", airports, "iata_code", "listed"
        )
        .groupBy("month")
        .agg(
            F.expr("sum(rows) AS flights"),
            F.expr("sum(if(length(origin_airport) = 3, rows, 0)) AS three_char"),
            F.expr("sum(if(length(origin_airport) = 3, 0, rows)) AS other_format"),
            F.expr("sum(if(listed, 0, rows)) AS unmatched"),
        )
        .withColumn("unmatched_pct", percent("unmatched", "flights"))
    )


def audit_referential_integrity(
    raw: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find codes missing from the lookups, unused lookup rows and airports without coordinates."""
    code_usage = (
        raw.groupBy("airline", "origin_airport", "destination_airport")
        .count()
        .selectExpr(
            """stack(3, 'airline', airline, count, 0L,
                        'airport', origin_airport, count, 0L,
                        'airport', destination_airport, 0L, count) AS (kind, code, own, inbound)"""
        )
        .groupBy("kind", "code")
        .agg(F.expr("sum(own) AS own"), F.expr("sum(inbound) AS inbound"))
    )
    lookup_codes = airlines.selectExpr(
        "'airline' AS kind", "iata_code AS code", "true AS located"
    ).union(airports.selectExpr("'airport'", "iata_code", _HAS_COORDINATES))
    unknown_label = "if(kind = 'airline', 'unknown_airline', 'unknown_origin')"
    return (
        code_usage.join(lookup_codes, ["kind", "code"], "full")
        .selectExpr(
            "code",
            f"""stack(4, {unknown_label}, located IS NULL AND own > 0, own,
                         'unknown_destination', located IS NULL AND inbound > 0, inbound,
                         'unused_' || kind, own IS NULL, 0L,
                         'no_coordinates', NOT located, ifnull(own, 0))
                AS (problem, found, flights)""",
        )
        .filter("found")
        .select("problem", "code", "flights")
    )


def audit_clock_ranges(
    raw: DataFrame, columns: Sequence[str] = CLOCK_COLUMNS
) -> DataFrame:
    """Count HHMM values that are out of range, have invalid minutes or encode midnight as 2400."""
    metrics = {
        column: {
            "nulls": f"count_if({column} IS NULL)",
            "min_value": f"min({column})",
            "max_value": f"max({column})",
            "out_of_range": f"count_if({column} < 0 OR {column} > 2400)",
            "bad_minutes": f"count_if({column} % 100 >= 60)",
            "at_2400": f"count_if({column} = 2400)",
        }
        for column in columns
    }
    return aggregate_rows(raw, "column_name", metrics)


def get_extreme_delays(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the longest departure delays, uncapped, to check whether the outliers are genuine."""
    flight_columns = (
        "month",
        "day",
        "airline",
        "origin_airport",
        "destination_airport",
    )
    outcome_columns = ("arrival_delay", "cancelled", "diverted")
    delays = raw.filter("departure_delay IS NOT NULL").select(
        *flight_columns, "departure_delay", *outcome_columns
    )
    tie_breakers = [
        asc_nulls_last(column) for column in (*flight_columns, *outcome_columns)
    ]
    return top_n(delays, [desc("departure_delay"), *tie_breakers], limit)
