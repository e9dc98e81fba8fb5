"""Temporary views over the source tables, for analysts who prefer SQL."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr

from holdshort.analytics.airlines import select_airline_names
from holdshort.analytics.measures import COMPLETED
from holdshort.functions.bands import percent
from holdshort.operators.reshape import compare_row_counts
from holdshort.schema import DELAY_THRESHOLD_MINUTES
from holdshort.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

AIRLINE_SUMMARY_SQL = f"""
WITH departures AS (
    SELECT airline, origin_airport,
           count(*) AS flights,
           sum(departure_delay) AS dep_minutes, count(departure_delay) AS dep_known,
           sum(arrival_delay) AS arr_minutes, count(arrival_delay) AS arr_known,
           max(arrival_delay) AS worst,
           count_if(arrival_delay >= {DELAY_THRESHOLD_MINUTES}) AS late
    FROM flights
    WHERE NOT (cancelled <=> 1 OR diverted <=> 1)
    GROUP BY airline, origin_airport
)
SELECT d.airline AS airline_code,
       l.airline AS airline_name,
       sum(d.flights) AS total_flights,
       count(DISTINCT p.state) AS origin_states,
       try_divide(sum(d.dep_minutes), sum(d.dep_known)) AS avg_dep_delay,
       try_divide(sum(d.arr_minutes), sum(d.arr_known)) AS avg_arr_delay,
       max(d.worst) AS max_arr_delay,
       sum(d.late) AS late_flights,
       try_divide(100d * sum(d.late), sum(d.arr_known)) AS delay_rate
FROM departures d
LEFT JOIN airlines l ON l.iata_code = d.airline
LEFT JOIN airports p ON p.iata_code = d.origin_airport
GROUP BY d.airline, l.airline
"""


def register_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Register each table as a temporary view and return the views' column metadata."""
    columns = []
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
        dtypes = spark.table(name).dtypes
        log.info("view %s: %s", name, ", ".join(column for column, _ in dtypes))
        columns += [
            (name, position, *column) for position, column in enumerate(dtypes, start=1)
        ]
    return create_small_dataframe(
        spark, columns, "view string, position int, column string, type string"
    )


def airline_summary(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute the DataFrame API equivalent of `AIRLINE_SUMMARY_SQL` from standardised flights."""
    return (
        flights.filter(COMPLETED)
        .join(airports.selectExpr("iata_code AS origin", "state"), "origin", "left")
        .groupBy("airline_code")
        .agg(
            count("*").alias("total_flights"),
            count_distinct("state").alias("origin_states"),
            avg("dep_delay").alias("avg_dep_delay"),
            avg("arr_delay").alias("avg_arr_delay"),
            F.max("arr_delay").alias("max_arr_delay"),
            expr("count_if(is_delayed = 1) AS late_flights"),
            percent("sum(is_delayed)", "count(is_delayed)").alias("delay_rate"),
        )
        .join(select_airline_names(airlines), "airline_code", "left")
    )


def run_validated_sql(
    spark: SparkSession, statement: str, expected: DataFrame
) -> DataFrame:
    """Run SQL against the registered views and validate the result against `expected`.

    Validation is lazy: the job that evaluates the result computes both and fails if they differ.
    """
    actual = spark.sql(statement)
    validated_count_sql = "if(firsts = seconds, firsts, raise_error('the SQL and the DataFrame form disagree'))"
    row_copies = expr(f"explode(array_repeat(0, int({validated_count_sql})))")
    return (
        compare_row_counts(actual, expected)
        .select("*", row_copies)
        .select(*actual.columns)
    )
