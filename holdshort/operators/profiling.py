"""Column profiling for any table. Each profile is computed in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_union_agg, lit

from holdshort.functions.statistics import distinct_estimate, distinct_sketch
from holdshort.operators.reshape import aggregate_rows


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return each column's null count and percentage; `position` 1 has the most nulls."""
    metrics = {
        column: {
            "nulls": f"count(*) - count(`{column}`)",
            "null_pct": f"try_divide(100d * (count(*) - count(`{column}`)), count(*))",
        }
        for column in df.columns
    }
    position = expr("row_number() OVER (ORDER BY nulls DESC, column_name)")
    return aggregate_rows(df, "column_name", metrics).withColumn("position", position)


def profile_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, mean, sample standard deviation, min and max."""
    metrics = {
        column: {
            "known": f"count({column})",
            "mean": f"avg({column})",
            "stddev": f"stddev_samp({column})",
            "min_value": f"min({column})",
            "max_value": f"max({column})",
        }
        for column in columns
    }
    return aggregate_rows(df, "column_name", metrics)


def profile_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact distinct count, counting null as a value."""
    distinct_values = df.groupingSets([[column] for column in columns], *columns).agg(
        *[expr(f"grouping({column}) = 0 AS _of_{column}") for column in columns]
    )
    metrics = {
        column: {
            "distinct_values": f"count_if(_of_{column})",
            "has_null": f"count_if(_of_{column} AND {column} IS NULL) > 0",
        }
        for column in columns
    }
    return aggregate_rows(distinct_values, "column_name", metrics)


def estimate_distinct_counts(
    df: DataFrame, period_column: str, distinct_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Estimate distinct counts per period and overall (period 'all'), with about 1% error.

    `distinct_keys` maps each output column to the columns whose distinct combinations it counts.
    Overall counts merge the per-period HyperLogLog sketches, so only sketches are shuffled.
    """
    period_sketches = df.groupBy(col(period_column).cast("string").alias("period")).agg(
        expr("count(*) AS row_count"),
        *[
            distinct_sketch(*columns).alias(name)
            for name, columns in distinct_keys.items()
        ],
    )
    # Include empty sketches so the overall row is returned even when the input is empty.
    empty_sketches = df.limit(0).agg(
        expr("count(*) AS row_count"),
        *[
            distinct_sketch(*columns).alias(name)
            for name, columns in distinct_keys.items()
        ],
    )
    return (
        period_sketches.withColumn("period", expr("explode(array(period, 'all'))"))
        .unionByName(empty_sketches.withColumn("period", lit("all")))
        .groupBy("period")
        .agg(
            expr("sum(row_count) AS row_count"),
            *[hll_union_agg(name).alias(name) for name in distinct_keys],
        )
        .withColumns({name: distinct_estimate(name) for name in distinct_keys})
    )
