"""Skew-tolerant group aggregates and running totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from holdshort.operators.ordering import RANGE_BUCKET_COLUMN, assign_range_buckets
from holdshort.sources.scratch import materialize


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_minimum(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the group's minimum `value_col` to each row. Keys must not be null.

    Groups are salted by value, so the task that combines a group receives only one row per salt.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(value_col), lit(shuffle_partitions(df)))
    )
    minima = (
        salted.groupBy(*keys, "_salt")
        .agg(F.min(value_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(Window.partitionBy(*keys)))
    )
    return salted.join(minima, [*keys, "_salt"]).drop("_salt")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running total of `value` within each group, excluding the current row.

    Rows are range-partitioned into buckets of similar size. Each bucket computes a local running
    total, offset by the total of the preceding buckets. Null is treated as a regular key, and ties
    in `order_by` are broken arbitrarily. Bucket boundaries are sampled, so `df` is computed twice.
    """
    keyed = df.withColumns({"_group": struct(*keys or [lit(0)]), "_value": value})
    bucketed = materialize(assign_range_buckets(keyed, [*keys, *order_by]), "slices")
    offset_window = Window.partitionBy("_group").orderBy(RANGE_BUCKET_COLUMN)
    offsets = (
        bucketed.groupBy("_group", RANGE_BUCKET_COLUMN)
        .agg(F.sum("_value").alias("_total"))
        .withColumn("_offset", F.sum("_total").over(offset_window) - col("_total"))
    )
    running_window = (
        Window.partitionBy("_group", RANGE_BUCKET_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    preceding_total = (
        col("_offset") + F.sum("_value").over(running_window) - col("_value")
    )
    return bucketed.join(offsets, ["_group", RANGE_BUCKET_COLUMN]).select(
        *df.columns, preceding_total.alias(output_col)
    )
