"""Top-N, ranking, median and partitioning helpers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    isnull,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from holdshort.sources.scratch import materialize

RANGE_BUCKET_COLUMN = "_slice"

# Target rows per task. Sorting this many narrow rows takes a few hundred megabytes.
TASK_ROWS = 500_000


def top_n(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top `limit` rows with a leading `position` column, using a per-partition top-N."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int = 1
) -> DataFrame:
    """Return the top `limit` rows per group with their `position`, pruning before the shuffle."""
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {limit}")


def rank_in_small_group(value: str, within: Sequence[str] = ()) -> Column:
    """Return the ascending rank of `value` within its group, or null if the value is null.

    Each group is sorted in a single task, so use this for small aggregates such as one row per
    airline. Use `with_ranks` for large inputs.
    """
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    return expr(
        f"if(({value}) IS NULL, NULL, rank() OVER ({partition_clause} ORDER BY {value} NULLS LAST))"
    )


def with_ranks(
    df: DataFrame, value: Column, asc_column: str, desc_column: str | None = None
) -> DataFrame:
    """Add ascending and optional descending ranks to a table of any size; nulls are not ranked."""
    # Null values need no ordering, so salt them across the last buckets to avoid skew.
    null_salt = when(isnull("_value"), xxhash64(*df.columns))
    bucketed = assign_range_buckets(
        df.withColumn("_value", value), [asc_nulls_last("_value"), null_salt]
    )
    materialized = materialize(bucketed, "ranks")
    offsets = (
        materialized.groupBy(RANGE_BUCKET_COLUMN)
        .agg(expr("count(_value) AS _ranked"))
        .selectExpr(
            RANGE_BUCKET_COLUMN,
            f"sum(_ranked) OVER (ORDER BY {RANGE_BUCKET_COLUMN}) - _ranked AS _lower",
            f"sum(_ranked) OVER (ORDER BY {RANGE_BUCKET_COLUMN} DESC) - _ranked AS _higher",
        )
    )
    ranks = {
        asc_column: (
            col("_lower") + rank_in_small_group("_value", [RANGE_BUCKET_COLUMN])
        ).cast("int")
    }
    if desc_column:
        ranks[desc_column] = (
            col("_higher") + rank_in_small_group("-_value", [RANGE_BUCKET_COLUMN])
        ).cast("int")
    return (
        materialized.join(offsets, RANGE_BUCKET_COLUMN)
        .withColumns(ranks)
        .selectExpr(*df.columns, *ranks)
    )


def assign_range_buckets(
    df: DataFrame, order: Sequence[Column | str], rows: int = 0
) -> DataFrame:
    """Range-partition into similarly sized buckets, numbered in order in `RANGE_BUCKET_COLUMN`.

    The range boundaries are sampled, so the result must be read only once or be materialized.
    Pass the row count as `rows` so that a large table gets more buckets instead of larger ones.
    """
    partition_args = (
        [get_partition_count(rows)]
        if needs_more_partitions_than_cores(df.sparkSession, rows)
        else []
    )
    return df.repartitionByRange(*partition_args, *order).withColumn(
        RANGE_BUCKET_COLUMN, spark_partition_id()
    )


def repartition_by_range_bucket(df: DataFrame, rows: int) -> DataFrame:
    """Put each range bucket of a large table in its own partition, avoiding hash collisions."""
    if not needs_more_partitions_than_cores(df.sparkSession, rows):
        return df
    return df.repartitionById(get_partition_count(rows), col(RANGE_BUCKET_COLUMN))


def histogram_median_sql(value: str, rows: str) -> str:
    """Build a SQL aggregate for the exact lower median of a histogram of integers, such as minutes.

    Each input row holds a `value` and its frequency in `rows`, which keeps the per-group sort small.
    """
    not_null_filter = f"FILTER (WHERE {value} IS NOT NULL)"
    histogram = f"sort_array(collect_list(struct({value} AS value, {rows} AS rows)) {not_null_filter})"
    initial_state = (
        f"struct(sum({rows}) {not_null_filter} AS ahead, int(NULL) AS value)"
    )
    merge_expr = "struct(m.ahead - 2 * bin.rows AS ahead, if(m.ahead > 0, bin.value, m.value) AS value)"
    return f"aggregate({histogram}, {initial_state}, (m, bin) -> {merge_expr}).value"


def dealt_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Repartition by `keys` to about `TASK_ROWS` rows per partition before a sort or count.

    Spark sizes partitions by compressed bytes, which greatly underestimates sort memory. Returns
    `df` unchanged if one partition per core is enough for the row count in `rows`.
    """
    if not needs_more_partitions_than_cores(df.sparkSession, rows):
        return df
    return df.repartition(get_partition_count(rows), *keys)


def get_partition_count(rows: int) -> int:
    """Return the number of partitions needed at `TASK_ROWS` rows per partition."""
    return math.ceil(rows / TASK_ROWS)


def needs_more_partitions_than_cores(spark: SparkSession, rows: int) -> bool:
    """Return whether one partition per core would exceed `TASK_ROWS` rows per partition."""
    return rows > TASK_ROWS * spark.sparkContext.defaultParallelism
