"""Skew-aware window functions over ordered groups, such as one aircraft's legs in a day."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    expr,
    lag,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from holdshort.operators.ordering import (
    RANGE_BUCKET_COLUMN,
    dealt_by,
    repartition_by_range_bucket,
    assign_range_buckets,
)
from holdshort.sources.scratch import materialize

# Groups with at least this many rows are too large for a single task.
SKEW_THRESHOLD_ROWS = 200_000

# Expected number of sampled rows for a group exactly at the skew threshold.
_SAMPLED_ROWS = 200


@dataclass(frozen=True)
class Sequences:
    """Rows partitioned by `keys` and sorted by `order`. Rows with a null key are in no sequence.

    `order` must have no ties. Non-skewed sequences use a single window. The skewed keys listed in
    `crowded` are split into range buckets, with identical results. `rows` is the input row count,
    which determines the number of partitions.
    """

    keys: Sequence[str]
    order: Sequence[str]
    crowded: DataFrame | None = None
    rows: int = 0

    def sized_on(
        self, df: DataFrame, skew_threshold: int = SKEW_THRESHOLD_ROWS
    ) -> "Sequences":
        """Return a copy with the row count of `df` and the skewed keys detected by sampling it.

        The sample affects only the execution plan for each sequence, never the results.
        """
        fraction = min(1.0, _SAMPLED_ROWS / skew_threshold)
        sample = df.select(*self.keys).sample(fraction, seed=0).dropna()
        skewed_keys = (
            sample.groupBy(*self.keys)
            .count()
            .filter(f"count >= {skew_threshold * fraction}")
            .drop("count")
        )
        materialized_keys = (
            None
            if skewed_keys.isEmpty()
            else materialize(skewed_keys, "crowded-sequences")
        )
        return Sequences(self.keys, self.order, materialized_keys, df.count())

    def walk(
        self,
        df: DataFrame,
        position_column: str,
        previous: Mapping[str, str] | None = None,
        totals: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add a 1-based row number, lagged columns (`previous`) and running sums (`totals`).

        Both mappings are from output name to source column. All added columns are null for rows
        with a null key. If there are skewed keys, `df` is materialized, so drop unused columns first.
        """
        previous = previous or {}
        totals = totals or {}
        keys = list(self.keys)
        if self.crowded is None:
            return self._walk_whole(df, keys, position_column, previous, totals)
        df = materialize(df, "sequence-rows")
        non_skewed_df = df.join(self.crowded, keys, "left_anti").select(df.columns)
        skewed_df = df.join(self.crowded, keys, "left_semi")
        return self._walk_whole(
            non_skewed_df, keys, position_column, previous, totals
        ).unionByName(self._walk_sliced(skewed_df, position_column, previous, totals))

    def _walk_whole(
        self,
        df: DataFrame,
        keys: Sequence[str],
        position_column: str,
        previous: Mapping[str, str],
        totals: Mapping[str, str],
    ) -> DataFrame:
        keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
        # A leading hash lets the sort distinguish sequences with a numeric comparison. It also
        # salts rows with null keys, which would otherwise skew a single partition.
        partition_hash = when(keys_not_null, xxhash64(*keys)).otherwise(
            xxhash64(*keys, *self.order)
        )
        window = Window.partitionBy("_spread", *keys).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        window_columns = {
            position_column: row_number().over(window),
            **{name: lag(column).over(window) for name, column in previous.items()},
            **{
                name: F.sum(column).over(running_window)
                for name, column in totals.items()
            },
        }
        return (
            dealt_by(
                df.withColumn("_spread", partition_hash), ["_spread", *keys], self.rows
            )
            .withColumns(
                {
                    name: when(keys_not_null, value)
                    for name, value in window_columns.items()
                }
            )
            .drop("_spread")
        )

    def _walk_sliced(
        self,
        df: DataFrame,
        position_column: str,
        previous: Mapping[str, str],
        totals: Mapping[str, str],
    ) -> DataFrame:
        """Compute windows per range bucket, then carry over offsets and lags from earlier buckets."""
        bucketed = assign_range_buckets(df, [*self.keys, *self.order], self.rows)
        partitioned = repartition_by_range_bucket(
            materialize(bucketed, "sequence-slices"), self.rows
        )
        bucket_keys = [*self.keys, RANGE_BUCKET_COLUMN]
        bucket_window = Window.partitionBy(*self.keys).orderBy(RANGE_BUCKET_COLUMN)

        bucket_totals = {position_column: count("*")} | {
            name: F.sum(column) for name, column in totals.items()
        }
        carryover_exprs = {
            name: F.sum(total).over(bucket_window) - total
            for name, total in bucket_totals.items()
        }
        for name, column in previous.items():
            carryover_exprs[name] = lag(max_by(column, struct(*self.order))).over(
                bucket_window
            )
        carryover_df = partitioned.groupBy(bucket_keys).agg(
            struct(
                *[value.alias(name) for name, value in carryover_exprs.items()]
            ).alias("_handed")
        )

        adjusted_exprs = {
            position_column: f"int({position_column} + _handed.{position_column})",
            **{name: f"{name} + _handed.{name}" for name in totals},
            **{
                name: f"if({position_column} = 1, _handed.{name}, {name})"
                for name in previous
            },
        }
        without_repartition = replace(self, rows=0)
        return (
            without_repartition._walk_whole(
                partitioned, bucket_keys, position_column, previous, totals
            )
            .join(broadcast(carryover_df), bucket_keys)
            .withColumns({name: expr(value) for name, value in adjusted_exprs.items()})
            .drop(RANGE_BUCKET_COLUMN, "_handed")
        )
