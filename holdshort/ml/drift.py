"""Feature drift detection between a model's training data and later months."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr

from holdshort.functions.expressions import aliased_columns
from holdshort.ml.examples import TRAIN_FILTER
from holdshort.sources.scratch import materialize

DRIFT_THRESHOLD = 0.1
_DECIMALS = 6


def monthly_drift(
    df: DataFrame, features: Sequence[str], threshold: float = DRIFT_THRESHOLD
) -> DataFrame:
    """Compare each feature's distribution in each test month with the full training set.

    `ks_distance` is the Kolmogorov-Smirnov statistic (the largest difference between the two CDFs),
    and `drifted` is true if it exceeds `threshold`. Both are exact: rows are counted per value, and
    the counts are compared using integer arithmetic.
    """
    values_df = df.selectExpr(
        f"if({TRAIN_FILTER}, NULL, month) AS month",
        *(f"double({name}) AS {name}" for name in features),
    )
    histogram = materialize(
        values_df.unpivot("month", list(features), "feature", "value")
        .groupBy("month", "feature", "value")
        .agg(expr("count(*) AS rows")),
        "feature-values",
    )
    # Replicate the training counts for each test month.
    comparison_df = histogram.withColumn(
        "months", histogram.agg(collect_set("month")).scalar()
    )
    comparison_df = comparison_df.selectExpr(
        "feature",
        "value",
        "rows",
        "month IS NULL AS trained",
        "explode(if(month IS NULL, months, array(month))) AS month",
    )
    side_filters = {"train": "trained", "month": "NOT trained"}
    partition_by = "PARTITION BY month, feature"

    def build_scaled_cdf(side: str, other_side: str) -> str:
        cumulative_count = f"cast(sum({side}_rows) OVER ({partition_by} ORDER BY step) AS decimal(18, 0))"
        return f"{cumulative_count} * cast(sum({other_side}_rows) OVER ({partition_by}) AS decimal(18, 0))"

    sum_columns = [
        f"{side}_{suffix}" for side in side_filters for suffix in ("rows", "sum")
    ]
    exact_threshold = Fraction(str(threshold))
    pair_count = "cast(train_rows AS decimal(18, 0)) * month_rows"
    return (
        comparison_df.groupBy(
            "month", "feature", F.round("value", _DECIMALS).alias("step")
        )
        .agg(
            *(
                expr(f"sum(if({cond}, rows, 0)) AS {side}_rows")
                for side, cond in side_filters.items()
            ),
            *(
                expr(f"sum(if({cond}, rows * value, 0)) {side}_sum")
                for side, cond in side_filters.items()
            ),
        )
        .selectExpr(
            "*",
            f"{build_scaled_cdf('train', 'month')} - {build_scaled_cdf('month', 'train')} gap",
        )
        .groupBy("month", "feature")
        .agg(
            *aliased_columns(
                gap="max(abs(gap))", **{name: f"sum({name})" for name in sum_columns}
            )
        )
        .filter("train_rows > 0")
        .selectExpr(
            "month",
            "feature",
            "train_rows",
            "month_rows",
            *(f"{side}_sum / {side}_rows AS {side}_mean" for side in side_filters),
            f"double(gap) / double({pair_count}) AS ks_distance",
            f"gap * {exact_threshold.denominator} > {pair_count} * {exact_threshold.numerator} AS drifted",
        )
    )
