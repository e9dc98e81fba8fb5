"""Evaluation metrics for flights with an `is_delayed` label and a predicted `probability`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lag, row_number

from holdshort.functions.expressions import aliased_columns
from holdshort.operators.ordering import RANGE_BUCKET_COLUMN, assign_range_buckets

# Candidate decision thresholds, in percent.
THRESHOLDS = tuple(range(20, 81, 5))

_VALID = "is_delayed IN (0, 1) AND probability BETWEEN 0 AND 1"
_CLASS_SIZES = {
    "late": "count_if(is_delayed = 1)",
    "on_time": "count_if(is_delayed = 0)",
}


def threshold_sweep(
    scores: DataFrame, model_col: str, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute each model's confusion matrix and metrics at every threshold in a single scan.

    `model_col` is the column that identifies the model. `is_best` marks each model's highest F1.
    """
    positive_counts = ", ".join(
        f"struct({pct} AS threshold_pct,"
        f" count_if(is_delayed = 1 AND probability >= {pct / 100}d) AS tp,"
        f" count_if(is_delayed = 0 AND probability >= {pct / 100}d) AS fp)"
        for pct in thresholds
    )
    f1_window = Window.partitionBy(model_col).orderBy(desc("f1"), "threshold_pct")
    return (
        scores.filter(_VALID)
        .groupBy(model_col)
        .agg(*aliased_columns(**_CLASS_SIZES, flagged=f"array({positive_counts})"))
        .selectExpr(model_col, "late", "on_time", "inline(flagged)")
        .selectExpr(
            model_col,
            "threshold_pct",
            "tp",
            "fp",
            "late - tp AS fn",
            "on_time - fp AS tn",
        )
        .selectExpr(
            "*",
            "ifnull(try_divide(tp, tp + fp), 0) AS precision",
            "ifnull(try_divide(tp, tp + fn), 0) AS recall",
            "ifnull(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1",
            "(tp + tn) / (tp + fp + fn + tn) AS accuracy",
        )
        .withColumn("is_best", row_number().over(f1_window) == 1)
    )


def roc_auc(scores: DataFrame, model_col: str) -> DataFrame:
    """Compute exact ROC-AUC per model: the probability a delayed flight outscores an on-time one.

    Ties count as 0.5. Distinct scores are range-bucketed so that no task sorts all of a model's
    scores. Pairs within a bucket are counted locally, and cross-bucket pairs from bucket totals.
    """
    score_counts = (
        scores.filter(_VALID)
        .groupBy(model_col, "probability")
        .agg(*aliased_columns(**_CLASS_SIZES))
    )
    running_negatives = f"sum(on_time) OVER (PARTITION BY {model_col}, {RANGE_BUCKET_COLUMN} ORDER BY probability)"
    prior_bucket_negatives = f"sum(on_time) OVER (PARTITION BY {model_col} ORDER BY {RANGE_BUCKET_COLUMN}) - on_time"
    sums = [expr(f"sum({name}) AS {name}") for name in ("late", "on_time", "wins")]
    return (
        assign_range_buckets(score_counts, [model_col, "probability"])
        .withColumn("wins", expr(f"late * ({running_negatives} - on_time / 2)"))
        .groupBy(model_col, RANGE_BUCKET_COLUMN)
        .agg(*sums)
        .withColumn("wins", expr(f"wins + double(late) * ({prior_bucket_negatives})"))
        .groupBy(model_col)
        .agg(*sums)
        .selectExpr(
            model_col,
            "late + on_time AS scored_rows",
            "late AS positives",
            "on_time / (late + on_time) AS baseline_accuracy",
            "try_divide(wins, double(late) * on_time) AS roc_auc",
        )
    )


def leaderboard(scores: DataFrame, model_col: str) -> DataFrame:
    """Return the `roc_auc` results with each model's gain over the previous model."""
    previous_auc = lag("roc_auc").over(Window.orderBy(model_col))
    return roc_auc(scores, model_col).withColumn(
        "auc_gain", col("roc_auc") - previous_auc
    )
