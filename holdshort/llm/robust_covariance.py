"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the fraction of a group's rows whose covariance has the
smallest determinant. As in FAST-MCD (Rousseeuw and Van Driessen, 1999), many random starts are
tried on a sample of the group. The best is then refined over all rows by concentration steps
(C-steps): select the rows nearest to the current estimate and refit on them.

Each C-step is one aggregation. Moments are summed into narrow distance bins, which are accumulated
nearest first until they cover enough rows, so no task sorts a whole group or holds it in memory.
"""

import itertools
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    floor,
    least,
    lit,
    log1p,
    row_number,
)

from holdshort.llm import runs
from holdshort.llm.workers import Batches, map_batches
from holdshort.sources.scratch import materialize

Estimator = Callable[[np.ndarray, "McdSettings"], tuple[np.ndarray, np.ndarray]]

_ESTIMATE = "centre array<double>, whitening array<double>, log_det double, gain double"
# Squared-distance bins are about 3% wide; the last is an overflow bin for all larger distances.
_BINS_PER_E, _LAST_BIN = 32, 400


@dataclass(frozen=True)
class McdSettings:
    """MCD parameters. `support` is the fraction of rows used for an estimate.

    `floors` holds one standard deviation per dimension, whose square is added to the variance.
    This keeps the covariance invertible when most rows share a value in some dimension. Iteration
    stops when the log determinant decreases by less than `tolerance`.
    """

    floors: tuple[float, ...]
    support: float = 0.6
    starts: int = 40
    start_rows: int = 500
    max_steps: int = 20
    tolerance: float = 0.02
    seed: int = 7


def fit_mcd(df: DataFrame, settings: McdSettings) -> DataFrame:
    """Fit an MCD estimate per group from rows of `group`, a unique `draw` and a vector `x`.

    The result includes the `centre` and the flattened `whitening` matrix for `squared_distance`.
    """
    sample_window = Window.partitionBy("group").orderBy("draw", "x")
    samples = (
        df.withColumn("place", row_number().over(sample_window))
        .filter(col("place") <= settings.start_rows)
        .groupBy("group")
        .agg(array_sort(collect_list("x")).alias("data"))
        .withColumn("log_det", lit(math.inf))
    )
    # Reset log_det: a sample's determinant is not comparable with one computed over all rows.
    active = _apply_estimator(samples, best_start, settings).withColumn(
        "log_det", lit(math.inf)
    )
    converged_dfs = []
    for _ in range(settings.max_steps):
        converged_dfs.append(active.filter(col("gain") <= settings.tolerance))
        active = active.filter(col("gain") > settings.tolerance)
        if active.isEmpty():
            break
        active = _apply_estimator(
            _binned_moments(df, active, settings), _estimate_from_bins, settings
        )
    for converged in converged_dfs:
        active = active.union(converged)
    return active.drop("gain")


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x` (length `n_dims`) from the row's estimate."""
    whitened = (
        " + ".join(
            f"whitening[{i * n_dims + j}] * (x[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(n_dims)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def best_start(
    points: np.ndarray, settings: McdSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Run C-steps from small random subsets; return the lowest-determinant mean and covariance."""
    rng, (n_rows, n_dims) = np.random.default_rng(settings.seed), points.shape
    ridge = np.diag(np.square(settings.floors))
    support = math.ceil(settings.support * n_rows)
    subsets = rng.random((settings.starts, n_rows)).argsort(axis=1)[:, : n_dims + 1]
    for _ in range(settings.max_steps):
        centres = points[subsets].mean(axis=1, keepdims=True)
        centred = points[subsets] - centres
        covariances = centred.mT @ centred / subsets.shape[1]
        offsets = points - centres
        distances = (offsets @ np.linalg.inv(covariances + ridge) * offsets).sum(axis=2)
        previous = subsets
        subsets = np.sort(distances.argsort(axis=1, kind="stable")[:, :support])
        if np.array_equal(previous, subsets):
            break
    best = np.linalg.slogdet(covariances + ridge).logabsdet.argmin()
    return centres[best, 0], covariances[best]


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square quantile for `dof` degrees of freedom by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, dof: int) -> float:
    powers = (dof / 2 + term for term in range(60 + int(value)))
    return sum(
        math.exp(a * math.log(value / 2) - value / 2 - math.lgamma(a + 1))
        for a in powers
    )


def _binned_moments(
    df: DataFrame, estimates: DataFrame, settings: McdSettings
) -> DataFrame:
    """Aggregate each group into sorted distance bins: index, count, sums and sums of products."""
    n_dims = len(settings.floors)
    pairs = itertools.combinations_with_replacement(range(n_dims), 2)
    terms = [
        "1D",
        *(f"x[{i}]" for i in range(n_dims)),
        *(f"x[{i}] * x[{j}]" for i, j in pairs),
    ]
    bin_index = least(
        floor(_BINS_PER_E * log1p(squared_distance(n_dims))), lit(_LAST_BIN)
    )
    return (
        df.join(estimates, "group")
        .groupBy("group", "log_det", bin_index.alias("bin"))
        .agg(
            expr(
                f"array(double(bin), {', '.join(f'sum({term})' for term in terms)}) AS sums"
            )
        )
        .groupBy("group", "log_det")
        .agg(array_sort(collect_list("sums")).alias("data"))
    )


def _estimate_from_bins(
    bins: np.ndarray, settings: McdSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance of the nearest bins, weighting the last one fractionally."""
    n_dims, counts = len(settings.floors), bins[:, 1]
    support = math.ceil(settings.support * counts.sum())
    means = (
        np.clip((support - counts.cumsum()) / counts + 1, 0, 1) @ bins[:, 2:] / support
    )
    products, (i, j) = np.zeros((n_dims, n_dims)), np.triu_indices(n_dims)
    products[i, j] = products[j, i] = means[n_dims:]
    return means[:n_dims], products - np.outer(means[:n_dims], means[:n_dims])


def _apply_estimator(
    groups: DataFrame, estimator: Estimator, settings: McdSettings
) -> DataFrame:
    """Apply an estimator to each group's `data`, recording the decrease in `log_det` as `gain`."""
    n_dims = len(settings.floors)
    # Consistency correction: the nearest rows of a normal sample underestimate its covariance.
    cutoff = chi_square_quantile(settings.support, n_dims)
    consistency = settings.support / _chi_square_cdf(cutoff, n_dims + 2)

    def estimate_batches(batches: Batches) -> Batches:
        for batch in batches:
            estimates = [
                estimator(runs.as_matrix(data.values), settings)
                for data in batch["data"]
            ]
            centres, covariances = map(np.stack, zip(*estimates, strict=True))
            covariances = consistency * covariances + np.diag(
                np.square(settings.floors)
            )
            whitening = np.linalg.inv(np.linalg.cholesky(covariances))
            log_det = np.linalg.slogdet(covariances).logabsdet
            yield pa.record_batch(
                {
                    "group": batch["group"],
                    "centre": runs.rows_as_lists(centres),
                    "whitening": runs.rows_as_lists(
                        whitening.reshape(len(estimates), -1)
                    ),
                    "log_det": log_det,
                    "gain": batch["log_det"].to_numpy() - log_det,
                }
            )

    schema = f"{groups.select('group').schema.toDDL()}, {_ESTIMATE}"
    return materialize(map_batches(groups, estimate_batches, schema), "estimates")
