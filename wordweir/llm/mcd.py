"""Minimum covariance determinant (MCD) estimation for any number of groups at once, using DataFrame operations.

Runs concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic initial estimates, adding a
fixed diagonal to every covariance as in the regularised estimator of Boudt et al. (2020). Each point has a group
key ``scope`` and a vector ``x``. Models stay in a DataFrame and are updated only from partial sums and counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordweir.operators.keyed import join_skewed, top_n_by_key
from wordweir.session import MaterializeFn

# A model takes about 500 bytes.
MAX_BROADCAST_MODELS = 50_000

_FIT_KEYS = ["scope", "start"]
_REWEIGHTING_QUANTILE = 0.975
# Quantiles are computed from histograms with this many bins per unit, which makes them independent of row order.
_BINS = 128


def squared_distance(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of ``x``, using the ``mean`` and ``precision`` in the same row."""
    terms = (
        f"{1 + (i != j)} * precision[{i * n_dims + j}] * (x[{i}] - mean[{i}]) * (x[{j}] - mean[{j}])"
        for i in range(n_dims)
        for j in range(i + 1)
    )
    return F.expr(" + ".join(terms))


def fit(
    points: DataFrame,
    min_stddevs: Sequence[float],
    support_fraction: float,
    tolerance: float,
    materialize_fn: MaterializeFn,
) -> DataFrame:
    """Estimate the reweighted ``mean`` and ``precision`` (inverse covariance, row-major) for each scope.

    The raw estimate uses ``support_fraction`` of a scope's points. A fit converges when an iteration lowers its
    log-determinant by less than ``tolerance``. ``min_stddevs`` are the minimum standard deviations; they bound
    the determinant from below, which guarantees termination.
    """
    distance = squared_distance(len(min_stddevs))
    iterations = [
        active_models := materialize_fn(_compute_initial_estimates(points, min_stddevs))
    ]
    can_broadcast = active_models.count() <= MAX_BROADCAST_MODELS

    def join_points(models: DataFrame) -> DataFrame:
        return join_skewed(
            points, F.broadcast(models) if can_broadcast else models, ["scope"]
        )

    while not active_models.isEmpty():
        distance_bin = F.floor(F.log(F.greatest(distance, F.lit(1e-4))) * _BINS)
        cutoffs = _find_quantile_bin(
            join_points(active_models), _FIT_KEYS, distance_bin, support_fraction
        )
        support_points = join_points(active_models.join(cutoffs, _FIT_KEYS)).filter(
            distance_bin <= F.col("bin")
        )
        refitted_models = _estimate_gaussian(
            support_points,
            [*_FIT_KEYS, F.col("log_det").alias("last_log_det")],
            min_stddevs,
            support_fraction,
        )
        iterations.append(materialize_fn(refitted_models))
        active_models = iterations[-1].filter(
            F.col("log_det") < F.col("last_log_det") - tolerance
        )

    all_models = reduce(
        DataFrame.unionByName,
        (df.select(*_FIT_KEYS, "mean", "precision", "log_det") for df in iterations),
    )
    best_models = top_n_by_key(
        all_models, ["scope"], [F.round("log_det", 9), "start"], 1
    )
    inliers = join_points(best_models).filter(
        distance <= chi_square_quantile(_REWEIGHTING_QUANTILE, len(min_stddevs))
    )
    return materialize_fn(
        _estimate_gaussian(inliers, ["scope"], min_stddevs, _REWEIGHTING_QUANTILE).drop(
            "log_det"
        )
    )


def chi_square_quantile(probability: float, n_dims: int) -> float:
    """Return the chi-square quantile: the squared distance enclosing ``probability`` of a normal distribution."""
    low, high = 0.0, 100.0 + 10 * n_dims
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _chi_square_cdf(middle, n_dims) < probability
            else (low, middle)
        )
    return high


def _chi_square_cdf(value: float, n_dims: int) -> float:
    exponents = (n_dims / 2 + k for k in range(400))
    return math.fsum(
        math.exp(exponent * math.log(value / 2) - value / 2 - math.lgamma(exponent + 1))
        for exponent in exponents
    )


def _compute_initial_estimates(
    points: DataFrame, min_stddevs: Sequence[float]
) -> DataFrame:
    """Return the classical estimate and a diagonal-covariance estimate centred on the coordinate-wise median."""
    coordinates = points.select("scope", F.posexplode("x").alias("axis", "value"))
    medians = _find_quantile_bin(
        coordinates, ["scope", "axis"], F.round(F.col("value") * _BINS), 0.5
    )
    median_vector = F.sort_array(
        F.collect_list(F.struct("axis", (F.col("bin") / _BINS).alias("value")))
    )["value"]
    diagonal_precision = [
        (i == j) / min_stddevs[i] ** 2
        for i, j in product(range(len(min_stddevs)), repeat=2)
    ]
    median_models = (
        medians.groupBy("scope")
        .agg(median_vector.alias("mean"))
        .withColumn("precision", F.lit(diagonal_precision))
    )
    classical_models = _estimate_gaussian(points, ["scope"], min_stddevs, 1.0).drop(
        "log_det"
    )
    initial_models = median_models.withColumn("start", F.lit("median")).unionByName(
        classical_models.withColumn("start", F.lit("classical"))
    )
    return initial_models.withColumn("log_det", F.lit(math.inf))


def _find_quantile_bin(
    df: DataFrame, keys: Sequence[str], bin_col: Column, quantile: float
) -> DataFrame:
    """Return the lowest ``bin`` per key at which the cumulative fraction of rows reaches ``quantile``."""
    key_window = Window.partitionBy(*keys)
    reaches_quantile = F.sum("count").over(
        key_window.orderBy("bin")
    ) >= quantile * F.sum("count").over(key_window)
    histogram = df.groupBy(*keys, bin_col.alias("bin")).count()
    return (
        histogram.withColumn("reached", reaches_quantile)
        .filter("reached")
        .groupBy(*keys)
        .agg(F.min("bin").alias("bin"))
    )


def _estimate_gaussian(
    points: DataFrame,
    keys: Sequence[str | Column],
    min_stddevs: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Estimate ``mean``, ``precision`` and ``log_det``, treating the points as the central ``support_fraction`` of a Gaussian."""
    n_dims = len(min_stddevs)
    consistency_factor = support_fraction / _chi_square_cdf(
        chi_square_quantile(support_fraction, n_dims), n_dims + 2
    )
    covariance_exprs = (
        f"{consistency_factor!r}D * (avg(x[{min(i, j)}] * x[{max(i, j)}]) - avg(x[{i}]) * avg(x[{j}]))"
        f" + {(i == j) * min_stddevs[i] ** 2!r}D"
        for i, j in product(range(n_dims), repeat=2)
    )
    moments = points.groupBy(*keys).agg(
        F.expr(f"array({', '.join(f'avg(x[{i}])' for i in range(n_dims))}) AS mean"),
        F.expr(f"array({', '.join(covariance_exprs)}) AS covariance"),
    )
    # Invert the covariance by in-place Gauss-Jordan elimination. The determinant is the product of the pivots.
    row = f"int(cell DIV {n_dims})"
    column = f"cell % {n_dims}"
    pivot = f"state.precision[k * {n_dims + 1}]"
    inverse_expr = f"""aggregate(
        sequence(0, {n_dims - 1}),
        struct(covariance AS precision, 0D AS log_det),
        (state, k) -> struct(
            transform(state.precision, (entry, cell) -> CASE
                WHEN {row} = k AND {column} = k THEN 1 / entry
                WHEN {row} = k THEN entry / {pivot}
                WHEN {column} = k THEN -entry / {pivot}
                ELSE entry - state.precision[{row} * {n_dims} + k] * state.precision[k * {n_dims} + {column}] / {pivot}
            END) AS precision,
            state.log_det + ln({pivot}) AS log_det))"""
    return moments.selectExpr("*", f"inline(array({inverse_expr}))").drop("covariance")
