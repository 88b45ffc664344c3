"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

The estimate is the mean and covariance of the fixed-size subset of a group's points that has the
smallest covariance determinant. It is computed with the concentration steps (C-steps) of Rousseeuw
and Van Driessen (1999): select the points closest to the current estimate, then refit. Two
initialisations are run, from the medians and from the means, and the one with the smaller
determinant is kept.

Each step is one aggregation. Points are summed in narrow distance buckets ("rings"), which are
selected in order of distance, with a fractional weight on the last one. This avoids sorting or
collecting a group's points, and needs no sampling.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import combinations_with_replacement
from math import exp, lgamma, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    flatten,
    floor,
    inline,
    lit,
    log1p,
    percentile,
    sort_array,
    stddev_pop,
    struct,
    transform,
)

from tillwatch.llm.batches import map_batches
from tillwatch.scale.joins import find_hot_keys, join_lookup
from tillwatch.scale.lineage import (
    materialize,
    materialize_with_metrics,
    release_materialized,
)

_RINGS_PER_LOG_UNIT = 32
_NORMAL_INTERQUARTILE_RANGE = 1.349


def fit_robust_covariance(
    points: DataFrame,
    dimensions: int,
    support: float,
    ridge: float,
    tolerance: float = 0.05,
) -> DataFrame:
    """Estimate the ``center`` and ``whitening`` matrix of the ``point`` vectors in each ``group``.

    Args:
        points: Coordinates must be integer values in a small range. This makes their sums exact in
            any order, and bounds the aggregation state needed for their medians.
        support: Fraction of each group used for the estimate, in ``[0.5, 1)``.
        ridge: Regularisation added to every variance, so that a coordinate can be constant in most
            of a group.
        tolerance: Iteration stops when no log determinant decreases by more than this.
    """
    if not 0.5 <= support < 1:
        raise ValueError("support must be at least 0.5 and below 1")
    hot_keys = find_hot_keys(points, ["group"])
    refit = partial(_refit_batches, dimensions, support, ridge)
    estimates_df = materialize(_initial_estimates(points, dimensions, ridge))
    gain = float("inf")
    while gain > tolerance:
        previous_df = estimates_df
        rings_df = _aggregate_ring_moments(points, estimates_df, dimensions, hot_keys)
        schema = f"{estimates_df.drop('gain').schema.toDDL()}, gain double"
        estimates_df, metrics = materialize_with_metrics(
            map_batches(rings_df, refit, schema), gain=coalesce(F.max("gain"), lit(0.0))
        )
        gain = metrics["gain"]
        release_materialized(previous_df)
    best = F.min(struct("log_determinant", "center", "whitening")).alias("best")
    best_df = (
        estimates_df.groupBy("group")
        .agg(best)
        .select("group", "best.center", "best.whitening")
    )
    return materialize(best_df)


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, given ``center`` and ``whitening``."""
    whitened_exprs = (
        " + ".join(
            f"whitening[{row * (row + 1) // 2 + axis}] * (point[{axis}] - center[{axis}])"
            for axis in range(row + 1)
        )
        for row in range(dimensions)
    )
    return F.expr(" + ".join(f"power({expr}, 2)" for expr in whitened_exprs))


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile (inverse CDF) for ``dof`` degrees of freedom."""
    low, high = 0.0, 200.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_below = _chi_square_probability(mid, dof) < probability
        low, high = (mid, high) if is_below else (low, mid)
    return high


def _chi_square_probability(x: float, dof: int) -> float:
    half_x = x / 2
    shapes = (dof / 2 + k for k in range(400))
    return sum(
        exp(shape * log(half_x) - half_x - lgamma(shape + 1)) for shape in shapes
    )


def _initial_estimates(points: DataFrame, dimensions: int, ridge: float) -> DataFrame:
    coords = [col("point")[axis] for axis in range(dimensions)]
    summary_df = points.groupBy("group").agg(
        array(*(percentile(coord, [0.25, 0.5, 0.75]) for coord in coords)).alias(
            "quartiles"
        ),
        array(*map(avg, coords)).alias("means"),
        array(*map(stddev_pop, coords)).alias("deviations"),
    )

    def build_estimate(name: str, center: Column, scales: Column) -> Column:
        lower_triangle = [
            F.pow(scales[row] ** 2 + ridge, -0.5) if axis == row else lit(0.0)
            for row in range(dimensions)
            for axis in range(row + 1)
        ]
        return struct(
            lit(name).alias("start"),
            center.alias("center"),
            array(*lower_triangle).alias("whitening"),
            lit(float("inf")).alias("log_determinant"),
        )

    medians = transform("quartiles", lambda q: q[1])
    iqr_scales = transform(
        "quartiles", lambda q: (q[2] - q[0]) / _NORMAL_INTERQUARTILE_RANGE
    )
    estimates = build_estimate("medians", medians, iqr_scales), build_estimate(
        "means", col("means"), col("deviations")
    )
    return summary_df.select("group", inline(array(*estimates)))


def _aggregate_ring_moments(
    points: DataFrame,
    estimates_df: DataFrame,
    dimensions: int,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Sum the pairwise products of ``(1, *point)`` per estimate and ring, in order of distance."""
    factors = ["1D", *(f"point[{axis}]" for axis in range(dimensions))]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(factors, 2)
    )
    ring = floor(
        log1p(squared_mahalanobis_distance(dimensions)) * _RINGS_PER_LOG_UNIT
    ).alias("ring")
    estimate_cols = "group", "start", "log_determinant"
    return (
        join_lookup(points, estimates_df, ["group"], "inner", hot=hot_keys)
        .groupBy(*estimate_cols, ring)
        .agg(F.expr(f"array({sums_sql})").alias("sums"))
        .groupBy(*estimate_cols)
        .agg(flatten(sort_array(collect_list(struct("ring", "sums")))["sums"]))
        .toDF(*estimate_cols, "sums")
    )


def _refit_batches(
    dimensions: int, support: float, ridge: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Consistency correction: keeping only the closest points of a normal distribution shrinks its
    # covariance by this factor.
    cutoff = chi_square_quantile(support, dimensions)
    shrinkage = _chi_square_probability(cutoff, dimensions + 2) / support
    upper_idx = np.triu_indices(dimensions + 1)
    for batch in batches:
        moments = np.zeros((len(batch), dimensions + 1, dimensions + 1))
        for matrix, sums in zip(moments, batch["sums"]):
            ring_sums = sums.values.to_numpy().reshape(-1, len(upper_idx[0]))
            counts = ring_sums[:, 0]
            support_size = max(
                support * counts.sum(), (counts.sum() + dimensions + 1) / 2
            )
            weights = ((support_size - counts.cumsum()) / counts + 1).clip(0, 1)
            matrix[upper_idx] = matrix.T[upper_idx] = (
                weights @ ring_sums / (weights @ counts)
            )
        centers = moments[:, 0, 1:]
        scatter = moments[:, 1:, 1:] - centers[:, :, None] * centers[:, None, :]
        covariances = scatter / shrinkage + ridge * np.eye(dimensions)
        whitening = np.linalg.inv(np.linalg.cholesky(covariances))
        # A fractional ring can raise a determinant slightly. Clamp it to avoid delaying convergence.
        prev_log_determinants = batch["log_determinant"].to_numpy()
        log_determinants = np.minimum(
            prev_log_determinants, np.linalg.slogdet(covariances).logabsdet
        )
        yield pa.record_batch(
            {
                "group": batch["group"],
                "start": batch["start"],
                "center": list(centers),
                "whitening": list(whitening[:, *np.tril_indices(dimensions)].copy()),
                "log_determinant": log_determinants,
                "gain": prev_log_determinants - log_determinants,
            }
        )
