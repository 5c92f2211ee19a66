"""Minimum covariance determinant (MCD) estimation for many groups at once, in pure Spark SQL.

Runs the concentration steps (C-steps) of Rousseeuw and Van Driessen (1999) from two deterministic initial estimates,
followed by the standard reweighting step. Every covariance is regularized by adding the identity matrix, so scale the
points such that differences below 1 are negligible. A feature that is constant for most of a group is then harmless.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement, count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickwork.operators.skew import is_small, join_salted
from wickwork.sources.files import stage

# Points are pre-aggregated into log-spaced distance bins before the shuffle; each bin is 1/128 wider than the previous.
_BINS_PER_LOG_UNIT = 128
_REWEIGHT_QUANTILE = 0.975
_NORMAL_IQR = 1.349


def chi_squared_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared CDF with ``dof`` degrees of freedom using its power series."""
    half_dof = dof / 2
    term = math.exp(half_dof * math.log(x / 2) - x / 2 - math.lgamma(half_dof + 1))
    total = 0.0
    for k in count(1):
        total += term
        term *= x / 2 / (half_dof + k)
        if term < 1e-16 * total:
            return total


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Return the chi-squared quantile: the squared distance enclosing ``probability`` of a normal distribution."""
    low, high = 0.0, 100.0 + 4 * dof
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(
    dimension: int, estimate_col: str = "estimate"
) -> Column:
    """Return the squared Mahalanobis distance of the array column ``x`` under the estimate in ``estimate_col``."""
    deviations = [f"(x[{i}] - {estimate_col}.centre[{i}])" for i in range(dimension)]
    terms = (
        f"{1 + (i != j)} * {estimate_col}.precision[{i * dimension + j}] * {deviations[i]} * {deviations[j]}"
        for i, j in combinations_with_replacement(range(dimension), 2)
    )
    return F.greatest(F.expr(" + ".join(terms)), F.expr(f"0 * {deviations[0]}"))


def add_noise_covariance(
    dimension: int, correlations: Mapping[tuple[int, int], float]
) -> Column:
    """Return the ``estimate`` column with the error variances in the array column ``noise`` added to its covariance.

    Errors are assumed independent, except for the feature pairs in ``correlations``.
    """
    axes = range(dimension)
    cov = [
        [
            f"estimate.covariance[{i * dimension + j}]" + f" + noise[{i}]" * (i == j)
            for j in axes
        ]
        for i in axes
    ]
    for (i, j), correlation in correlations.items():
        cov[i][j] = cov[j][i] = (
            f"{cov[i][j]} + {correlation}D * sqrt(noise[{i}] * noise[{j}])"
        )
    return _build_estimate([f"estimate.centre[{i}]" for i in axes], cov)


def fit_robust_estimates(
    points: DataFrame,
    dimension: int,
    support_fraction: float = 0.75,
    tolerance: float = 0.01,
    max_iter: int = 30,
) -> DataFrame:
    """Fit ``(group, size, estimate)`` on all ``(group, x)`` rows, scanning them once per iteration.

    Each iteration refits on the ``support_fraction`` of a group closest to its previous estimate, until the
    log-determinant changes by less than ``tolerance``. Points tied at the cutoff get fractional weights.
    Any other columns in ``points`` are only used to salt large groups across tasks.

    An estimate contains a ``centre``, a row-major ``covariance``, and the ``precision`` matrix and ``log_determinant``
    of that covariance plus the identity matrix.
    """
    estimates = stage(
        _compute_initial_estimates(points, dimension).withColumn(
            "settled", F.lit(False)
        )
    )
    can_broadcast = is_small(estimates)

    def join_points(df: DataFrame) -> DataFrame:
        return (
            points.join(F.broadcast(df), "group")
            if can_broadcast
            else join_salted(points, df, ["group"], points.columns)
        )

    for _ in range(max_iter):
        unconverged_df = estimates.filter("NOT settled")
        if unconverged_df.isEmpty():
            break
        updated_df = _run_concentration_step(
            join_points(unconverged_df), dimension, support_fraction
        )
        converged = (
            F.abs(F.col("before") - F.col("estimate.log_determinant")) < tolerance
        )
        estimates = stage(
            estimates.filter("settled").unionByName(
                updated_df.withColumn("settled", converged).drop("before")
            )
        )

    best_estimate = F.min_by(
        "estimate", F.struct("estimate.log_determinant", "start")
    ).alias("estimate")
    raw_estimates = estimates.groupBy("group", "size").agg(best_estimate)
    is_inlier = squared_mahalanobis_distance(dimension) <= chi_squared_quantile(
        _REWEIGHT_QUANTILE, dimension
    )
    moment_sums = (
        F.sum(value).alias(name)
        for name, value in _build_moment_columns(dimension).items()
    )
    inlier_moments = (
        join_points(raw_estimates)
        .filter(is_inlier)
        .groupBy("group", "size")
        .agg(*moment_sums)
    )
    return inlier_moments.select(
        "group",
        "size",
        _estimate_from_moments(dimension, _REWEIGHT_QUANTILE).alias("estimate"),
    )


def _build_moment_columns(dimension: int) -> dict[str, Column]:
    pairs = combinations_with_replacement(range(dimension), 2)
    first_moments = {f"s{i}": F.expr(f"x[{i}]") for i in range(dimension)}
    return (
        {"n": F.lit(1.0)}
        | first_moments
        | {f"s{i}_{j}": F.expr(f"x[{i}] * x[{j}]") for i, j in pairs}
    )


def _build_estimate(centre: list[str], covariance: list[list[str]]) -> Column:
    """Build an estimate struct, inverting the covariance plus the identity matrix by Gauss-Jordan elimination."""
    size = len(centre)
    regularized_cov = ", ".join(
        f"{cell} + {int(i == j)}D"
        for i, row in enumerate(covariance)
        for j, cell in enumerate(row)
    )
    raw_cov = ", ".join(f"double({cell})" for row in covariance for cell in row)
    row = f"int(at DIV {size})"
    column = f"at % {size}"
    pivot, pivot_row, pivot_col = (
        f"e.precision[{i} * {size} + {j}]"
        for i, j in (("k", "k"), ("k", column), (row, "k"))
    )
    return F.expr(f"""
        aggregate(
            sequence(0, {size - 1}),
            struct(array({", ".join(centre)}) AS centre, array({regularized_cov}) AS precision, 0D AS log_determinant),
            (e, k) -> struct(
                e.centre AS centre,
                transform(e.precision, (cell, at) -> CASE
                    WHEN {row} = k AND {column} = k THEN 1 / {pivot}
                    WHEN {row} = k THEN cell / {pivot}
                    WHEN {column} = k THEN -cell / {pivot}
                    ELSE cell - {pivot_col} * {pivot_row} / {pivot} END) AS precision,
                e.log_determinant + ln({pivot}) AS log_determinant),
            e -> struct(
                e.centre AS centre,
                array({raw_cov}) AS covariance,
                e.precision AS precision,
                e.log_determinant AS log_determinant))""")


def _estimate_from_moments(dimension: int, fraction: float) -> Column:
    """Build an estimate from the moment sums of a group's central ``fraction``, with a consistency correction."""
    correction = (
        fraction
        / chi_squared_cdf(chi_squared_quantile(fraction, dimension), dimension + 2)
        if fraction < 1
        else 1.0
    )
    axes = range(dimension)
    covariance = [
        [
            f"{correction}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / n) / n"
            for j in axes
        ]
        for i in axes
    ]
    return _build_estimate([f"s{i} / n" for i in axes], covariance)


def _compute_initial_estimates(points: DataFrame, dimension: int) -> DataFrame:
    """Return two initial estimates per group, both centred on its medians: one scaled by the IQR and one spherical."""
    axes = range(dimension)
    quartiles = (
        F.expr(f"approx_percentile(x[{i}], array(0.25, 0.5, 0.75), 1000) AS q{i}")
        for i in axes
    )
    medians = [f"q{i}[1]" for i in axes]
    iqr_cov = [
        [
            f"pow((q{i}[2] - q{i}[0]) / {_NORMAL_IQR}, 2)" if i == j else "0"
            for j in axes
        ]
        for i in axes
    ]
    estimates = F.array(
        _build_estimate(medians, iqr_cov),
        _build_estimate(medians, [["0"] * dimension] * dimension),
    )
    summary_df = points.groupBy("group").agg(F.count("*").alias("size"), *quartiles)
    return summary_df.select(
        "group", "size", F.posexplode(estimates).alias("start", "estimate")
    )


def _run_concentration_step(
    joined_df: DataFrame, dimension: int, support_fraction: float
) -> DataFrame:
    """Run one C-step in a single pass: sum the moments per distance bin (``ring``), then accumulate the closest bins."""
    keys = ("group", "size", "start", "before")
    moments = _build_moment_columns(dimension)
    distance_bin = F.floor(
        _BINS_PER_LOG_UNIT * F.log1p(squared_mahalanobis_distance(dimension))
    )
    binned_df = (
        joined_df.withColumns(
            {"ring": distance_bin, "before": F.col("estimate.log_determinant")}
        )
        .groupBy(*keys, "ring")
        .agg(*(F.sum(value).alias(name) for name, value in moments.items()))
    )
    preceding_count = F.sum("n").over(
        Window.partitionBy("group", "start").orderBy("ring")
    ) - F.col("n")
    bin_weight = F.least(
        F.lit(1.0), (support_fraction * F.col("size") - preceding_count) / F.col("n")
    )
    support_bins = (
        binned_df.withColumn("part", bin_weight).filter("part > 0").groupBy(*keys)
    )
    moments_df = support_bins.agg(
        *(F.sum(F.col("part") * F.col(name)).alias(name) for name in moments)
    )
    return moments_df.select(
        *keys, _estimate_from_moments(dimension, support_fraction).alias("estimate")
    )
