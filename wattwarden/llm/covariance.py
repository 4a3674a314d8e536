"""Minimum covariance determinant (MCD) estimates of centre and scatter for any number of cohorts.

The MCD support is the half of the points whose covariance has the smallest determinant, so the other half may be
arbitrary outliers. Each cohort is hash-partitioned into blocks of bounded size, and each block finds its support
by concentration steps (Rousseeuw and Van Driessen, 1999). The supports are pooled, and the estimate is reweighted
using all of the cohort's inliers (De Ketelaere et al., 2020). All points are used, without sampling.

Every covariance is regularized by adding the identity matrix, so coordinates should be scaled to units of the
smallest meaningful difference. A coordinate that is constant for most points then can't make the scatter singular.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.llm.joins import broadcast_or_salted_join
from wattwarden.llm.tasks import make_arrow_udf
from wattwarden.session import materialize

BLOCK_POINTS = 20_000
RANDOM_STARTS = 8
TOP_CANDIDATES = 2
REWEIGHTING_COVERAGE = 0.975


def fit_mcd(
    points: DataFrame, dimensions: int, *, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Fit ``(cohort, point)`` rows and return each ``cohort`` with its ``estimate`` and inlier count, ``points``.

    The input is scanned three times. An estimate is a struct of ``centre`` and ``whitening``, a row-major lower
    triangular matrix that maps offsets from the centre to uncorrelated coordinates with unit variance.
    """
    block_counts = materialize(
        points.groupBy("cohort").agg(
            F.ceil(F.count("*") / block_points).alias("blocks")
        )
    )
    with_block_counts = broadcast_or_salted_join(
        points, block_counts, "cohort", spread_by="point", how="inner"
    )
    moments = (
        with_block_counts.select(
            "cohort", "point", F.pmod(F.xxhash64("point"), "blocks").alias("block")
        )
        .groupBy("cohort", "block")
        .applyInArrow(_compute_support_moments, "cohort string, moments array<double>")
    )
    # Moments are the upper triangle of the summed outer products of (1, point) with itself.
    terms = ["1D", *(f"point[{axis}]" for axis in range(dimensions))]
    products = [
        f"{terms[row]} * {terms[column]}"
        for row, column in zip(*np.triu_indices(len(terms)))
    ]
    raw_mcd = _estimate_from_moments(
        moments,
        [f"moments[{i}]" for i in range(len(products))],
        dimensions,
        coverage=0.5,
    )

    is_inlier = squared_distance(dimensions) <= chi_squared_quantile(
        dimensions, REWEIGHTING_COVERAGE
    )
    inliers = broadcast_or_salted_join(
        points, raw_mcd, "cohort", spread_by="point", how="inner"
    ).where(is_inlier)
    return _estimate_from_moments(inliers, products, dimensions, REWEIGHTING_COVERAGE)


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of a row's ``point`` under its ``estimate``."""

    def build_whitening_expr(row: int) -> str:
        return " + ".join(
            f"estimate.whitening[{row * dimensions + axis}] * (point[{axis}] - estimate.centre[{axis}])"
            for axis in range(row + 1)
        )

    return F.expr(
        " + ".join(f"pow({build_whitening_expr(row)}, 2)" for row in range(dimensions))
    )


def chi_squared_quantile(dof: int, probability: float) -> float:
    """Return the Wilson-Hilferty approximation of the chi-squared quantile with ``dof`` degrees of freedom."""
    return dof * _wilson_hilferty_distribution(dof).inv_cdf(probability) ** 3


def find_mcd_support(points: np.ndarray) -> np.ndarray:
    """Return the row indices of the half with the smallest covariance determinant found by multi-start C-steps."""
    num_points, dimensions = points.shape
    support_size = min(num_points, (num_points + dimensions + 1) // 2)

    def compute_scatter(support: np.ndarray) -> np.ndarray:
        centred = points[support] - points[support].mean(axis=0)
        return centred.T @ centred / len(support) + np.eye(dimensions)

    def run_c_steps(support: np.ndarray, steps_left: float) -> tuple[float, np.ndarray]:
        best_log_det = math.inf
        while steps_left > 0:
            whitened = (points - points[support].mean(axis=0)) @ _whitening_matrix(
                compute_scatter(support)
            ).T
            closest = np.sort(
                np.argpartition(
                    np.einsum("ij,ij->i", whitened, whitened), support_size - 1
                )[:support_size]
            )
            if (
                log_det := np.linalg.slogdet(compute_scatter(closest))[1]
            ) >= best_log_det:
                break
            best_log_det = log_det
            support = closest
            steps_left = steps_left - 1
        return best_log_det, support

    rng = np.random.default_rng(0)
    starts = [
        np.argsort(
            np.abs(points - np.median(points, axis=0)).sum(axis=1), kind="stable"
        )[:support_size]
    ]
    starts += [
        rng.choice(num_points, min(num_points, dimensions + 1), replace=False)
        for _ in range(RANDOM_STARTS)
    ]
    candidates = sorted(
        (run_c_steps(support, 2) for support in starts), key=lambda result: result[0]
    )[:TOP_CANDIDATES]
    return min(
        (run_c_steps(support, math.inf) for _, support in candidates),
        key=lambda result: result[0],
    )[1]


def _wilson_hilferty_distribution(dof: int) -> NormalDist:
    """Return the normal approximation of ``(X / dof) ** (1 / 3)`` for a chi-squared variable ``X``."""
    return NormalDist(1 - 2 / (9 * dof), math.sqrt(2 / (9 * dof)))


def _whitening_matrix(scatter: np.ndarray) -> np.ndarray:
    return np.linalg.inv(np.linalg.cholesky(scatter))


def _compute_support_moments(block: pa.Table) -> pa.Table:
    points = (
        block["point"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    points = points[np.lexsort(points.T)]
    support = np.pad(
        points[find_mcd_support(points)], ((0, 0), (1, 0)), constant_values=1
    )
    return pa.table(
        {
            "cohort": block["cohort"][:1],
            "moments": [(support.T @ support)[np.triu_indices(support.shape[1])]],
        }
    )


def _estimate_from_moments(
    df: DataFrame, moment_exprs: list[str], dimensions: int, coverage: float
) -> DataFrame:
    """Estimate centre and scatter by summing ``moment_exprs`` over the central ``coverage`` fraction of each cohort."""
    # Consistency correction: truncating a normal distribution shrinks its scatter by a known factor.
    cutoff = chi_squared_quantile(dimensions, coverage)
    correction = coverage / _wilson_hilferty_distribution(dimensions + 2).cdf(
        (cutoff / (dimensions + 2)) ** (1 / 3)
    )

    def estimate(sums: pa.Array) -> pa.Array:
        rows, cols = np.triu_indices(dimensions + 1)
        means = np.zeros((len(sums), dimensions + 1, dimensions + 1))
        means[:, rows, cols] = means[:, cols, rows] = (
            sums.flatten().to_numpy().reshape(-1, len(rows))
        )
        means = means / means[:, :1, :1]
        centres = means[:, 0, 1:]
        scatters = correction * (
            means[:, 1:, 1:] - centres[:, :, None] * centres[:, None, :]
        ) + np.eye(dimensions)
        fields = [
            pa.array(values.reshape(len(sums), -1).tolist())
            for values in (centres, _whitening_matrix(scatters))
        ]
        return pa.StructArray.from_arrays(fields, ["centre", "whitening"])

    pooled = df.groupBy("cohort").agg(
        F.expr(f"array({', '.join(f'sum({expr})' for expr in moment_exprs)})").alias(
            "sums"
        )
    )
    estimate_udf = make_arrow_udf(
        df.sparkSession, estimate, "centre array<double>, whitening array<double>"
    )
    return materialize(
        pooled.select(
            "cohort",
            estimate_udf("sums").alias("estimate"),
            F.col("sums")[0].alias("points"),
        )
    )
