"""Outlier-robust regression of risk on birth year, used for the graph's trend line.

The fit minimizes the Huber loss with a fixed threshold. Spark ML's Huber regression also estimates
a scale parameter, so it optimizes a different objective. Each iteration here runs one aggregation
over the distinct points.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.changes import numeric_birth_years
from riskweave.operators.lookups import join_lookup
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import materialize

HUBER_THRESHOLD = 3.0
BASE_YEAR = 1900

# Weights of the outliers' curvature in each step. 0 gives a Newton step, which converges once the
# inlier set is correct; 1 gives a reweighted least squares (IRLS) step, which always reduces loss.
_DAMPING_FACTORS = (0.0, 1e-4, 1e-2, 0.1, 1.0)
_TOLERANCE = 1e-11
_MAX_STEPS = 500


@dataclass(frozen=True)
class _CandidateFit:
    """Candidate coefficients (`line`) with the loss and curvature evaluated at them.

    `gain` is the loss reduction from the previous fit, and `pull` is the negative gradient.
    `inner_curvature` is the Hessian over inliers; `outer_curvature` is the IRLS term for outliers.
    """

    line: np.ndarray
    gain: float
    loss: float
    pull: np.ndarray
    inner_curvature: np.ndarray
    outer_curvature: np.ndarray

    def next_lines(self) -> list[np.ndarray]:
        hessians = (
            self.inner_curvature + damping * self.outer_curvature
            for damping in _DAMPING_FACTORS
        )
        return [
            self.line + np.linalg.lstsq(hessian, self.pull, rcond=None)[0]
            for hessian in hessians
        ]


def fit_huber_regression(
    points: DataFrame, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Regress `y` on `x` and return one row with `points`, `intercept`, `slope` and `mean_loss`.

    The last three are null if there are fewer than two distinct `x` values.
    """
    point_counts = materialize(points.groupBy("x", "y").count())
    count, min_x, max_x, mean_x, median_y = point_counts.agg(
        F.zeroifnull(F.sum("count")),
        F.min("x"),
        F.max("x"),
        F.avg("x"),
        F.percentile_approx("y", 0.5, 100),
    ).first()
    results = (None, None, None)
    if count and min_x < max_x:
        # Center x and scale it to unit range so each step's 2x2 system is well conditioned.
        scaled = point_counts.withColumn("x", (F.col("x") - mean_x) / (max_x - min_x))
        best = _minimize_loss(
            scaled, np.array([median_y, 0.0]), threshold, _TOLERANCE * count
        )
        slope = float(best.line[1]) / (max_x - min_x)
        results = (float(best.line[0]) - slope * mean_x, slope, best.loss / count)
    names = ("intercept", "slope", "mean_loss")
    return points.sparkSession.range(1).select(
        F.lit(count).cast("long").alias("points"),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in zip(names, results)
        ),
    )


def _minimize_loss(
    point_counts: DataFrame,
    initial_coefs: np.ndarray,
    threshold: float,
    tolerance: float,
) -> _CandidateFit:
    (current,) = _evaluate_candidates(
        point_counts, initial_coefs, [initial_coefs], threshold
    )
    for _ in range(_MAX_STEPS):
        if np.abs(current.pull).max() <= tolerance:
            return current
        candidates = _evaluate_candidates(
            point_counts, current.line, current.next_lines(), threshold
        )
        best = max(candidates, key=lambda candidate: candidate.gain)
        if best.gain <= 0:
            return current
        current = best
    raise ArithmeticError(f"The line has not settled after {_MAX_STEPS} steps")


def _evaluate_candidates(
    point_counts: DataFrame,
    prev_coefs: np.ndarray,
    candidate_coefs: list[np.ndarray],
    threshold: float,
) -> list[_CandidateFit]:
    def clip_residual(residual: Column) -> Column:
        return F.greatest(F.least(residual, F.lit(threshold)), F.lit(-threshold))

    def compute_moments(weight: Column, num_moments: int) -> Column:
        powers = (F.lit(1.0), x, x * x)[:num_moments]
        return F.array(*(F.sum(F.col("count") * weight * power) for power in powers))

    x, params = F.col("x"), F.col("given")
    candidate_params = F.lit(
        [
            [*prev_coefs.tolist(), *(coefs - prev_coefs).tolist()]
            for coefs in candidate_coefs
        ]
    )
    prev_residual = F.col("y") - params[0] - params[1] * x
    prediction_delta = params[2] + params[3] * x
    residual = prev_residual - prediction_delta
    prev_clipped = clip_residual(prev_residual)
    clipped = clip_residual(residual)
    is_inlier = F.abs(residual) <= threshold
    # The loss difference is rearranged to avoid catastrophic cancellation on very large scores.
    loss_reduction = clipped * prediction_delta + (prev_clipped - clipped) * (
        prev_residual - (prev_clipped + clipped) / 2
    )
    candidate_stats = (
        point_counts.select(
            "*", F.posexplode(candidate_params).alias("number", "given")
        )
        .groupBy("number")
        .agg(
            compute_moments(loss_reduction, 1)[0],
            compute_moments(clipped * (residual - clipped / 2), 1)[0],
            compute_moments(clipped, 2),
            compute_moments(is_inlier.cast("double"), 3),
            compute_moments(
                F.when(is_inlier, 0.0).otherwise(threshold / F.abs(residual)), 3
            ),
        )
    )
    return [
        _CandidateFit(
            candidate_coefs[index],
            gain,
            loss,
            np.array(neg_gradient),
            _build_moment_matrix(inlier_moments),
            _build_moment_matrix(outlier_moments),
        )
        for index, gain, loss, neg_gradient, inlier_moments, outlier_moments in sorted(
            candidate_stats.collect()
        )
    ]


def _build_moment_matrix(moments: list[float]) -> np.ndarray:
    return np.array([moments[:2], moments[1:]])


def robust_risk_age_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression of reading scores on customer birth year, measured from 1900."""
    readings_df = readings(read_risk_events(spark, data_dir))
    birth_years = numeric_birth_years(read_changes(spark, data_dir))
    joined = join_lookup(readings_df, birth_years, "customer", unique=True)
    return fit_huber_regression(
        joined.select(
            (F.col("birth_year") - BASE_YEAR).alias("x"), F.col("score").alias("y")
        )
    )
