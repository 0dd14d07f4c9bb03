"""Deterministic k-means clustering that is independent of partitioning.

Spark ML's k-means samples its initial centres per partition and runs only once. This version seeds
multiple k-means++ runs from a hash of each row's key, and all runs share each pass over the data.
Only cluster centres and their statistics are collected to the driver.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.ordering import deterministic_random

_STARTS = 16
_MAX_STEPS = 100
# A run has converged when an iteration would reduce its cost by less than this fraction.
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class Clusters:
    """Assignment `centres`, per-cluster `means` and `sizes`, and total squared distance `cost`."""

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    cost: float

    def would_gain(self) -> bool:
        """Check whether moving the centres to the means reduces cost by more than the tolerance."""
        return (
            self.sizes @ ((self.means - self.centres) ** 2).sum(axis=1)
            > _CONVERGENCE_TOLERANCE * self.cost
        )


def nearest_centre(point: Column, centres: np.ndarray) -> Column:
    """Return the nearest centre's squared `distance` and `index`. Ties go to the lowest index."""
    return _nearest(point, F.lit(centres.tolist()), centres.shape)


def k_means(df: DataFrame, key: str, k: int) -> Clusters:
    """Cluster the array column `point` of a non-empty DataFrame into k non-empty clusters.

    Returns fewer clusters only if there are fewer than k distinct points. Lloyd's iterations
    continue while they reduce the cost enough and leave no cluster empty.
    """
    results = _assign_clusters(df, _init_centres(df, key, k))
    active_runs = set(results)
    for _ in range(_MAX_STEPS):
        next_centres = {
            run: results[run].means for run in active_runs if results[run].would_gain()
        }
        if not next_centres:
            break
        improved = {
            run: updated
            for run, updated in _assign_clusters(df, next_centres).items()
            if len(updated.centres) == len(next_centres[run])
            and updated.cost < results[run].cost
        }
        results, active_runs = results | improved, set(improved)
    return min(results.values(), key=lambda clusters: clusters.cost)


def _init_centres(df: DataFrame, key: str, k: int) -> dict[int, np.ndarray]:
    """Sample up to k distinct centres per run with k-means++ (squared distance) weighting."""

    def draw_exponential(centre_index: int) -> Column:
        """Draw an exponential variate. The row minimising variate / weight is a weighted sample."""
        return -F.log1p(-deterministic_random(centre_index, "start", key))

    def sample_centres(
        weighted: DataFrame, centre_index: int
    ) -> dict[int, list[float]]:
        sample = F.min(
            F.struct(draw_exponential(centre_index) / F.col("distance"), "point")
        )["point"]
        return dict(
            weighted.filter("distance > 0").groupBy("start").agg(sample).collect()
        )

    replicated = df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.lit(_STARTS - 1)))
    )
    first_centres = sample_centres(replicated.withColumn("distance", F.lit(1.0)), 0)
    run_centres = {run: np.array([point]) for run, point in first_centres.items()}
    for centre_index in range(1, k):
        for run, point in sample_centres(
            _with_nearest_centre(df, run_centres), centre_index
        ).items():
            run_centres[run] = np.vstack([run_centres[run], point])
    return run_centres


def _assign_clusters(
    df: DataFrame, run_centres: Mapping[int, np.ndarray]
) -> dict[int, Clusters]:
    dims = range(next(iter(run_centres.values())).shape[1])
    means = F.array(*(F.avg(F.col("point")[dim]) for dim in dims))
    by_cluster = _with_nearest_centre(df, run_centres).groupBy("start", "index")
    summary = sorted(by_cluster.agg(means, F.count("*"), F.sum("distance")).collect())
    results = {}
    for run, clusters in groupby(summary, key=lambda row: row.start):
        _, indices, means, sizes, costs = map(np.array, zip(*clusters))
        results[run] = Clusters(
            run_centres[run][indices], means, sizes, float(costs.sum())
        )
    return results


def _with_nearest_centre(
    df: DataFrame, run_centres: Mapping[int, np.ndarray]
) -> DataFrame:
    """Replicate each row per run (`start`) and add its nearest centre's `distance` and `index`."""
    runs = F.arrays_zip(
        F.lit(list(run_centres)), F.lit([c.tolist() for c in run_centres.values()])
    )
    replicated = df.select("*", F.inline(runs).alias("start", "centres"))
    nearest = _nearest(
        F.col("point"), F.col("centres"), next(iter(run_centres.values())).shape
    )
    return replicated.withColumn("nearest", nearest).select("*", "nearest.*")


def _nearest(point: Column, centres: Column, shape: tuple[int, ...]) -> Column:
    n_centres, n_dims = shape
    candidates = []
    for index in range(n_centres):
        deltas = [point[dim] - centres[index][dim] for dim in range(n_dims)]
        distance = sum(delta * delta for delta in deltas)
        candidates.append(
            F.struct(distance.alias("distance"), F.lit(index).alias("index"))
        )
    return F.array_min(F.array(*candidates))
