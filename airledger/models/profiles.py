"""Cluster days into typical hourly profiles, such as rush-hour or night peaks."""

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.arrays import eval_once, mean, hourly_array
from airledger.functions.clock import HOURS_PER_DAY
from airledger.models.kmeans import CENTROID_DECIMALS, lloyd_step, with_cluster
from airledger.operators.records import STATION_DAY, filter_varying_days
from airledger.scratch import materialize

# K-means has converged once at most this fraction of days would change cluster.
CONVERGENCE_TOLERANCE = 0.01


def standardize_day_profile(hours: Column) -> Column:
    """Convert the values of a complete, non-constant day to z-scores, removing its level and amplitude."""

    def scale_to_unit_variance(deviations: Column) -> Column:
        stddev = F.sqrt(mean(F.transform(deviations, lambda value: value * value)))
        return eval_once(
            stddev, lambda sd: F.transform(deviations, lambda value: value / sd)
        )

    def subtract_mean(values: Column) -> Column:
        return eval_once(
            mean(values), lambda avg: F.transform(values, lambda value: value - avg)
        )

    # Min-max scale to [0, 1] first, so that squaring neither overflows nor underflows.
    half_bounds = F.struct(
        (F.array_min(hours) / 2).alias("low"), (F.array_max(hours) / 2).alias("high")
    )
    scaled = eval_once(
        half_bounds,
        lambda bounds: F.transform(
            hours,
            lambda aqi: (aqi / 2 - bounds["low"]) / (bounds["high"] - bounds["low"]),
        ),
    )
    return eval_once(eval_once(scaled, subtract_mean), scale_to_unit_variance)


def init_centroids(profiles_df: DataFrame, k: int) -> np.ndarray:
    """Compute at most `k` initial centroids from all profiles.

    Profiles are averaged by peak hour in Spark. The resulting groups, at most 24, are then merged on the driver by
    agglomerative clustering with Ward linkage.
    """
    peak_hour_stats_df = profiles_df.groupBy("peak_hour").agg(
        F.count("*").alias("size"), hourly_array("avg(vector[{hour}])").alias("mean")
    )
    groups = [
        (row.size, np.round(row.mean, CENTROID_DECIMALS))
        for row in sorted(peak_hour_stats_df.collect())
    ]
    while len(groups) > k:
        _, i, j = min(
            (size_i * size_j / (size_i + size_j) * ((mean_i - mean_j) ** 2).sum(), i, j)
            for (i, (size_i, mean_i)), (j, (size_j, mean_j)) in combinations(
                enumerate(groups), 2
            )
        )
        (size_j, mean_j), (size_i, mean_i) = groups.pop(j), groups[i]
        groups[i] = size_i + size_j, (size_i * mean_i + size_j * mean_j) / (
            size_i + size_j
        )
    return np.array([centroid for _, centroid in groups]).reshape(-1, HOURS_PER_DAY)


def fit_centroids(profiles_df: DataFrame, centroids: np.ndarray, k: int) -> np.ndarray:
    """Run k-means on all profiles until convergence, reseeding empty clusters with the farthest profile.

    Every iteration that reassigns profiles should lower the cost. Raises ArithmeticError if three consecutive
    iterations do not, as the fit would never converge.
    """
    previous_centroids = None
    best_cost = np.inf
    stalled_iterations = 0
    while True:
        result = lloyd_step(profiles_df, centroids, previous_centroids)
        best_cost, stalled_iterations = min(best_cost, result.cost), (
            0 if result.cost < best_cost else stalled_iterations + 1
        )
        if len(result.means) < k and result.farthest is not None:
            previous_centroids = None
            centroids = np.vstack([result.means, result.farthest])
        elif len(result.means) < len(centroids):
            previous_centroids, centroids = None, result.means
        elif result.moved_share <= CONVERGENCE_TOLERANCE:
            return previous_centroids
        else:
            previous_centroids = centroids
            centroids = result.means
        if stalled_iterations > 2:
            raise ArithmeticError(
                f"the clusters do not settle: their cost stays at {best_cost}"
            )


def cluster_day_profiles(days_df: DataFrame, k: int = 4) -> DataFrame:
    """Assign each complete, non-constant day to one of `k` profile clusters, numbered in order of peak hour."""
    peak_hour = (F.array_position("hours", F.array_max("hours")) - 1).cast("int")
    profiles_df = materialize(
        filter_varying_days(days_df).select(
            *STATION_DAY,
            peak_hour.alias("peak_hour"),
            standardize_day_profile(F.col("hours")).alias("vector"),
        )
    )
    initial_centroids = init_centroids(profiles_df, k)
    if len(initial_centroids) == 0:
        return profiles_df.drop("vector").withColumn("cluster", F.lit(0))
    centroids = fit_centroids(profiles_df, initial_centroids, k)
    return with_cluster(
        profiles_df, centroids[np.argsort(centroids.argmax(axis=1), kind="stable")]
    ).drop("vector")
