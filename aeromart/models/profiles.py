"""Clustering of stations by diurnal PM10 profile (traffic, heating, industry, rural)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromart.functions.keys import is_air_quality
from aeromart.functions.text import finite_or_null
from aeromart.runtime import materialize
from aeromart.sinks.table import Table

NUM_CLUSTERS = 4
NUM_FINE_CLUSTERS = 64
FINE_ITERATIONS = 3
NUM_RESTARTS = 200
MAX_ITERATIONS = 30
CONVERGENCE_TOLERANCE = 1e-4


def build_station_profiles(
    measurements: DataFrame, indicator_code: str = "pm10"
) -> DataFrame:
    """Compute each station's hourly means, normalized by their average.

    Only stations with measurements in all 24 hours of the day are included.
    """
    value = F.col("value_numeric")
    is_valid = (
        is_air_quality()
        & (F.col("indicator_code") == indicator_code)
        & (finite_or_null(value) > 0)
    )
    return (
        measurements.filter(is_valid)
        .groupBy("station_id", F.hour("observed_at").alias("hour"))
        .agg(F.avg(value).alias("mean"), F.count("*").alias("rows"))
        .groupBy("station_id")
        .agg(
            F.sum("rows").alias("value_count"),
            F.avg("mean").alias("level"),
            F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("hours"),
        )
        .filter("size(hours) = 24")
        .selectExpr(
            "station_id",
            "value_count",
            "transform(hours, h -> h.mean / level) AS profile",
        )
    )


def cluster_profiles(
    profiles: DataFrame, centroid_table: Table, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the stations and save the centroids. A cluster's id is its lowest station id.

    A single k-means run often converges to a poor local optimum, and restarts over all stations are
    slow. Stations are therefore first reduced to a fixed number of fine clusters, the restarts run
    on those, and the best result is refined on all stations. The fine clusters are seeded from
    stations chosen by a hash of their id, so the result does not depend on the partitioning.
    """
    profiles = materialize(profiles, "profiles")
    if profiles.isEmpty():
        assigned = profiles.withColumn("label", F.lit(0))
    else:
        assigned, *_ = _run_kmeans(
            profiles, _init_centroids(profiles, num_clusters), MAX_ITERATIONS
        )
    centroid_table.replace(_compute_centroids(assigned))
    distance = F.sqrt(F.expr(_squared_distance("mean_profile"))).alias("distance")
    return assigned.join(centroid_table.read(), "label").select(
        "station_id", "value_count", "cluster_id", distance
    )


def _init_centroids(profiles: DataFrame, num_clusters: int) -> np.ndarray:
    seeds = (
        profiles.orderBy(F.xxhash64("station_id"))
        .limit(max(NUM_FINE_CLUSTERS, num_clusters))
        .collect()
    )
    _, points, weights = _run_kmeans(
        profiles, np.array([row.profile for row in seeds]), FINE_ITERATIONS
    )
    rng = np.random.default_rng(0)
    runs = [
        _fit_weighted_kmeans(points, weights, num_clusters, rng)
        for _ in range(NUM_RESTARTS)
    ]
    return min(runs, key=lambda run: run[0])[1]


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Return the cost and centroids of one randomly initialized run over the fine clusters."""
    centroids = rng.permutation(points)[:num_clusters]
    labels = None
    for _ in range(MAX_ITERATIONS):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        prev_labels = labels
        labels = sq_distances.argmin(axis=1)
        if np.array_equal(labels, prev_labels):
            break
        member_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = member_weights @ points / member_weights.sum(axis=1, keepdims=True)
    return sq_distances.min(axis=1) @ weights, centroids


def _run_kmeans(
    profiles: DataFrame, centroids: np.ndarray, max_iterations: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Run k-means from the given centroids until convergence or ``max_iterations``.

    Returns the labelled stations, the centroids and the cluster sizes.
    """
    for _ in range(max_iterations):
        literals = ", ".join(
            f"array({', '.join(f'{x}D' for x in centroid)})" for centroid in centroids
        )
        sq_distances = F.expr(
            f"transform(array({literals}), centre -> {_squared_distance('centre')})"
        )
        assigned = profiles.withColumn("squares", sq_distances).withColumn(
            "label", F.expr("array_position(squares, array_min(squares))")
        )
        clusters = sorted(_compute_centroids(assigned).collect())
        # Round to remove floating-point differences caused by summation order.
        previous, centroids = centroids, np.array(
            [row.mean_profile for row in clusters]
        ).round(9)
        if (
            centroids.shape == previous.shape
            and np.abs(centroids - previous).max() < CONVERGENCE_TOLERANCE
        ):
            break
    return assigned, centroids, np.array([row.station_count for row in clusters])


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(24))})"
    )
    return assigned.groupBy("label").agg(
        F.min("station_id").alias("cluster_id"),
        F.count("*").alias("station_count"),
        mean_profile.alias("mean_profile"),
    )


def _squared_distance(centroid_expr: str) -> str:
    sq_diffs = f"zip_with(profile, {centroid_expr}, (own, mean) -> (own - mean) * (own - mean))"
    return f"aggregate({sq_diffs}, 0D, (total, square) -> total + square)"
