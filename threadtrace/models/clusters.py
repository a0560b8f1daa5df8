"""Cluster conversations by size, pace and deletions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtrace.concurrency import run_concurrently
from threadtrace.models.convergence import MAX_ITERATIONS, require_converged
from threadtrace.models.features import (
    as_vector,
    build_conversation_features,
    round_for_determinism,
    standardize_features,
)
from threadtrace.schemas import CONVERSATION_KEY
from threadtrace.sources.workspace import cached

CLUSTER_FEATURES = (
    "log_messages",
    "log_participants",
    "log_duration",
    "burst_share",
    "deleted_share",
)
_SEEDS = (1, 2, 3)
_POINTS_PER_PARTITION = 200_000
_MIN_PARTITIONS = 4

Centroid = Sequence[float]


def behavior_clusters(messages: DataFrame, k: int = 5) -> DataFrame:
    """Return each conversation's k-means ``cluster`` and its ``distance`` to the cluster mean.

    Features are standardized first. The best of several seeded runs is chosen deterministically.
    """
    features = standardize_features(
        build_conversation_features(messages), CLUSTER_FEATURES
    )
    # Partitioning and ordering depend only on the data, so seeded sampling is reproducible.
    num_partitions = max(_MIN_PARTITIONS, features.count() // _POINTS_PER_PARTITION)
    points = (
        features.groupBy(*CLUSTER_FEATURES)
        .count()
        .repartition(num_partitions, *CLUSTER_FEATURES)
        .sortWithinPartitions(*CLUSTER_FEATURES)
        .select("*", as_vector(CLUSTER_FEATURES))
    )
    with cached(points):
        centroids, means = _reseed_empty_clusters(points, _fit_centroids(points, k), k)
    return features.withColumn("cluster", _nearest_centroid(centroids)).select(
        *CONVERSATION_KEY,
        "total_messages",
        "cluster",
        F.sqrt(_squared_distances(means)[F.expr("int(cluster)")]).alias("distance"),
    )


def _fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    first_points = points.select(*CLUSTER_FEATURES).take(k + 1)
    if len(first_points) <= k:
        return sorted(map(list, first_points)) or [[0.0] * len(CLUSTER_FEATURES)]
    # The points are distinct, so random initialization yields all k centroids; k-means|| may not.
    kmeans = KMeans(
        k=k, initMode="random", weightCol="count", maxIter=MAX_ITERATIONS, tol=3e-3
    )
    fit_tasks = (partial(kmeans.fit, points, {kmeans.seed: seed}) for seed in _SEEDS)
    models = run_concurrently(points.sparkSession, *fit_tasks)
    best_model = min(
        models, key=lambda model: round_for_determinism(model.summary.trainingCost)
    )
    require_converged("k-means", best_model.summary.numIter)
    return sorted(
        [round_for_determinism(value) for value in centroid]
        for centroid in best_model.clusterCenters()
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Centroid], k: int
) -> tuple[list[Centroid], list[Centroid]]:
    """Reseed empty clusters with the farthest points; return the centroids and cluster means."""
    weighted_means = [
        F.expr(f"sum({name} * count) / sum(count)") for name in CLUSTER_FEATURES
    ]
    while True:
        cluster_means = sorted(
            points.groupBy(_nearest_centroid(centroids)).agg(*weighted_means).collect()
        )
        if not cluster_means:
            return centroids, centroids
        centroids = [centroids[cluster] for cluster, *_ in cluster_means]
        squared_error = F.array_min(_squared_distances(centroids))
        outliers = points.filter(squared_error > 0).orderBy(
            squared_error.desc(), *CLUSTER_FEATURES
        )
        farthest = (
            outliers.select(*CLUSTER_FEATURES).first()
            if len(cluster_means) < k
            else None
        )
        if farthest is None:
            return centroids, [
                [round_for_determinism(value) for value in mean]
                for _, *mean in cluster_means
            ]
        centroids.append(list(farthest))


def _squared_distances(centroids: list[Centroid]) -> Column:
    distances = (
        " + ".join(
            f"pow({name} - ({value}D), 2)"
            for name, value in zip(CLUSTER_FEATURES, centroid)
        )
        for centroid in centroids
    )
    return F.expr(f"array({', '.join(distances)})")


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)) - 1
