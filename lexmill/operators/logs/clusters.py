"""Cluster URLs by the mean and standard deviation of their log payload sizes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    greatest,
    hypot,
    lit,
    log1p,
    stddev_pop,
)

from lexmill.sources.scratch import materialize

FEATURE_COLUMNS = ("mean_log", "spread_log")

Point = tuple[float, float]


def compute_url_features(requests: DataFrame, min_lines: int) -> DataFrame:
    """Compute the mean and stddev of ``ln(1 + bytes)`` per URL with at least ``min_lines`` rows."""
    log_size = log1p(greatest("bytes", lit(0)))
    features = requests.groupBy("base_url").agg(
        count("*").alias("n_lines"),
        avg(log_size).alias("mean_log"),
        stddev_pop(log_size).alias("spread_log"),
    )
    return features.filter(col("n_lines") >= min_lines).drop("n_lines")


def fit_centroids(features: DataFrame, k: int, n_init: int = 4) -> list[Point]:
    """Run k-means ``n_init`` times and return the best model's centroids in ascending order.

    A single run can converge to a poor local optimum. Duplicate points are fitted as one weighted
    point. If there are at most ``k`` distinct points, each becomes its own centroid.
    """
    weighted_points = materialize(features.groupBy(*FEATURE_COLUMNS).count())
    first_points = weighted_points.select(*FEATURE_COLUMNS).take(k + 1)
    if len(first_points) <= k:
        return sorted(tuple(point) for point in first_points)
    vectors = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(weighted_points)
    models = [
        KMeans(
            k=k, weightCol="count", initSteps=3, maxIter=50, tol=1e-3, seed=seed
        ).fit(vectors)
        for seed in range(n_init)
    ]
    best_model = min(
        models,
        key=lambda model: (-len(model.clusterCenters()), model.summary.trainingCost),
    )
    return sorted(
        (float(mean), float(stddev)) for mean, stddev in best_model.clusterCenters()
    )


def nearest_centroid(centroids: list[Point]) -> Column:
    """Return the index of the centroid nearest to each row's features."""
    if not centroids:
        return lit(None).cast("int")
    mean, stddev = map(col, FEATURE_COLUMNS)
    distances = array(*[hypot(mean - x, stddev - y) for x, y in centroids])
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def compute_cluster_centroids(assignments: DataFrame) -> DataFrame:
    """Compute the URL count and feature means of each cluster."""
    means = [avg(name).alias(name) for name in FEATURE_COLUMNS]
    return assignments.groupBy("cluster").agg(count("*").alias("n_urls"), *means)
