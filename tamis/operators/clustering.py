"""K-means with deterministic, quantile-based initialization.

MLlib's k-means does not accept initial centroids from Python, and its random initialization depends on partitioning.
Initializing from quantile buckets of the first feature gives the same clusters on every run, and Lloyd iterations can
only improve on those buckets. Most iterations run on a small grid of counts, so the full data is scanned only a few
times: to build the grid, refine the result and confirm convergence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    atan,
    avg,
    col,
    count,
    floor,
    lit,
    percentile_approx,
    stddev_pop,
    struct,
    when,
)

from tamis.functions.names import column, columns
from tamis.runtime import cached

Centroid = tuple[float, ...]
# Squared distances below this threshold are treated as floating-point error.
_SAME_POINT = 1e-18
_GRID_CELLS = 1 << 14


def k_means(
    df: DataFrame, features: Sequence[str], k: int, tolerance: float = 0.005
) -> Column:
    """Run k-means on the standardized ``features``, which must be non-null, and return the cluster id expression.

    Clusters are numbered from 1 in order of their mean of the first feature. Iteration stops once the fraction of
    rows closer to another cluster's mean than to their own is at most ``tolerance``.
    """
    first_feature = column(features[0])
    probabilities = [i / k for i in range(1, k)]
    moments = [
        struct(avg(feature), stddev_pop(feature)) for feature in columns(features)
    ]
    n_rows, quantiles, *feature_stats = df.agg(
        count("*"), percentile_approx(first_feature, probabilities), *moments
    ).first()
    if not n_rows:
        return lit(None).cast("int")
    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, (mean, stddev) in zip(columns(features), feature_stats)
    ]

    with cached(
        df.groupBy(*columns(features)).agg(count("*").alias("_weight"))
    ) as points:
        quantile_bucket = sum(
            (first_feature > quantile).cast("int") for quantile in quantiles
        )
        assignment = _nearest_centroid(
            scaled_features,
            _fit_grid_centroids(points, scaled_features, quantile_bucket),
        )["number"]
        means, _ = _run_lloyd_iteration(points, scaled_features, assignment, assignment)
        while True:
            centroids = _reseed_empty_clusters(
                points,
                scaled_features,
                [means[cluster_id] for cluster_id in sorted(means)],
                k,
            )
            new_assignment = _nearest_centroid(scaled_features, centroids)["number"]
            new_means, n_reassigned = _run_lloyd_iteration(
                points, scaled_features, new_assignment, assignment
            )
            if n_reassigned <= tolerance * n_rows and len(new_means) <= len(means):
                sorted_ids = sorted(
                    means,
                    key=lambda cluster_id: [
                        round(coord, 9) for coord in means[cluster_id]
                    ],
                )
                return array_position(lit(sorted_ids), assignment).cast("int")
            assignment, means = new_assignment, new_means


def _fit_grid_centroids(
    points: DataFrame, scaled_features: Sequence[Column], start: Column
) -> list[Centroid]:
    """Approximate the centroids by running Lloyd's algorithm on grid cells, from the initial assignment ``start``.

    Points are binned into a fixed number of cells, which are narrow near the mean and widen without bound towards the
    outliers. The result initializes the iterations that assign each row individually.
    """
    weight = col("_weight")
    bins_per_feature = int(_GRID_CELLS ** (1 / len(scaled_features)))
    cell = array(
        start,
        *(
            floor((atan(feature / 2) / np.pi + 0.5) * bins_per_feature)
            for feature in scaled_features
        ),
    ).alias("cell")
    cell_mean = array(
        *(F.sum(feature * weight) / F.sum(weight) for feature in scaled_features)
    )
    grid_df = points.groupBy(cell).agg(F.sum(weight), cell_mean)
    cells, weights, positions = map(np.array, zip(*sorted(grid_df.collect())))
    labels = cells[:, 0]
    cost, improvement = np.inf, np.inf
    while improvement > 0:
        centroids = np.array(
            [
                np.average(positions, 0, weights * (labels == label))
                for label in np.unique(labels)
            ]
        )
        distances = ((positions[:, None] - centroids) ** 2).sum(axis=2)
        labels, new_cost = distances.argmin(axis=1), weights @ distances.min(axis=1)
        cost, improvement = new_cost, cost - new_cost
    return [tuple(centroid) for centroid in centroids.tolist()]


def _nearest_centroid(
    scaled_features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its one-based ``number``."""

    def build_candidate(cluster_id: int, centroid: Centroid) -> Column:
        distance = sum(
            F.pow(feature - coord, 2)
            for feature, coord in zip(scaled_features, centroid)
        )
        return struct(distance.alias("distance"), lit(cluster_id).alias("number"))

    return array_min(
        array(
            *(
                build_candidate(cluster_id, centroid)
                for cluster_id, centroid in enumerate(centroids, start=1)
            )
        )
    )


def _run_lloyd_iteration(
    points: DataFrame,
    scaled_features: Sequence[Column],
    assignment: Column,
    before: Column,
) -> tuple[dict[int, Centroid], int]:
    """Return the mean of each non-empty cluster and the number of rows whose assignment differs from ``before``."""
    weight = col("_weight")
    means = [F.sum(feature * weight) / F.sum(weight) for feature in scaled_features]
    n_reassigned = F.sum(when(col("_cluster") != before, weight).otherwise(0))
    cluster_stats = (
        points.withColumn("_cluster", assignment)
        .groupBy("_cluster")
        .agg(n_reassigned, *means)
        .collect()
    )
    return {row[0]: tuple(row[2:]) for row in cluster_stats}, sum(
        row[1] for row in cluster_stats
    )


def _reseed_empty_clusters(
    points: DataFrame,
    scaled_features: Sequence[Column],
    centroids: list[Centroid],
    k: int,
) -> list[Centroid]:
    """Reseed each empty cluster at the point farthest from the existing centroids, while distinct points remain."""
    while len(centroids) < k:
        distance, *farthest_point = points.agg(
            F.max(
                struct(
                    _nearest_centroid(scaled_features, centroids)["distance"],
                    *scaled_features,
                )
            )
        ).first()[0]
        if distance < _SAME_POINT:
            break
        centroids = [*centroids, tuple(farthest_point)]
    return centroids
