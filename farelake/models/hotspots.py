"""K-means clustering of pickup locations to choose taxi waiting points.

Running Lloyd's algorithm on all pickups would take dozens of passes. Instead, one pass aggregates
the pickups into cell centroids on a fixed-size grid, where good initial centroids are cheap to
find. Exact passes over all pickups then refine them, usually converging on the first pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    get,
    lit,
    max_by,
    struct,
)

from farelake.operators.spatial import Grid, get_finite_vertices
from farelake.schema import BIGINT, DOUBLE, INT, schema_of
from farelake.sources.scratch import create_local_dataframe

NUM_WAITING_POINTS = 20
# Refinement stops once a centroid update would reduce the cost by less than this fraction.
MIN_GAIN = 0.005

_GRID_SIDE = 128
_NUM_RESTARTS = 4
_RESULT_SCHEMA = schema_of(
    {
        "cluster_id": INT,
        "centre_longitude": DOUBLE,
        "centre_latitude": DOUBLE,
        "pickups": BIGINT,
        "squared_distance": DOUBLE,
    }
)

Point = tuple[float, float]


def find_pickup_hotspots(
    valid: DataFrame, zones: DataFrame, k: int = NUM_WAITING_POINTS, seed: int = 0
) -> DataFrame:
    """Return ``k`` cluster centroids for the pickups inside the bounding box of ``zones``.

    With fewer than ``k`` distinct points, each gets its own centroid. Clusters are numbered from
    west to east. Each row includes the pickup count and the sum of squared distances in degrees.
    """
    spark = valid.sparkSession
    bbox = (
        get_finite_vertices(zones)
        .agg(F.min("lon"), F.max("lon"), F.min("lat"), F.max("lat"))
        .first()
    )
    if bbox[0] is None:
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)
    grid = Grid(*bbox, _GRID_SIDE)
    x, y = col("x"), col("y")
    points = (
        valid.select("pickup_longitude", "pickup_latitude")
        .toDF("x", "y")
        .filter(x.between(grid.west, grid.east) & y.between(grid.south, grid.north))
    )
    cells = points.groupBy(grid.column_of(x), grid.row_of(y)).agg(
        avg(x), avg(y), count("*")
    )
    cell_stats = np.array(sorted(cell[2:] for cell in cells.collect()))
    if not len(cell_stats):
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)

    rng = np.random.default_rng(seed)
    cell_centroids = cell_stats[:, :2]
    weights = cell_stats[:, 2]
    _, initial_centroids = min(
        _weighted_k_means(cell_centroids, weights, k, rng) for _ in range(_NUM_RESTARTS)
    )
    return create_local_dataframe(
        spark, _refine_centroids(points, initial_centroids, k), _RESULT_SCHEMA
    )


def _refine_centroids(points: DataFrame, centroids: list[Point], k: int) -> list[tuple]:
    """Run Lloyd's algorithm on all points, seeding missing centroids at clusters' farthest points."""
    while True:
        clusters = _compute_cluster_stats(points, centroids)
        means = [
            (centroids[c.place][0] + c.east, centroids[c.place][1] + c.north)
            for c in clusters
        ]
        by_cost_desc = sorted(clusters, key=lambda cluster: -cluster.squares)
        new_seeds = [tuple(c.farthest) for c in by_cost_desc if c.squares > 0][
            : k - len(clusters)
        ]
        cost_reduction = sum(c.pickups * (c.east**2 + c.north**2) for c in clusters)

        has_all_clusters = len(clusters) == len(centroids) and not new_seeds
        has_converged = cost_reduction <= MIN_GAIN * sum(c.squares for c in clusters)
        next_centroids = sorted({*means, *new_seeds})
        if (has_all_clusters and has_converged) or next_centroids == centroids:
            return [
                (c.place + 1, *centroids[c.place], c.pickups, c.squares)
                for c in clusters
            ]
        centroids = next_centroids


def _compute_cluster_stats(points: DataFrame, centroids: list[Point]) -> list[Row]:
    """Return each non-empty cluster's size, mean offset, total squared error and farthest point."""
    x, y = col("x"), col("y")
    sq_distances = array(*((x - lon) ** 2 + (y - lat) ** 2 for lon, lat in centroids))
    longitudes, latitudes = (lit(list(values)) for values in zip(*centroids))
    clusters = (
        points.withColumn("distances", sq_distances)
        .withColumn("nearest", array_min("distances"))
        .withColumn(
            "place", (array_position("distances", col("nearest")) - 1).cast("int")
        )
        .groupBy("place")
        .agg(
            count("*").alias("pickups"),
            avg(x - get(longitudes, "place")).alias("east"),
            avg(y - get(latitudes, "place")).alias("north"),
            F.sum("nearest").alias("squares"),
            struct(max_by(x, "nearest"), max_by(y, "nearest")).alias("farthest"),
        )
    )
    return sorted(clusters.collect())


def _weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[Point]]:
    """Run weighted k-means once with k-means++ seeding and return the cost and sorted centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return (points[:, :1] - centroids[:, 0]) ** 2 + (
            points[:, 1:] - centroids[:, 1]
        ) ** 2

    seed_indices, sampling_weights = [], weights
    while len(seed_indices) < k and sampling_weights.any():
        seed_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[seed_indices]).min(axis=1)

    centroids, previous_cost = points[seed_indices], np.inf
    while True:
        sq_distances = squared_distances(centroids)
        labels, cost = sq_distances.argmin(axis=1), float(
            (weights * sq_distances.min(axis=1)).sum()
        )
        if cost >= previous_cost * (1 - MIN_GAIN / 10):
            return cost, sorted(set(map(tuple, centroids.tolist())))
        sizes = np.bincount(labels, weights)
        weighted_sums = np.column_stack(
            [np.bincount(labels, weights * axis) for axis in points.T]
        )
        centroids, previous_cost = (
            weighted_sums[sizes > 0] / sizes[sizes > 0, None],
            cost,
        )
