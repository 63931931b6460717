"""Staging points for idle vehicles, computed by weighted k-means on pickup locations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tripwright.models.trip_time import SEED
from tripwright.operators.cleaning import PICKUP
from tripwright.scratch import materialize, create_small_dataframe

# Kilometres per degree at the city's latitude, used to project coordinates onto a plane.
KM_PER_LON = 84.3
KM_PER_LAT = 111.2

_COARSE_KM = 0.1
_CONVERGENCE_KM = 0.05
_OUTPUT_SCHEMA = "point_no int, lat double, lon double, pickups long, squared_km double"

Point = tuple[float, float]


def staging_points(trips: DataFrame, num_points: int = 20) -> DataFrame:
    """Find centroids that approximately minimise the within-cluster sum of squared distances.

    Spark ML computes initial centroids from pickups aggregated to a 100 m grid, whose size depends
    on the area and not on the trip count. Lloyd iterations over all pickups then refine them.
    """
    lat, lon = (F.col(name) for name in PICKUP)
    locations = materialize(
        trips.groupBy(lat.alias("lat"), lon.alias("lon")).agg(F.count("*").alias("n"))
    )
    centroids = _initial_centroids(locations, num_points)
    while centroids:
        clusters = _summarise_clusters(locations, centroids)
        new_centroids = {(cluster.lat, cluster.lon) for cluster in clusters}
        # Reseed empty clusters at the highest-cost pickup locations of the other clusters.
        candidates = sorted(
            (cluster.worst for cluster in clusters if cluster.worst.cost > 0),
            reverse=True,
        )
        reseeded = [
            (location.lat, location.lon)
            for location in candidates[: num_points - len(new_centroids)]
        ]
        converged = all(
            _distance_km(centroids[c.point_no - 1], (c.lat, c.lon)) <= _CONVERGENCE_KM
            for c in clusters
        )
        if converged and not reseeded and len(clusters) == len(centroids):
            rows = [
                (c.point_no, *centroids[c.point_no - 1], c.pickups, c.squared_km)
                for c in clusters
            ]
            return create_small_dataframe(
                trips.sparkSession, sorted(rows), _OUTPUT_SCHEMA
            )
        centroids = sorted(new_centroids.union(reseeded))
    return create_small_dataframe(trips.sparkSession, [], _OUTPUT_SCHEMA)


def _distance_km(a: Point, b: Point) -> float:
    return math.hypot((a[0] - b[0]) * KM_PER_LAT, (a[1] - b[1]) * KM_PER_LON)


def _weighted_mean(name: str) -> Column:
    return (F.sum(F.col(name) * F.col("n")) / F.sum("n")).alias(name)


def _initial_centroids(locations: DataFrame, num_points: int) -> list[Point]:
    first_rows = locations.limit(num_points + 1).collect()
    if len(first_rows) <= num_points:
        return sorted((location.lat, location.lon) for location in first_rows)
    projected = locations.select(
        (F.col("lat") * KM_PER_LAT).alias("y"),
        (F.col("lon") * KM_PER_LON).alias("x"),
        "n",
    )
    cells = materialize(
        projected.groupBy(
            F.floor(F.col("y") / _COARSE_KM), F.floor(F.col("x") / _COARSE_KM)
        )
        .agg(_weighted_mean("y"), _weighted_mean("x"), F.sum("n").alias("weight"))
        .select("y", "x", "weight")
    )
    vectors = VectorAssembler(inputCols=["y", "x"], outputCol="features").transform(
        cells
    )
    kmeans = KMeans(
        k=max(num_points, 2),
        weightCol="weight",
        maxIter=60,
        tol=_CONVERGENCE_KM / 2,
        seed=SEED,
    )
    centroids = kmeans.fit(vectors).clusterCenters()[:num_points]
    return sorted(
        {(float(y) / KM_PER_LAT, float(x) / KM_PER_LON) for y, x in centroids}
    )


def _summarise_clusters(locations: DataFrame, centroids: Sequence[Point]) -> list[Row]:
    """Assign pickups to their nearest centroid and return one summary row per non-empty cluster."""
    squared_distances_sql = ", ".join(
        f"pow(lat * {KM_PER_LAT}D - {lat * KM_PER_LAT!r}D, 2)"
        f" + pow(lon * {KM_PER_LON}D - {lon * KM_PER_LON!r}D, 2)"
        for lat, lon in centroids
    )
    cost = F.array_min("squares") * F.col("n")
    return (
        locations.withColumn("squares", F.expr(f"array({squared_distances_sql})"))
        .select(
            "*",
            F.array_position("squares", F.array_min("squares")).alias("point_no"),
            cost.alias("cost"),
        )
        .groupBy("point_no")
        .agg(
            _weighted_mean("lat"),
            _weighted_mean("lon"),
            F.sum("n").alias("pickups"),
            F.sum("cost").alias("squared_km"),
            F.struct(
                F.max("cost").alias("cost"),
                F.max_by("lat", "cost").alias("lat"),
                F.max_by("lon", "cost").alias("lon"),
            ).alias("worst"),
        )
        .collect()
    )
