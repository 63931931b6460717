"""Spatial joins on geofences: named bounding boxes that may overlap and have exclusive bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.operators.cleaning import DROPOFF, PICKUP
from tripwright.operators.regions import RegionCellIndex, index_regions_by_cell

_BOUNDS = ("min_lat", "max_lat", "min_lon", "max_lon")


def _is_inside_fence(lat: str, lon: str) -> Column:
    return F.expr(
        f"min_lat < {lat} AND {lat} < max_lat AND min_lon < {lon} AND {lon} < max_lon"
    )


def index_fences_by_cell(fences: DataFrame) -> RegionCellIndex:
    """Index fences by grid cell, excluding those with empty or invalid bounds."""
    south, north, west, east = map(F.col, _BOUNDS)
    # Spark sorts NaN above every number, so a NaN upper bound would pass the plain comparison.
    has_valid_bounds = (
        (south < north) & (west < east) & ~F.isnan(north) & ~F.isnan(east)
    )
    return index_regions_by_cell(
        fences.filter(has_valid_bounds).select("fence_id", *_BOUNDS),
        south,
        north,
        west,
        east,
    )


def in_fences(
    df: DataFrame, cells: RegionCellIndex, place: tuple[str, str], name: str
) -> DataFrame:
    """Join each row to every fence containing its point, adding the fence id as column ``name``."""
    points = df.withColumns({"lat": F.col(place[0]), "lon": F.col(place[1])})
    matches = cells.candidates(points).filter(_is_inside_fence("lat", "lon"))
    return matches.select(*df.columns, F.col("fence_id").alias(name))


def geofence_counts(trips: DataFrame, fences: DataFrame) -> DataFrame:
    """Count the trips with a pickup, a dropoff or both inside each fence."""
    endpoints = (
        F.expr(
            f"named_struct('is_pickup', {(lat, lon) == PICKUP}, 'lat', {lat}, 'lon', {lon})"
        )
        for lat, lon in (PICKUP, DROPOFF)
    )
    counts = (
        index_fences_by_cell(fences)
        .candidates(trips.select(*DROPOFF, F.inline(F.array(*endpoints))))
        .filter(_is_inside_fence("lat", "lon"))
        .groupBy("fence_id")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
            F.count_if(F.col("is_pickup") & _is_inside_fence(*DROPOFF)).alias(
                "both_ends"
            ),
        )
    )
    fence_counts = fences.select("fence_id", "fence_name").join(
        counts, "fence_id", "left"
    )
    return fence_counts.fillna(0, subset=["pickups", "dropoffs", "both_ends"])


def geofence_flows(trips: DataFrame, fences: DataFrame) -> DataFrame:
    """Compute the count and mean duration of cleaned trips per origin-destination fence pair."""
    fence_index = index_fences_by_cell(fences)
    return (
        trips.select(*PICKUP, *DROPOFF, "time_delta")
        .transform(in_fences, fence_index, PICKUP, "from_fence_id")
        .transform(in_fences, fence_index, DROPOFF, "to_fence_id")
        .groupBy("from_fence_id", "to_fence_id")
        .agg(F.count("*").alias("trips"), F.avg("time_delta").alias("mean_minutes"))
    )
