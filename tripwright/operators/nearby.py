"""Nearest-car search and car assignment for ride requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions import clock, geo
from tripwright.operators import documents
from tripwright.operators.matching import match_in_stages
from tripwright.operators.proximity import NeighbourIndex
from tripwright.operators.search import DEFAULT_HITS, DEFAULT_RADIUS, DEFAULT_UNIT
from tripwright.operators.tiles import ProximityBounds
from tripwright.scratch import materialize

# The default search radius, limited to cars reported in the five minutes up to a request.
RECENT_CARS_REACH = ProximityBounds.of(
    300, 0, place=geo.to_metres(DEFAULT_RADIUS, DEFAULT_UNIT)
)

# Assign nearby cars first, so that a rider does not lose one to a more distant request.
CAR_SEARCH_STAGES = (RECENT_CARS_REACH.within(1_000), RECENT_CARS_REACH)


def to_spatial_points(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Project documents with a valid pickup and event time to the proximity join schema."""
    return documents.filter_valid_pickup_and_time(docs).select(
        F.col("doc_id").alias("id"),
        clock.to_epoch_micros("event_time").alias("at"),
        F.col("pick_location").alias("place"),
        *extra_columns,
    )


def available_cars(cars: DataFrame, default_seats: int = 1) -> DataFrame:
    """Return position reports of cars with free seats, with the free seat count as ``size``."""
    seats = F.coalesce("seat_available", F.lit(default_seats))
    return to_spatial_points(cars.filter(seats > 0), seats.alias("size"))


def _age_seconds() -> Column:
    return ((F.col("at") - F.col("other_at")) / clock.MICROS_PER_SECOND).alias(
        "age_seconds"
    )


def nearest_cars(
    requests: DataFrame,
    cars: DataFrame,
    reach: ProximityBounds = RECENT_CARS_REACH,
    max_hits: int = DEFAULT_HITS,
) -> DataFrame:
    """Return the nearest recently reported cars per request. A car may match many requests."""
    car_index = NeighbourIndex(materialize(to_spatial_points(cars)), reach)
    return car_index.nearest(materialize(to_spatial_points(requests)), max_hits).select(
        F.col("id").alias("user_doc_id"),
        "hit_rank",
        F.col("other_id").alias("car_doc_id"),
        "distance_m",
        _age_seconds(),
    )


def assign_cars(
    requests: DataFrame,
    cars: DataFrame,
    stages: Sequence[ProximityBounds] = CAR_SEARCH_STAGES,
) -> DataFrame:
    """Assign cars to requests one-to-one. Requests with no car left in range get nulls."""
    request_points = materialize(to_spatial_points(requests, F.lit(1).alias("size")))
    car_points = materialize(available_cars(cars))
    matches = match_in_stages(request_points, car_points, stages)
    assignments = matches.join(
        car_points.toDF(*(f"other_{name}" for name in car_points.columns)), "other_id"
    )
    return request_points.join(assignments, "id", "left").select(
        F.col("id").alias("user_doc_id"),
        F.col("other_id").alias("car_doc_id"),
        geo.distance_m(*geo.lat_lon("place"), *geo.lat_lon("other_place")).alias(
            "distance_m"
        ),
        _age_seconds(),
    )
