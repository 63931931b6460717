"""Shared-ride dispatch: pool requests into rides, sequence their stops and assign cars."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tripwright.functions import clock, geo
from tripwright.functions.geo import Box
from tripwright.models.trip_time import FEATURES, score_trips
from tripwright.operators.matching import match_nearby
from tripwright.operators.nearby import available_cars
from tripwright.operators.ordered import with_row_index
from tripwright.operators.tiles import ProximityBounds
from tripwright.scratch import keeps_only_result, materialize, materialize_with_count

_MICROS_PER_MINUTE = clock.SECONDS_PER_MINUTE * clock.MICROS_PER_SECOND

# Stops within this distance are treated as the same stop, with zero drive time.
_SAME_STOP_M = 50

# The tree cannot extrapolate beyond its training data, so predictions are clamped by these speeds,
# in straight-line metres per minute: a maximum for any drive and a minimum for a car's approach.
_TOP_SPEED = 1_000
_LEAST_APPROACH_SPEED = 1_000 / 3
_START_MINUTES = 2.0


@dataclass(frozen=True)
class DispatchRules:
    """Pooling criteria, rider detour and boarding limits, and search bounds for cars."""

    area: Box = Box(39.75, 41.25, -74.25, -72.75)
    slot_minutes: int = 10
    zone_degrees: float = 0.02
    headings: int = 8
    max_riders: int = 3
    max_detour: float = 1.5
    spare_minutes: float = 5.0
    max_boarding_minutes: float = 10.0
    seats_if_unknown: int = 3
    searches: Sequence[ProximityBounds] = (
        ProximityBounds.of(seconds_before=900, seconds_after=0, place=2_000),
        ProximityBounds.of(seconds_before=3_600, seconds_after=0, place=5_000),
    )
    last_search: ProximityBounds = ProximityBounds.of(
        seconds_before=4 * 3_600, seconds_after=0, place=10_000
    )


@keeps_only_result
def plan_shared_rides(
    requests: DataFrame,
    cars: DataFrame,
    model: PipelineModel,
    rules: DispatchRules = DispatchRules(),
) -> DataFrame:
    """Return one row per request with its ride, car, stops and ETAs, or the reason it is unserved.

    1. Requests with the same pickup zone, time slot and heading are pooled into rides.
    2. A ride makes all pickups and then all dropoffs, ordered along its heading. It is split into
       solo rides if any rider's predicted detour or boarding time exceeds the limit.
    3. Each ride is matched to the nearest car with enough seats that was available at the time of
       its latest request, using progressively wider searches. After a ride, the car becomes
       available again at its last stop.
    4. Unmatched rides are split into solo rides, and the last search repeats until it finds no
       more matches.

    With the default rules the maximum wait is 52 minutes: 10 for pooling, 32 for the car's approach
    and 10 for earlier pickups.
    """
    if all(
        isinstance(df.schema["doc_id"].dataType, IntegralType)
        for df in (requests, cars)
    ):
        return _build_dispatch_plan(requests, cars, model, rules)
    requests, cars = _numbered(requests), _numbered(cars)
    plan = _build_dispatch_plan(requests, cars, model, rules)
    for id_col, source_df in {
        "doc_id": requests,
        "ride_id": requests,
        "car_doc_id": cars,
    }.items():
        id_mapping = source_df.select(F.col("doc_id").alias(id_col), "doc_name")
        restored_df = plan.join(id_mapping, id_col, "left").withColumn(
            id_col, F.col("doc_name")
        )
        plan = restored_df.select(plan.columns)
    return plan


def _numbered(docs: DataFrame) -> DataFrame:
    """Replace string IDs, such as those from an index, with numeric surrogate keys for matching."""
    renamed_df = docs.withColumnRenamed("doc_id", "doc_name")
    return materialize(renamed_df.withColumn("doc_id", F.monotonically_increasing_id()))


def _build_dispatch_plan(
    requests: DataFrame, cars: DataFrame, model: PipelineModel, rules: DispatchRules
) -> DataFrame:
    pickup = geo.lat_lon("pick_location")
    dropoff = geo.lat_lon("drop_location")
    in_area = rules.area.contains(*pickup) & rules.area.contains(*dropoff)
    is_plannable = F.isnotnull("event_time") & in_area
    riders = requests.filter(is_plannable).select(
        "doc_id",
        clock.to_epoch_micros("event_time").alias("asked_at"),
        "pick_location",
        "drop_location",
    )
    riders = materialize(
        _with_drive_minutes(
            model,
            riders,
            "pick_location",
            "drop_location",
            "asked_at",
            "direct_minutes",
        )
    )

    max_ride_minutes = rules.max_detour * F.col("direct_minutes") + rules.spare_minutes
    is_late_pickup = F.col("pickup_minute") > rules.max_boarding_minutes
    exceeds_limits = (F.col("ride_minutes") > max_ride_minutes) | is_late_pickup
    should_split = F.bool_or(exceeds_limits).over(Window.partitionBy("ride_id"))
    pending = materialize(
        _assign_solo_rides(
            _sequence_stops(model, _assign_ride_ids(riders, rules)), should_split
        )
    )

    fleet = materialize(available_cars(cars, rules.seats_if_unknown))
    round_results = []
    for round_index in itertools.count():
        is_last_search = round_index >= len(rules.searches)
        if round_index == len(rules.searches):
            pending = _assign_solo_rides(pending, F.lit(True))
        search_bounds = (
            rules.last_search if is_last_search else rules.searches[round_index]
        )
        matches = match_nearby(
            materialize(_aggregate_rides(pending)), fleet, search_bounds
        )
        served, served_count = materialize_with_count(
            _with_stop_times(model, _join_matched_cars(pending, matches), fleet)
        )
        round_results.append(served.drop("drop_location"))
        pending, pending_count = materialize_with_count(
            pending.join(served, "doc_id", "anti")
        )
        if not pending_count or (is_last_search and not served_count):
            break
        fleet = materialize(_update_fleet_positions(fleet, served))

    status = (
        F.when(F.isnotnull("car_doc_id"), "served")
        .when(is_plannable, "no_car")
        .otherwise("unplannable")
    )
    schedule = reduce(DataFrame.unionByName, round_results)
    return requests.join(schedule, "doc_id", "left").select(
        "doc_id", status.alias("status"), *schedule.columns[1:]
    )


def _with_drive_minutes(
    model: PipelineModel,
    df: DataFrame,
    origin_col: str,
    dest_col: str,
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the predicted drive time in minutes from ``origin_col`` to ``dest_col``."""
    (origin_lat, origin_lon), (dest_lat, dest_lon) = geo.lat_lon(
        origin_col
    ), geo.lat_lon(dest_col)
    feature_values = (
        F.hour(clock.from_epoch_micros(time_col)),
        origin_lon,
        origin_lat,
        dest_lon,
        dest_lat,
    )
    scored_df = score_trips(
        model, df.withColumns(dict(zip(FEATURES, feature_values))), output_col
    )
    distance_m = geo.distance_m(origin_lat, origin_lon, dest_lat, dest_lon)
    minutes = F.when(
        distance_m > _SAME_STOP_M, F.greatest(output_col, distance_m / _TOP_SPEED)
    ).otherwise(0.0)
    return scored_df.withColumn(output_col, minutes).drop(*FEATURES)


def _displacement() -> tuple[Column, Column]:
    """Return a request's north and east displacement, in degrees of latitude."""
    (lat, lon), (dest_lat, dest_lon) = geo.lat_lon("pick_location"), geo.lat_lon(
        "drop_location"
    )
    return dest_lat - lat, (dest_lon - lon) * F.cos(F.radians(lat))


def _assign_ride_ids(riders: DataFrame, rules: DispatchRules) -> DataFrame:
    """Pool requests into rides and add ``ride_id``, the lowest request ID in each ride."""
    pool_key = F.struct(
        clock.floor_div("asked_at", rules.slot_minutes * _MICROS_PER_MINUTE).alias(
            "slot"
        ),
        *geo.cell(*geo.lat_lon("pick_location"), cell_degrees=rules.zone_degrees),
        F.floor(F.degrees(F.atan2(*_displacement())) / (360 / rules.headings)).alias(
            "heading"
        ),
    )
    indexed_df = with_row_index(
        riders.withColumn("pool", pool_key), "place", ["pool"], "doc_id"
    )
    ride_window = Window.partitionBy("pool", clock.floor_div("place", rules.max_riders))
    return indexed_df.select(
        *riders.columns, F.min("doc_id").over(ride_window).alias("ride_id")
    )


def _sequence_stops(model: PipelineModel, riders: DataFrame) -> DataFrame:
    """Order each ride's stops and compute each rider's times relative to the first stop."""
    ride_window = Window.partitionBy("ride_id")
    north, east = (F.sum(component).over(ride_window) for component in _displacement())
    stop_structs = (
        F.struct(
            F.lit(field == "drop_location").alias("leaves"), F.col(field).alias("stop")
        )
        for field in ("pick_location", "drop_location")
    )
    lat, lon = geo.lat_lon("stop")
    heading_projection = lat * F.col("north") + lon * F.cos(
        F.radians(F.col("level"))
    ) * F.col("east")
    stop_window = ride_window.orderBy("leaves", "along", "doc_id")
    stops = (
        riders.withColumns(
            {
                "north": north,
                "east": east,
                "level": F.avg("pick_location.lat").over(ride_window),
            }
        )
        .select("*", F.inline(F.array(*stop_structs)))
        .withColumn("along", heading_projection)
        .withColumn("stop_no", F.row_number().over(stop_window))
        .withColumn("last_stop", F.coalesce(F.lag("stop").over(stop_window), "stop"))
    )
    stops = _with_drive_minutes(model, stops, "last_stop", "stop", "asked_at", "leg")
    return (
        stops.withColumn("minute", F.sum("leg").over(stop_window))
        .groupBy(*riders.columns)
        .agg(
            F.min("stop_no").alias("pickup_stop"),
            F.max("stop_no").alias("dropoff_stop"),
            F.min("minute").alias("pickup_minute"),
            (F.max("minute") - F.min("minute")).alias("ride_minutes"),
        )
    )


def _assign_solo_rides(riders: DataFrame, condition: Column) -> DataFrame:
    """Reassign each rider matching ``condition`` to a direct solo ride."""
    solo_values = {
        "ride_id": F.col("doc_id"),
        "pickup_stop": F.lit(1),
        "dropoff_stop": F.lit(2),
        "pickup_minute": F.lit(0.0),
        "ride_minutes": F.col("direct_minutes"),
    }
    updates = {
        name: F.when(F.col("alone"), value).otherwise(F.col(name))
        for name, value in solo_values.items()
    }
    return riders.withColumn("alone", condition).withColumns(updates).drop("alone")


def _aggregate_rides(riders: DataFrame) -> DataFrame:
    """Return one row per ride for matching: latest request time, first stop and rider count."""
    return riders.groupBy(F.col("ride_id").alias("id")).agg(
        F.max("asked_at").alias("at"),
        F.min_by("pick_location", "pickup_stop").alias("place"),
        F.count("*").cast("int").alias("size"),
    )


def _join_matched_cars(riders: DataFrame, matches: DataFrame) -> DataFrame:
    return riders.join(matches.toDF("ride_id", "car_doc_id"), "ride_id")


def _update_fleet_positions(fleet: DataFrame, served: DataFrame) -> DataFrame:
    """Update each matched car's availability to the time and location of its last dropoff."""
    last_dropoffs = served.groupBy(F.col("car_doc_id").alias("id")).agg(
        F.max(clock.to_epoch_micros("dropoff_eta")).alias("free_at"),
        F.max_by("drop_location", "dropoff_stop").alias("last_stop"),
    )
    updates = {
        "at": F.coalesce("free_at", "at"),
        "place": F.coalesce("last_stop", "place"),
    }
    return (
        fleet.join(last_dropoffs, "id", "left")
        .withColumns(updates)
        .select(fleet.columns)
    )


def _with_stop_times(
    model: PipelineModel, served: DataFrame, fleet: DataFrame
) -> DataFrame:
    """Convert minute offsets from the first stop to ETAs, including the car's approach time."""
    ride_window = Window.partitionBy("ride_id")
    cars = fleet.select(
        F.col("id").alias("car_doc_id"), F.col("at").alias("free_at"), "place"
    )
    joined_df = served.join(cars, "car_doc_id").withColumns(
        {
            "riders": F.count("*").over(ride_window).cast("int"),
            "first_stop": F.min_by("pick_location", "pickup_stop").over(ride_window),
            "sets_off": F.greatest(F.max("asked_at").over(ride_window), "free_at"),
        }
    )

    def compute_eta(offset_minutes: Column) -> Column:
        distance_m = geo.distance_m(*geo.lat_lon("place"), *geo.lat_lon("first_stop"))
        approach_minutes = F.least(
            "approach", _START_MINUTES + distance_m / _LEAST_APPROACH_SPEED
        )
        elapsed_micros = (approach_minutes + offset_minutes) * _MICROS_PER_MINUTE
        return clock.from_epoch_micros(F.col("sets_off") + elapsed_micros.cast("long"))

    return _with_drive_minutes(
        model, joined_df, "place", "first_stop", "sets_off", "approach"
    ).select(
        "doc_id",
        "ride_id",
        "car_doc_id",
        "riders",
        "pickup_stop",
        "dropoff_stop",
        compute_eta(F.col("pickup_minute")).alias("pickup_eta"),
        compute_eta(F.col("pickup_minute") + F.col("ride_minutes")).alias(
            "dropoff_eta"
        ),
        "ride_minutes",
        "direct_minutes",
        "drop_location",
    )
