"""Cleaning rules for historical trips and live events.

All rules are row-level, so cleaning needs no shuffle and works on batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import clock, geo, parsing
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.operators.hints import with_columns_no_pushdown
from tripwright.operators.messages import decode_messages

# Column positions of the timestamps, passenger count and coordinates in a trip record.
MODEL_COLUMN_POSITIONS = (1, 2, 3, 5, 6, 9, 10)

MIN_TRIP_MINUTES = 1.0
PICKUP = ("pickup_latitude", "pickup_longitude")
DROPOFF = ("dropoff_latitude", "dropoff_longitude")
ROUTE = ("from_lat", "from_lon", "to_lat", "to_lon")
TRAINING_COLUMNS = (
    "pick_up_hour",
    "passenger_count",
    *schemas.COORDINATES,
    "time_delta",
)


def select_by_position(
    df: DataFrame,
    positions: Sequence[int] = MODEL_COLUMN_POSITIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select trip columns by position, ignoring header names, and give them their canonical names.

    The columns in ``keep``, such as an id, are passed through and skipped when counting positions.
    """
    source_columns = [name for name in df.columns if name not in keep]
    selected = [
        F.col(f"`{source_columns[i]}`").alias(schemas.TRIP_COLUMNS[i])
        for i in positions
    ]
    return df.select(*keep, *selected)


def _column_parsers(df: DataFrame, names: Sequence[str]) -> dict[str, Column]:
    """Return a parse expression for each of ``names`` that is a string column in ``df``."""
    string_columns = {name for name, data_type in df.dtypes if data_type == "string"}
    return {
        name: parsing.parse_trip_field(name) for name in names if name in string_columns
    }


def parse_trip_times(df: DataFrame) -> DataFrame:
    """Parse the pickup and dropoff times as wall-clock timestamps. Invalid values become null."""
    return with_columns_no_pushdown(df, _column_parsers(df, schemas.TIME_COLUMNS))


def cast_trip_columns(df: DataFrame) -> DataFrame:
    """Cast the coordinates, distance and passenger count from strings to numeric types.

    No filter references the last two, so they are parsed only if used downstream.
    """
    with_coordinates = with_columns_no_pushdown(
        df, _column_parsers(df, schemas.COORDINATES)
    )
    return with_coordinates.withColumns(
        _column_parsers(df, ["trip_distance", "passenger_count"])
    )


def drop_incomplete_trips(df: DataFrame) -> DataFrame:
    """Drop trips with a null timestamp or coordinate."""
    return df.dropna(subset=[*schemas.TIME_COLUMNS, *schemas.COORDINATES])


def default_passengers(df: DataFrame, value: int = 1) -> DataFrame:
    """Fill null passenger counts with ``value``. Zero and negative counts are left unchanged."""
    return df.fillna(value, subset=["passenger_count"])


def geofence_trips(df: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Keep trips whose pickup and dropoff are both strictly inside the bounding box."""
    return df.filter(box.contains(*PICKUP) & box.contains(*DROPOFF))


def with_trip_minutes(df: DataFrame) -> DataFrame:
    """Add the wall-clock duration as ``trip_seconds`` and, in minutes, as ``time_delta``."""
    return df.withColumn(
        "trip_seconds", clock.seconds_between(*schemas.TIME_COLUMNS)
    ).withColumn("time_delta", F.col("trip_seconds") / clock.SECONDS_PER_MINUTE)


def with_pickup_hour(df: DataFrame, time: str = "pickup_datetime") -> DataFrame:
    """Add ``pick_up_hour``, from 0 to 23."""
    return df.withColumn("pick_up_hour", F.hour(time))


def drop_short_trips(df: DataFrame, minutes: float = MIN_TRIP_MINUTES) -> DataFrame:
    """Keep trips that last longer than ``minutes``. There is no upper bound."""
    return df.filter(F.col("time_delta") > minutes)


def clean_trips(raw: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Parse raw trips, apply all cleaning rules and add duration and hour. Duplicates are kept."""
    return (
        raw.transform(parse_trip_times)
        .transform(cast_trip_columns)
        .transform(drop_incomplete_trips)
        .transform(default_passengers)
        .transform(geofence_trips, box)
        .transform(with_trip_minutes)
        .transform(with_pickup_hour)
        .transform(drop_short_trips)
    )


def prepare_training_set(
    raw: DataFrame, box: Box = SERVICE_AREA, keep: Sequence[str] = ("trip_id",)
) -> DataFrame:
    """Convert raw trip records into a typed training set, with the ``keep`` columns first."""
    trips = clean_trips(select_by_position(raw, keep=keep), box)
    return trips.select(*keep, *TRAINING_COLUMNS)


def route_cells(cell_degrees: float = geo.CELL_DEGREES) -> list[Column]:
    """Return a cleaned trip's pickup and dropoff grid cells, as the columns in ``ROUTE``."""
    return [
        *geo.cell(*PICKUP, "from", cell_degrees),
        *geo.cell(*DROPOFF, "to", cell_degrees),
    ]


def km_band() -> Column:
    """Return a cleaned trip's pickup-to-dropoff distance, rounded down to whole kilometres."""
    return F.floor(geo.distance_m(*PICKUP, *DROPOFF) / 1_000).cast("int")


def cleaning_outcome(box: Box = SERVICE_AREA) -> Column:
    """Return the first cleaning rule that a parsed trip fails, or ``kept`` if it passes all."""

    def any_null(names: Sequence[str]) -> Column:
        return F.greatest(*(F.isnull(name) for name in names))

    minutes = clock.seconds_between(*schemas.TIME_COLUMNS) / clock.SECONDS_PER_MINUTE
    return (
        F.when(any_null(schemas.TIME_COLUMNS), "missing_time")
        .when(any_null(schemas.COORDINATES), "missing_point")
        .when(~box.contains(*PICKUP), "pickup_outside")
        .when(~box.contains(*DROPOFF), "dropoff_outside")
        .when(minutes <= MIN_TRIP_MINUTES, "too_short")
        .otherwise("kept")
    )


def project_event(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by the six fields of a cleaned event."""
    return df.select(*keep, *schemas.EVENT_FIELDS)


def drop_incomplete_events(df: DataFrame) -> DataFrame:
    """Drop events with a null timestamp or pickup coordinate. Dropoff and distance are nullable."""
    return df.dropna(subset=["timestamp", *PICKUP])


def geofence_pickups(df: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Keep events whose pickup is strictly inside the bounding box, regardless of the dropoff."""
    return df.filter(box.contains(*PICKUP))


def _parse_events(messages: DataFrame) -> DataFrame:
    return cast_trip_columns(decode_messages(messages, schemas.EVENT_FIELDS))


def clean_events(messages: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Return the messages that pass cleaning, with the six event fields appended.

    The ``timestamp`` field is left as the original string.
    """
    return (
        _parse_events(messages)
        .transform(project_event, messages.columns)
        .transform(drop_incomplete_events)
        .transform(geofence_pickups, box)
    )


def rejected_events(messages: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Return exactly the messages that :func:`clean_events` drops, each with a ``reason``."""
    reason = (
        F.when(F.coalesce(F.trim("payload"), F.lit("")) == "", "empty")
        .when(F.col("malformed"), "malformed")
        .when(F.isnull("timestamp"), "no_timestamp")
        .when(F.isnull(PICKUP[0]) | F.isnull(PICKUP[1]), "no_pickup")
        .when(~box.contains(*PICKUP), "outside_area")
    )
    with_reason = _parse_events(messages).select(
        *messages.columns, reason.alias("reason")
    )
    return with_reason.filter(F.col("reason").isNotNull())


def with_event_time(events: DataFrame) -> DataFrame:
    """Parse ``timestamp`` into ``event_time``, dropping events where it is invalid."""
    parsed = with_columns_no_pushdown(
        events, {"event_time": parsing.event_time("timestamp")}
    )
    return parsed.filter(F.col("event_time").isNotNull())


def clean_timestamped_events(messages: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Return the cleaned events that have a valid ``event_time``."""
    return with_event_time(clean_events(messages, box))
