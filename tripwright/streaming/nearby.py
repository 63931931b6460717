"""Streaming proximity join between rider events and car events.

Spark's built-in stream-stream join would emit every pair and could not evict state on either side
without dropping late events. Instead, both sides are stored in tables and each batch updates
running counts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright import schemas
from tripwright.functions import clock, geo
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.operators.cleaning import PICKUP, clean_timestamped_events
from tripwright.operators.messages import message_id
from tripwright.operators.proximity import NeighbourIndex
from tripwright.operators.tiles import ProximityBounds, Tiling
from tripwright.scratch import materialize, materialize_with_metrics
from tripwright.sources.topics import Topics
from tripwright.streaming import runner
from tripwright.streaming.deliveries import for_each_deduplicated_batch

# A car is near a request if it is within 500 m and up to two minutes before or after it.
NEARBY_BOUNDS = ProximityBounds.of(seconds_before=120, seconds_after=120, place=500)

_HOUR_MICROS = clock.SECONDS_PER_HOUR * clock.MICROS_PER_SECOND
_POSITION_EVENT_KEY = ("at", "id")
_POSITION_EVENT_COLUMNS = (*_POSITION_EVENT_KEY, "place")
_POSITION_EVENT_SCHEMA = "at long, id string, place struct<lat: double, lon: double>"
_CAR_SCHEMA = f"{_POSITION_EVENT_SCHEMA}, event_time timestamp_ntz"
_USER_SCHEMA = f"""
    {_POSITION_EVENT_SCHEMA}, msg_partition int, msg_offset long, event_time timestamp_ntz,
    cars_near long, nearest_m double
"""


def _filter_to_nearby_tiles(
    stored: DataFrame, batch: DataFrame, reach: ProximityBounds
) -> DataFrame:
    """Filter stored rows to the tiles near a batch's events. A late event adds only a few tiles."""
    margin = max(reach.before, reach.after)
    tiling = Tiling(replace(reach, before=margin, after=margin))
    nearby_tiles = tiling.with_reached_tiles(batch.select(*_POSITION_EVENT_COLUMNS))
    return tiling.with_home_tile(stored).join(nearby_tiles, "tile", "semi").drop("tile")


def _add_nearby_car_counts(
    users: DataFrame, cars: DataFrame, reach: ProximityBounds, how: str
) -> DataFrame:
    """Add nearby ``cars`` to the users' counts. An ``inner`` join returns only updated users."""
    matches = NeighbourIndex(cars.select(*_POSITION_EVENT_COLUMNS), reach).around(
        users.select(*_POSITION_EVENT_COLUMNS), lowest=1
    )
    totals = matches.groupBy("id").agg(
        F.sum("neighbours").alias("more"), F.min("distance_m").alias("closest")
    )
    updated_columns = {
        "cars_near": F.col("cars_near") + F.coalesce("more", F.lit(0)),
        "nearest_m": F.least("nearest_m", "closest"),
    }
    return (
        users.join(totals, "id", how)
        .withColumns(updated_columns)
        .select(*users.columns)
    )


def _extract_position_events(messages: DataFrame, box: Box) -> DataFrame:
    return clean_timestamped_events(messages, box).select(
        (F.col("topic") == schemas.CARS_TOPIC).alias("is_car"),
        clock.to_epoch_micros("event_time").alias("at"),
        message_id().alias("id"),
        geo.point(*PICKUP).alias("place"),
        "msg_partition",
        "msg_offset",
        "event_time",
        F.lit(0).cast("long").alias("cars_near"),
        F.lit(None).cast("double").alias("nearest_m"),
    )


def run_cars_near_users(
    source: Topics,
    path: str,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    reach: ProximityBounds = NEARBY_BOUNDS,
    catch_up: bool = False,
) -> StreamingQuery:
    """Maintain, per user event, the count of nearby car events and the distance to the nearest.

    Each batch joins new users with all cars and new cars with existing users, so each pair is
    counted once regardless of arrival order. Only stored rows near the batch's events are read.
    """
    users_table, cars_table = (
        runner.open_result_table(
            source.spark,
            table_path,
            schema,
            _POSITION_EVENT_KEY,
            checkpoint,
            "event_time",
        )
        for table_path, schema in (
            (path, _USER_SCHEMA),
            (f"{checkpoint}/cars", _CAR_SCHEMA),
        )
    )
    margin = max(reach.before, reach.after)

    def merge_batch(messages: DataFrame, batch_id: int) -> None:
        batch, metrics = materialize_with_metrics(
            _extract_position_events(messages, box),
            hours=F.collect_set(clock.floor_div("at", _HOUR_MICROS)),
        )
        time_filter = runner.around(
            metrics["hours"],
            margin // _HOUR_MICROS + 1,
            lambda first, last: F.col("at").between(
                first * _HOUR_MICROS, (last + 1) * _HOUR_MICROS
            ),
        )
        new_users = batch.filter(~F.col("is_car")).drop("is_car")
        new_cars = all_cars = batch.filter("is_car").select(*_POSITION_EVENT_COLUMNS)
        if not cars_table.is_blank():
            existing_cars = cars_table.read().filter(
                time_filter & (F.col("version") < batch_id)
            )
            existing_cars = _filter_to_nearby_tiles(
                existing_cars.select(*_POSITION_EVENT_COLUMNS), new_users, reach
            )
            all_cars = materialize(new_cars.unionByName(existing_cars))

        existing_users, is_replay = None, False
        if not users_table.is_blank():
            affected_users = _filter_to_nearby_tiles(
                users_table.read().filter(time_filter), batch, reach
            )
            existing_users, is_replay = runner.materialize_with_replay_check(
                affected_users, batch_id
            )
        if not is_replay:
            changes = _add_nearby_car_counts(new_users, all_cars, reach, "left")
            if existing_users is not None:
                updated_users = _add_nearby_car_counts(
                    existing_users.drop("version"), new_cars, reach, "inner"
                )
                changes = changes.unionByName(updated_users)
            runner.upsert_batch(users_table, changes, batch_id)
        runner.upsert_batch(cars_table, batch.filter("is_car"), batch_id)

    stream = source.read(schemas.RAW_TOPICS, streaming=True)
    return for_each_deduplicated_batch(stream, merge_batch, checkpoint, catch_up)
