"""Carpool matching and savings estimates for historical trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import clock, geo
from tripwright.operators import greedy
from tripwright.operators.cleaning import DROPOFF, PICKUP, route_cells
from tripwright.operators.matching import PAIRS_PER_TASK, match_best_first
from tripwright.operators.ordered import with_row_index
from tripwright.operators.proximity import (
    NeighbourIndex,
    proximity_join,
    pair_closest_first,
    exclude_paired,
)
from tripwright.operators.sieve import apply_bloom_filter
from tripwright.operators.tiles import ProximityBounds, Tiling
from tripwright.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Two trips are compatible if they start within five minutes and 300 m, and end within 500 m.
CARPOOL_REACH = ProximityBounds.of(
    seconds_before=300, seconds_after=300, pickup=300, dropoff=500
)

_ENDPOINTS = ("pickup", "dropoff")

# Coordinates equal to nine decimal places are under a millimetre apart and count as the same route.
_ROUTE_DEGREES = 1e-9
_SAME_ROUTE_REACH = ProximityBounds({"pickup": 0.002, "dropoff": 0.002})
_SAME_ROUTE_TILE_SCALE = 16

_AREA_DEGREES = 0.02


def _to_rides(trips: DataFrame) -> DataFrame:
    return trips.select(
        F.col("trip_id").alias("id"),
        clock.to_epoch_micros("pickup_datetime").alias("at"),
        geo.point(*PICKUP).alias("pickup"),
        geo.point(*DROPOFF).alias("dropoff"),
    )


def carpool_partners(
    trips: DataFrame, bounds: ProximityBounds = CARPOOL_REACH
) -> DataFrame:
    """Count each trip's compatible trips and return the one with the smallest gap.

    The gap is the distance between the pickups plus the distance between the dropoffs.
    """
    rides, id_stats = materialize_with_metrics(
        _to_rides(trips), lowest=F.min("id"), highest=F.max("id")
    )
    # Every trip matches itself, so take the two lowest ids per location to include a partner, if any.
    neighbours = NeighbourIndex(rides, bounds).around(rides, lowest=2)

    # Pack gap and id into one numeric key so Spark keeps a running minimum without sorting pairs.
    min_id = id_stats["lowest"] or 0
    max_id = id_stats["highest"] or 0
    id_span = max_id - min_id + 1
    rank_type = "long" if id_span * bounds.widest * 1_000 < 2**62 else "decimal(29, 0)"
    rank = geo.to_millimetres("distance_m").cast(rank_type) * F.lit(str(id_span)).cast(
        rank_type
    ) + (F.col("other_id").cast(rank_type) - min_id)
    return (
        neighbours.withColumn("rank", F.when(F.col("other_id") != F.col("id"), rank))
        .groupBy(F.col("id").alias("trip_id"))
        .agg(
            (F.sum("neighbours") - 1).alias("partners"),
            F.min_by("other_id", "rank").alias("best_trip_id"),
            F.min_by("distance_m", "rank").alias("gap_m"),
        )
        .filter(F.col("partners") > 0)
    )


def carpool_pairs(
    trips: DataFrame,
    bounds: ProximityBounds = CARPOOL_REACH,
    pairs_per_task: int = PAIRS_PER_TASK,
) -> DataFrame:
    """Greedily match compatible trips one-to-one, smallest gap first, breaking ties by id.

    Trips on an identical route rank first, and their number is unbounded. They are matched up front
    without enumerating candidate pairs, which leaves at most one trip per route and time window.
    """

    def match_candidates(candidates: DataFrame) -> DataFrame:
        edges = candidates.select(
            F.col("id").alias("low"),
            F.col("other_id").alias("high"),
            geo.to_millimetres("distance_m").alias("cost"),
            F.col("area").alias("low_area"),
            F.col("other_area").alias("high_area"),
        )
        return match_best_first(edges, pairs_per_task)

    rides = materialize(_to_rides(trips))
    same_route_pairs = materialize(_pair_same_route_trips(rides, bounds.after))
    hour = clock.floor_div("at", clock.SECONDS_PER_HOUR * clock.MICROS_PER_SECOND)
    cells = (
        geo.cell_index(axis, _AREA_DEGREES)
        for end in _ENDPOINTS
        for axis in geo.lat_lon(end)
    )
    unmatched = materialize(
        exclude_paired(rides, same_route_pairs).withColumn("area", F.hash(hour, *cells))
    )
    pairs = same_route_pairs.unionByName(
        pair_closest_first(unmatched, bounds, match_candidates, bounds.widest)
    )
    pairs, num_pairs = materialize_with_count(pairs)

    def prefilter_rides(id_col: str) -> DataFrame:
        return apply_bloom_filter(
            rides, pairs.select(F.col(id_col).alias("id")), "id", num_pairs
        )

    partners = prefilter_rides("high").select(
        F.col("id").alias("high"), *(F.col(e).alias(f"other_{e}") for e in _ENDPOINTS)
    )
    gap = sum(
        geo.distance_m(*geo.lat_lon(end), *geo.lat_lon(f"other_{end}"))
        for end in _ENDPOINTS
    )
    return (
        pairs.join(prefilter_rides("low").withColumnRenamed("id", "low"), "low")
        .join(partners, "high")
        .select(
            F.col("low").alias("trip_id"),
            F.col("high").alias("partner_trip_id"),
            gap.alias("gap_m"),
        )
    )


def _pair_same_route_trips(rides: DataFrame, window_micros: int) -> DataFrame:
    """Match trips whose gap is zero, returning each pair's ids as ``low`` and ``high``."""
    snapped = rides.withColumns(
        {end: geo.snap_to_grid(end, _ROUTE_DEGREES) for end in _ENDPOINTS}
    )
    snapped = snapped.withColumn("slot", clock.floor_div("at", window_micros + 1))
    snapped = snapped.withColumn("route", F.xxhash64(*_ENDPOINTS))
    repeated_routes, count = materialize_with_count(
        snapped.groupBy("route").count().filter("count > 1")
    )
    candidates = materialize(
        apply_bloom_filter(snapped, repeated_routes, "route", count).drop("route")
    )
    slots, count = materialize_with_count(
        _sessionize_route_slots(candidates, window_micros)
    )
    if not count:
        return rides.select(F.col("id").alias("low"), F.col("id").alias("high")).limit(
            0
        )

    # A different route less than a millimetre away would tie with these pairs, so such routes
    # fall back to the general matching algorithm.
    def select_distinct_routes(df: DataFrame) -> DataFrame:
        return (
            df.select(*_ENDPOINTS)
            .distinct()
            .select("*", F.xxhash64(*_ENDPOINTS).alias("id"), F.lit(0).alias("at"))
        )

    tiling = Tiling(_SAME_ROUTE_REACH, _SAME_ROUTE_TILE_SCALE)
    tiled = tiling.with_home_tile(snapped.withColumn("at", F.lit(0)))
    nearby = materialize(
        apply_bloom_filter(
            tiled,
            tiling.with_reached_tiles(select_distinct_routes(slots)),
            "tile",
            count,
        )
    )
    route_pairs = proximity_join(
        select_distinct_routes(slots),
        select_distinct_routes(nearby),
        _SAME_ROUTE_REACH,
        scales=[_SAME_ROUTE_TILE_SCALE],
    )
    ambiguous_routes = route_pairs.filter(F.col("id") != F.col("other_id")).select(
        *_ENDPOINTS
    )
    slots = materialize(slots.join(ambiguous_routes, list(_ENDPOINTS), "anti"))
    session_rides = materialize(
        candidates.join(slots, [*_ENDPOINTS, "slot"]).select(
            "run", "all_compatible", "id", "at"
        )
    )

    # If all trips in a session are mutually compatible, simply pair consecutive trips in id order.
    indexed = with_row_index(
        session_rides.filter("all_compatible"), "place", ["run"], "id"
    )
    consecutive_pairs = (
        indexed.groupBy("run", clock.floor_div("place", 2))
        .agg(F.min("id").alias("low"), F.max("id").alias("high"))
        .filter(F.col("low") < F.col("high"))
        .select("low", "high")
    )
    greedy_pairs = (
        session_rides.filter(~F.col("all_compatible"))
        .repartition("run")
        .sortWithinPartitions("run", "id")
        .mapInArrow(
            lambda batches: greedy.pair_in_id_order(batches, window_micros),
            "low long, high long",
        )
    )
    return consecutive_pairs.unionByName(greedy_pairs)


def _sessionize_route_slots(rides: DataFrame, window_micros: int) -> DataFrame:
    """Assign a session id, ``run``, to each time slot of a route.

    A session ends when the time between consecutive trips exceeds ``window_micros``. Single-trip
    sessions are dropped.
    """
    route_window = Window.partitionBy(*_ENDPOINTS).orderBy("slot")
    session_window = Window.partitionBy(*_ENDPOINTS, "run_no")
    is_new_session = F.coalesce(
        F.col("first") - F.lag("last").over(route_window) > window_micros, F.lit(True)
    )
    return (
        rides.groupBy(*_ENDPOINTS, "slot")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.min("id").alias("lowest"),
            F.count("*").alias("trips"),
        )
        .withColumn("run_no", F.count_if(is_new_session).over(route_window))
        .select(
            *_ENDPOINTS,
            "slot",
            F.min("lowest").over(session_window).alias("run"),
            (
                F.max("last").over(session_window) - F.min("first").over(session_window)
                <= window_micros
            ).alias("all_compatible"),
            F.sum("trips").over(session_window).alias("trips"),
        )
        .filter(F.col("trips") > 1)
        .drop("trips")
    )


def carpool_savings(
    trips: DataFrame, slot_minutes: int = 10, seats: int = 4
) -> DataFrame:
    """Estimate the vehicles needed per day if trips sharing a route and time slot were pooled."""
    riders = F.greatest("passenger_count", F.lit(1))
    pools = trips.groupBy(
        F.col("pickup_datetime").cast("date").alias("pickup_date"),
        clock.time_bucket_index(
            "pickup_datetime", slot_minutes * clock.SECONDS_PER_MINUTE
        ),
        *route_cells(),
    ).agg(F.count("*").alias("size"), F.sum(riders).alias("riders"))
    daily_totals = pools.groupBy("pickup_date").agg(
        F.sum("size").alias("trips"),
        F.sum(F.when(F.col("size") > 1, F.col("size")).otherwise(0)).alias(
            "pooled_trips"
        ),
        F.sum(
            F.least(clock.floor_div(F.col("riders") + seats - 1, seats), "size")
        ).alias("vehicles"),
    )
    return daily_totals.withColumn(
        "saved_share", 1 - F.col("vehicles") / F.col("trips")
    )
