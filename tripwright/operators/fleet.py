"""Fleet analytics over cleaned trips: utilization, rebalancing and fleet sizing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import clock, geo
from tripwright.operators import graphs, transport
from tripwright.operators.cleaning import DROPOFF, PICKUP, ROUTE
from tripwright.operators.explore import CELL
from tripwright.operators.hints import task_count
from tripwright.operators.matching import match_nearby
from tripwright.operators.ordered import with_running_aggregate
from tripwright.operators.search import CITY_CENTRE
from tripwright.operators.tiles import ProximityBounds
from tripwright.scratch import materialize

# A vehicle can take a pickup that is at most 500 m from its dropoff and 15 minutes after it.
NEXT_FARE_REACH = ProximityBounds.of(seconds_before=900, seconds_after=0, place=500)

# Grid cell size in kilometres (north-south, east-west) at the city's latitude.
CELL_KM = (1.112, 0.843)

_MINUTES_PER_DAY = clock.SECONDS_PER_DAY // clock.SECONDS_PER_MINUTE


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Count active trips and passengers at each minute boundary, omitting minutes with no trips.

    Each trip emits one delta at pickup and one at dropoff, regardless of its duration. Running
    totals are partitioned by day and seeded with the balance carried over from previous days.
    """

    def build_delta(time_col: str, sign: int) -> Column:
        minute = clock.floor_div(
            clock.to_epoch_seconds(time_col) + clock.SECONDS_PER_MINUTE - 1,
            clock.SECONDS_PER_MINUTE,
        )
        passengers = F.col("passenger_count").cast("long") * sign
        return F.struct(
            minute.alias("minute"),
            F.lit(sign).alias("trips"),
            passengers.alias("passengers"),
        )

    measure_cols = ("trips", "passengers")
    sums = [F.sum(name).alias(name) for name in measure_cols]
    deltas = materialize(
        trips.select(
            F.inline(
                F.array(
                    build_delta("pickup_datetime", 1),
                    build_delta("dropoff_datetime", -1),
                )
            )
        )
        .groupBy("minute")
        .agg(*sums)
        .withColumn("day", clock.floor_div("minute", _MINUTES_PER_DAY))
    )
    cross_day_window = Window.orderBy("day")
    opening_balances = (
        deltas.groupBy("day")
        .agg(*sums)
        .withColumns(
            {name: F.sum(name).over(cross_day_window) for name in measure_cols}
        )
        .withColumn("next_day", F.lead("day").over(cross_day_window))
        .filter(F.col("trips") > 0)
        .select(
            F.explode(F.sequence(F.col("day") + 1, "next_day")).alias("day"),
            *measure_cols,
        )
        .withColumn("minute", F.col("day") * _MINUTES_PER_DAY)
    )
    intraday_window = Window.partitionBy("day").orderBy("minute")
    end_minute = F.coalesce(
        F.lead("minute").over(intraday_window), (F.col("day") + 1) * _MINUTES_PER_DAY
    )
    return (
        deltas.unionByName(opening_balances)
        .select(
            "minute",
            end_minute.alias("until"),
            *(F.sum(name).over(intraday_window).alias(name) for name in measure_cols),
        )
        .filter((F.col("trips") > 0) & (F.col("until") > F.col("minute")))
        .withColumn("minute", F.explode(F.sequence("minute", F.col("until") - 1)))
        .select(
            clock.from_epoch_seconds(F.col("minute") * clock.SECONDS_PER_MINUTE).alias(
                "minute_start"
            ),
            *measure_cols,
        )
    )


def _explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup and a dropoff row, each with a cell and epoch ``second``."""

    def build_endpoint(point_cols: tuple[str, str], time_col: str) -> Column:
        is_pickup = F.lit(point_cols == PICKUP).alias("is_pickup")
        return F.struct(
            *geo.cell(*point_cols),
            clock.to_epoch_seconds(time_col).alias("second"),
            is_pickup,
        )

    endpoints = F.array(
        build_endpoint(PICKUP, "pickup_datetime"),
        build_endpoint(DROPOFF, "dropoff_datetime"),
    )
    return trips.select("trip_id", F.inline(endpoints))


def fleet_imbalance(trips: DataFrame) -> DataFrame:
    """Compute net arrivals per cell and hour, with a running balance that resets at midnight."""
    hour_start = clock.from_epoch_seconds(
        clock.floor_div("second", clock.SECONDS_PER_HOUR) * clock.SECONDS_PER_HOUR
    )
    intraday_window = Window.partitionBy(
        *CELL, F.col("hour_start").cast("date")
    ).orderBy("hour_start")
    return (
        _explode_trip_endpoints(trips)
        .groupBy(*CELL, hour_start.alias("hour_start"))
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_arrivals", F.col("dropoffs") - F.col("pickups"))
        .withColumn("day_balance", F.sum("net_arrivals").over(intraday_window))
    )


def rebalancing_plan(
    trips: DataFrame, cell_km: tuple[float, float] = CELL_KM, tolerance: float = 0.02
) -> DataFrame:
    """Plan daily vehicle moves from cells with a surplus to cells with a deficit.

    Each day's total straight-line distance is within a relative ``tolerance`` of the optimum.
    Trips are first aggregated to a net balance per pickup date and cell. Dates are then solved in
    parallel, with task size bounded by the service area's cell count regardless of trip volume.
    """
    deltas = (
        F.struct(
            F.struct(*geo.cell(*point_cols)).alias("place"),
            F.lit(delta).alias("change"),
        )
        for point_cols, delta in ((PICKUP, -1), (DROPOFF, 1))
    )
    pickup_date = F.col("pickup_datetime").cast("date").alias("pickup_date")
    height_km, width_km = cell_km
    cell_type = "struct<cell_lat int, cell_lon int>"
    moves = (
        trips.select(pickup_date, F.inline(F.array(*deltas)))
        .groupBy("pickup_date", "place.cell_lat", "place.cell_lon")
        .agg(F.sum("change").alias("balance"))
        .filter("balance != 0")
        .withColumn("place", F.struct(*CELL))
        .withColumns(
            {"y": F.col("cell_lat") * height_km, "x": F.col("cell_lon") * width_km}
        )
        .repartition(task_count(trips.sparkSession), "pickup_date")
        .groupBy("pickup_date")
        .applyInArrow(
            lambda balances: transport.solve_transport_problem(
                balances, "pickup_date", tolerance
            ),
            f"pickup_date date, source {cell_type}, target {cell_type}, vehicles long",
        )
        .select("pickup_date", "source.*", "target.*", "vehicles")
        .toDF("pickup_date", *ROUTE, "vehicles")
    )
    offsets = F.col("to_lat") - F.col("from_lat"), F.col("to_lon") - F.col("from_lon")
    return moves.withColumn(
        "distance_km", F.hypot(offsets[0] * height_km, offsets[1] * width_km)
    )


def next_pickup_wait(trips: DataFrame) -> DataFrame:
    """Find, for each trip, the first pickup in its dropoff cell at or after its dropoff.

    This as-of join runs on one row per cell and second and is partitioned by day, which avoids
    sorting a busy cell's entire history.
    """
    endpoints = materialize(_explode_trip_endpoints(trips))
    join_keys = [*CELL, "second"]
    timeline = materialize(
        endpoints.groupBy(*join_keys).agg(
            F.min(F.when(F.col("is_pickup"), F.col("trip_id"))).alias("leaving"),
            F.bool_or(~F.col("is_pickup")).alias("has_dropoff"),
        )
    )
    pickup = F.when(F.isnotnull("leaving"), F.struct("second", "leaving"))
    next_pickups = with_running_aggregate(
        timeline,
        "fare",
        F.min,
        pickup,
        keys=CELL,
        position=-F.col("second"),
        block_width=clock.SECONDS_PER_DAY,
        include_own=True,
    ).filter("has_dropoff")
    return (
        endpoints.filter(~F.col("is_pickup"))
        .join(next_pickups, join_keys)
        .select(
            "trip_id",
            *CELL,
            F.col("fare.leaving").alias("next_trip_id"),
            (F.col("fare.second") - F.col("second")).alias("wait_seconds"),
        )
    )


def trip_chains(
    trips: DataFrame, bounds: ProximityBounds = NEXT_FARE_REACH
) -> DataFrame:
    """Link trips into chains that one vehicle could serve, until no two chains can be merged."""
    trips = materialize(
        trips.select(
            "trip_id",
            F.col("pickup_datetime").alias("pickup_time"),
            F.col("dropoff_datetime").alias("dropoff_time"),
            geo.point(*PICKUP).alias("pickup"),
            geo.point(*DROPOFF).alias("dropoff"),
        )
    )

    def select_endpoint(endpoint: str) -> DataFrame:
        epoch_micros = clock.to_epoch_micros(f"{endpoint}_time").alias("at")
        return trips.select(
            F.col("trip_id").alias("id"),
            epoch_micros,
            F.col(endpoint).alias("place"),
            F.lit(1).alias("size"),
        )

    matches = match_nearby(
        select_endpoint("pickup"), select_endpoint("dropoff"), bounds, any_will_do=True
    )
    edges = matches.toDF("node", "previous")
    chain_positions = (
        graphs.follow_to_start(edges)
        .join(edges, "node")
        .withColumnRenamed("node", "trip_id")
    )
    return trips.join(chain_positions, "trip_id", "left").select(
        "trip_id",
        "pickup_time",
        "dropoff_time",
        F.col("previous").alias("previous_trip_id"),
        F.coalesce("start", "trip_id").alias("chain_id"),
        (F.coalesce("steps", F.lit(0)) + 1).alias("leg"),
    )


def _cell_transitions(trips: DataFrame, measure: Column) -> DataFrame:
    source = F.struct(*geo.cell(*PICKUP))
    target = F.struct(*geo.cell(*DROPOFF))
    return materialize(
        trips.groupBy(source.alias("source"), target.alias("target")).agg(measure)
    )


def shortest_travel_times(
    trips: DataFrame, lat: float = CITY_CENTRE[0], lon: float = CITY_CENTRE[1]
) -> DataFrame:
    """Return shortest-path minutes from a point's cell to each cell reachable in the trip graph."""
    edges = _cell_transitions(trips, F.avg("time_delta").alias("cost")).filter(
        "source != target"
    )
    origin = F.struct(*geo.cell(F.lit(lat), F.lit(lon)))
    direct_times = edges.filter(F.col("source") == origin).select(
        F.col("target").alias("node"), F.col("cost").alias("direct_minutes")
    )
    shortest_times = graphs.shortest_paths(edges, origin).join(
        direct_times, "node", "left"
    )
    return shortest_times.select(
        "node.*", F.col("cost").alias("best_minutes"), "direct_minutes"
    )


def stationary_distribution(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return each cell's steady-state fleet share if vehicles depart from their last dropoff."""
    transitions = _cell_transitions(trips, F.count("*").alias("weight"))
    departures = transitions.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("departures")
    )
    return (
        graphs.stationary_shares(transitions, damping, tolerance)
        .join(departures, "node", "left")
        .fillna(0, subset=["departures"])
        .select("node.*", "departures", F.col("share").alias("fleet_share"))
    )
