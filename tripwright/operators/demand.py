"""Ride demand by location and time, compared with historical demand and vehicle supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import clock, geo
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.operators import documents, graphs
from tripwright.operators.cleaning import PICKUP
from tripwright.operators.explore import CELL
from tripwright.scratch import materialize, materialize_with_metrics


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count pickups per cell, ``day`` (days since the Unix epoch) and ``hour`` of day."""
    day = F.unix_date(F.col("pickup_datetime").cast("date")).alias("day")
    return trips.groupBy(
        *geo.cell(*PICKUP), day, F.col("pick_up_hour").alias("hour")
    ).agg(F.count("*").alias("pickups"))


def with_hour_start(hours: DataFrame) -> DataFrame:
    """Add an ``hour_start`` timestamp derived from ``day`` and ``hour``."""
    seconds = (
        F.col("day").cast("long") * clock.SECONDS_PER_DAY
        + F.col("hour") * clock.SECONDS_PER_HOUR
    )
    return hours.withColumn("hour_start", clock.from_epoch_seconds(seconds))


def demand_spikes(
    trips: DataFrame, lookback_days: int = 7, factor: int = 3, min_pickups: int = 3
) -> DataFrame:
    """Find the cells and hours whose pickup count exceeds ``factor`` times the baseline.

    The baseline is the mean for the same cell and hour over the preceding ``lookback_days``. Dates
    with no pickups in any cell are excluded, since they indicate missing data, not zero demand.
    """
    counts = materialize(hourly_pickups(trips))
    baseline_date_counts = (
        counts.select("day")
        .distinct()
        .select(
            F.explode(F.sequence(F.col("day") + 1, F.col("day") + lookback_days)).alias(
                "day"
            )
        )
        .groupBy("day")
        .agg(F.count("*").alias("dates"))
    )
    lookback_window = (
        Window.partitionBy(*CELL, "hour")
        .orderBy("day")
        .rangeBetween(-lookback_days, -1)
    )
    pickups = F.col("pickups")
    prior_pickups = F.col("earlier")
    num_dates = F.col("dates")
    return (
        counts.withColumn(
            "earlier", F.coalesce(F.sum("pickups").over(lookback_window), F.lit(0))
        )
        .join(baseline_date_counts, "day")
        .filter(
            (pickups >= min_pickups) & (pickups * num_dates > factor * prior_pickups)
        )
        .transform(with_hour_start)
        .select(
            *CELL,
            "hour_start",
            "pickups",
            (prior_pickups / num_dates).alias("usual_pickups"),
        )
    )


def compare_live_to_history(
    requests: DataFrame, trips: DataFrame, box: Box = SERVICE_AREA
) -> DataFrame:
    """Compare each cell's share of live requests with its share of historical pickups."""
    location = geo.lat_lon("pick_location")
    live_requests = requests.filter(box.contains(*location)).select(
        *geo.cell(*location), F.lit(True).alias("live")
    )
    past_pickups = trips.select(*geo.cell(*PICKUP), F.lit(False).alias("live"))
    counts, totals = materialize_with_metrics(
        live_requests.unionByName(past_pickups)
        .groupBy(*CELL)
        .agg(
            F.count_if("live").alias("live_requests"),
            F.count_if(~F.col("live")).alias("past_trips"),
        ),
        live=F.coalesce(F.sum("live_requests"), F.lit(0)),
        past=F.coalesce(F.sum("past_trips"), F.lit(0)),
    )
    shares = {
        "live_share": F.try_divide("live_requests", F.lit(totals["live"])),
        "past_share": F.try_divide("past_trips", F.lit(totals["past"])),
    }
    return counts.withColumns(shares).withColumn(
        "lift", F.try_divide("live_share", "past_share")
    )


def supply_and_demand(cars: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare car reports with ride requests per pickup cell and hourly bucket."""
    events = documents.filter_valid_pickup_and_time(
        documents.union_indexes({"car": cars, "request": requests})
    )
    is_car = F.col("index_name") == "car"
    counts = events.groupBy(
        *geo.cell(*geo.lat_lon("pick_location")),
        clock.time_bucket_start("event_time", clock.SECONDS_PER_HOUR).alias(
            "hour_start"
        ),
    ).agg(
        F.count_if(is_car).alias("cars"),
        F.count_if(~is_car).alias("requests"),
        F.sum(F.greatest("seat_available", F.lit(0))).alias("free_seats"),
    )
    return counts.withColumns(
        {
            "shortfall": F.greatest(F.col("requests") - F.col("cars"), F.lit(0)),
            "requests_per_car": F.try_divide("requests", "cars"),
        }
    )


def pickup_hotspots(
    trips: DataFrame,
    cell_degrees: float = 0.002,
    share_divisor: int = 2_000,
    min_pickups: int = 2,
) -> DataFrame:
    """Cluster adjacent dense cells (8-connected) into hotspots, identified by their minimum cell.

    A cell is dense if it has at least ``min_pickups`` and ``1 / share_divisor`` of all pickups.
    """
    by_cell = trips.groupBy(*geo.cell(*PICKUP, cell_degrees=cell_degrees))
    counts, metrics = materialize_with_metrics(
        by_cell.agg(F.count("*").alias("pickups")),
        total=F.coalesce(F.sum("pickups"), F.lit(0)),
    )
    pickups = F.col("pickups")
    # At most ``share_divisor`` cells are dense at any trip volume, which bounds the window sizes.
    dense_cells = counts.filter(
        (pickups >= min_pickups) & (pickups * share_divisor >= metrics["total"])
    )
    runs = materialize(_with_cell_run_ids(dense_cells))

    # Two runs are connected if any of their cells are vertically or diagonally adjacent.
    row_above = runs.select(
        (F.col("cell_lat") + 1).alias("cell_lat"),
        F.explode(F.sequence(F.col("cell_lon") - 1, F.col("cell_lon") + 1)).alias(
            "cell_lon"
        ),
        F.col("node").alias("b"),
    )
    edges = runs.join(row_above, list(CELL)).select(F.col("node").alias("a"), "b")
    hotspot_window = Window.partitionBy("least")
    return (
        runs.join(graphs.connected_components(edges), "node", "left")
        .withColumn("least", F.coalesce("least", "node"))
        .select(
            *CELL,
            "pickups",
            F.col("least.cell_lat").alias("hotspot_lat"),
            F.col("least.cell_lon").alias("hotspot_lon"),
            F.count("*").over(hotspot_window).alias("hotspot_cells"),
            F.sum("pickups").over(hotspot_window).alias("hotspot_pickups"),
        )
    )


def _with_cell_run_ids(cells: DataFrame) -> DataFrame:
    """Add ``node``, identifying each run of consecutive cells in a grid row by its first cell."""
    row_window = Window.partitionBy("cell_lat").orderBy("cell_lon")
    is_consecutive = (
        F.lag("cell_lon").over(row_window).eqNullSafe(F.col("cell_lon") - 1)
    )
    run_start = F.max(F.when(~F.col("follows"), F.col("cell_lon"))).over(row_window)
    node = F.struct("cell_lat", run_start.alias("cell_lon"))
    return (
        cells.withColumn("follows", is_consecutive)
        .withColumn("node", node)
        .drop("follows")
    )
