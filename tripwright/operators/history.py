"""Reports on clean historical trips: vendors, routes, speeds and durations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import clock, geo, parsing
from tripwright.operators.cleaning import PICKUP, ROUTE, km_band, route_cells
from tripwright.operators.explore import CELL, hourly_profile, total_distance
from tripwright.operators.ordered import exact_median, top_per_group
from tripwright.scratch import materialize, materialize_with_metrics

PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

_ALL_HOURS = -1
_CELL_BITS = 16
_SKETCH_GROUPS = 256


def weekly_profile(trips: DataFrame) -> DataFrame:
    """Profile minutes, distance and passengers by weekday (1 is Monday) and hour of day."""
    measures = {
        "minutes": F.col("time_delta"),
        "distance": F.col("trip_distance"),
        "passengers": F.col("passenger_count"),
    }
    weekday = (F.weekday("pickup_datetime") + 1).alias("weekday")
    return hourly_profile(trips, "pick_up_hour", measures, by=[weekday]).drop("rows")


def vendor_daily_summary(trips: DataFrame) -> DataFrame:
    """Aggregate trips by vendor and day, with subtotals for each and a grand total.

    Subtotals are computed from the daily aggregates, so each trip is grouped only once.
    """
    daily = trips.groupBy(
        parsing.normalise_vendor_code("vendor_id").alias("vendor"),
        F.col("pickup_datetime").cast("date").alias("pickup_date"),
    ).agg(
        F.count("*").alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_seconds").alias("seconds"),
        total_distance(),
    )
    grain = F.get(
        F.lit(["vendor_day", "vendor", "day", "all"]), F.grouping_id().cast("int")
    )
    summary = daily.cube("vendor", "pickup_date").agg(
        grain.alias("grain"),
        F.sum("trips").alias("trips"),
        F.sum("passengers").alias("passengers"),
        F.sum("total_distance").alias("total_miles"),
        (F.sum("seconds") / F.sum("trips") / clock.SECONDS_PER_MINUTE).alias(
            "mean_minutes"
        ),
    )
    return summary.select(
        "grain", *(name for name in summary.columns if name != "grain")
    )


def route_flows(trips: DataFrame) -> DataFrame:
    """Return the origin-destination matrix, with mean and exact median durations in minutes.

    Durations are whole seconds, so the median uses a per-route histogram instead of raw trips.
    """
    histogram = trips.groupBy(*route_cells(), "trip_seconds").agg(
        F.count("*").alias("n"), F.sum("passenger_count").alias("passengers")
    )
    minutes = F.col("trip_seconds") / clock.SECONDS_PER_MINUTE
    return histogram.groupBy(*ROUTE).agg(
        F.sum("n").alias("trips"),
        F.sum("passengers").alias("passengers"),
        (F.sum(minutes * F.col("n")) / F.sum("n")).alias("mean_minutes"),
        F.percentile(minutes, 0.5, F.col("n")).alias("median_minutes"),
    )


def top_routes_per_hour(trips: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` busiest routes between different cells for each hour of the day."""
    counts = materialize(
        trips.groupBy("pick_up_hour", *route_cells()).agg(F.count("*").alias("trips"))
    )
    totals = counts.groupBy("pick_up_hour").agg(F.sum("trips").alias("total"))
    cross_cell = counts.filter(
        (F.col("from_lat") != F.col("to_lat")) | (F.col("from_lon") != F.col("to_lon"))
    )
    busiest = top_per_group(
        cross_cell, ["pick_up_hour"], [F.desc("trips"), *ROUTE], top_n, "route_rank"
    )
    share = (F.col("trips") / F.col("total")).alias("share")
    return busiest.join(totals, "pick_up_hour").select(
        "pick_up_hour", "route_rank", *ROUTE, "trips", share
    )


def speed_map(trips: DataFrame) -> DataFrame:
    """Compare the exact median speed per pickup cell and hour with the cell's overall median."""
    mph = F.col("trip_distance") / (F.col("trip_seconds") / clock.SECONDS_PER_HOUR)
    speeds = materialize(
        trips.select(*geo.cell(*PICKUP), "pick_up_hour", mph.alias("mph"))
    )
    exploded = speeds.filter(F.col("mph") > 0).withColumn(
        "pick_up_hour", F.explode(F.array("pick_up_hour", F.lit(_ALL_HOURS)))
    )
    is_all_hours = F.col("pick_up_hour") == _ALL_HOURS
    baseline_mph = F.max(F.when(is_all_hours, F.col("median"))).over(
        Window.partitionBy(*CELL)
    )
    return (
        exact_median(exploded, [*CELL, "pick_up_hour"], "mph")
        .withColumn("slowdown", F.try_divide(baseline_mph, "median"))
        .filter(~is_all_hours)
        .withColumnsRenamed({"n": "trips", "median": "median_mph"})
    )


def duration_outliers(
    trips: DataFrame, min_trips: int = 8, iqr_factor: float = 1.5
) -> DataFrame:
    """Return the trips whose duration is outside Tukey's fences for their distance band.

    Quartiles are computed from each band's histogram of durations in whole seconds.
    """
    banded = materialize(
        trips.select("trip_id", km_band().alias("km_band"), "trip_seconds")
    )
    band_window = Window.partitionBy("km_band")

    def compute_quartile(quartile: int) -> Column:
        reaches_rank = F.col("up_to") * 4 >= F.col("n") * quartile
        return F.min(F.when(reaches_rank, F.col("trip_seconds"))).alias(
            f"q{quartile}_seconds"
        )

    quartiles = (
        banded.groupBy("km_band", "trip_seconds")
        .count()
        .withColumn("n", F.sum("count").over(band_window))
        .withColumn("up_to", F.sum("count").over(band_window.orderBy("trip_seconds")))
        .filter(F.col("n") >= min_trips)
        .groupBy("km_band")
        .agg(compute_quartile(1), compute_quartile(3))
    )
    seconds = F.col("trip_seconds")
    q1 = F.col("q1_seconds")
    q3 = F.col("q3_seconds")
    outlier_type = F.when(seconds - q3 > iqr_factor * (q3 - q1), "slow").when(
        q1 - seconds > iqr_factor * (q3 - q1), "fast"
    )
    # No two points on Earth are more than 20,016 bands apart, so the broadcast size is bounded.
    return (
        banded.join(F.broadcast(quartiles), "km_band")
        .select(*banded.columns, q1, q3, outlier_type.alias("verdict"))
        .filter(F.col("verdict").isNotNull())
    )


def approx_minute_percentiles(
    trips: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate percentiles of trip minutes per hour of day, to within 1/``accuracy`` in rank."""
    values = F.percentile_approx("time_delta", list(percentiles.values()), accuracy)
    hourly = trips.groupBy("pick_up_hour").agg(
        F.count("*").alias("trips"), values.alias("values")
    )
    percentile_cols = (
        F.col("values")[i].alias(name) for i, name in enumerate(percentiles)
    )
    return hourly.select("pick_up_hour", "trips", *percentile_cols)


def approx_busy_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the routes above ``min_share`` of all trips with a frequent-items sketch.

    Every such route is reported, and none below half that share. The count error is less than an
    eighth of that share. Only fixed-size sketches are shuffled, regardless of route cardinality.
    """
    max_items = int(32 / min_share)
    bias = 1 << (_CELL_BITS - 1)
    shifts = {name: _CELL_BITS * i for i, name in enumerate(ROUTE)}
    route_key = sum(
        F.shiftleft(F.col(name).cast("long") + bias, shift)
        for name, shift in shifts.items()
    )
    # Merge sketches in two stages so that no task receives one from every input split.
    sketches, metrics = materialize_with_metrics(
        trips.select(*route_cells())
        .select(
            route_key.alias("route"),
            (F.spark_partition_id() % _SKETCH_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(route, {max_items}) AS sketch"),
        ),
        trips=F.coalesce(F.sum("n"), F.lit(0)),
    )
    items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items})"
    )
    cells = (
        (F.shiftright("item", shift).bitwiseAND(2 * bias - 1) - bias)
        .cast("int")
        .alias(name)
        for name, shift in shifts.items()
    )
    total_trips = F.lit(metrics["trips"]).cast("long").alias("all_trips")
    return (
        sketches.groupBy(total_trips)
        .agg(items.alias("items"))
        .select("all_trips", F.inline("items"))
        .filter(F.col("count") > 0.75 * min_share * F.col("all_trips"))
        .select(*cells, F.col("count").alias("approx_trips"), "all_trips")
    )
