"""Aggregations over stored documents for dashboard charts and maps."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright.functions import clock, geo, geohash, parsing
from tripwright.operators import documents
from tripwright.operators.ordered import top_per_group
from tripwright.scratch import materialize

CELL = ("cell_lat", "cell_lon")

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def total_distance() -> Column:
    """Sum the finite ``trip_distance`` values; 0 if there are none."""
    return F.coalesce(F.sum(parsing.finite_or_null("trip_distance")), F.lit(0.0)).alias(
        "total_distance"
    )


def time_histogram(
    docs: DataFrame, bucket_seconds: int, start: str, end: str
) -> DataFrame:
    """Count documents and sum their distance in every bucket of ``[start, end)``."""
    span = datetime.fromisoformat(end) - datetime.fromisoformat(start)
    num_buckets = max(math.ceil(span.total_seconds() / bucket_seconds), 0)
    start_time = clock.timestamp_ntz_literal(start)
    event_time = F.col("event_time")
    elapsed_micros = clock.to_epoch_micros(event_time) - clock.to_epoch_micros(
        start_time
    )
    events = docs.filter(
        (event_time >= start_time) & (event_time < clock.timestamp_ntz_literal(end))
    ).select(
        clock.floor_div(elapsed_micros, bucket_seconds * clock.MICROS_PER_SECOND).alias(
            "id"
        ),
        "event_time",
        "trip_distance",
    )
    bucket_start = clock.from_epoch_seconds(
        clock.to_epoch_seconds(start_time) + F.col("id") * bucket_seconds
    )
    return (
        events.unionByName(
            docs.sparkSession.range(num_buckets), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.count("event_time").alias("events"), total_distance())
        .select(bucket_start.alias("bucket_start"), "events", "total_distance")
    )


def location_density(
    docs: DataFrame, cell_degrees: float = geo.CELL_DEGREES, by: Sequence[str] = ()
) -> DataFrame:
    """Count valid pickups and dropoffs per grid cell, with its share of the ``geo_field`` total."""
    group_cols = [*by, "geo_field"]
    counts = materialize(
        documents.explode_valid_points(docs, by)
        .groupBy(*group_cols, *geo.cell("lat", "lon", cell_degrees=cell_degrees))
        .agg(F.count("*").alias("docs"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("docs").alias("total"))
    share = (F.col("docs") / F.col("total")).alias("share")
    return counts.join(totals, group_cols).select(*group_cols, *CELL, "docs", share)


def hourly_profile(
    df: DataFrame,
    hour_col: str,
    measures: Mapping[str, Column],
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute the row count and each measure's count, mean, min and max per hour of day."""

    def summarize(name: str, measure: Column) -> Column:
        value = parsing.finite_or_null(measure.cast("double"))
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("n"),
            F.avg(value).alias("mean_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    summaries = F.array(
        *(summarize(name, measure) for name, measure in measures.items())
    )
    hourly_stats = (
        df.filter(F.col(hour_col).between(0, 23))
        .groupBy(*by, hour_col)
        .agg(F.count("*").alias("rows"), summaries.alias("summaries"))
    )
    return hourly_stats.select(*hourly_stats.columns[:-1], F.inline("summaries"))


def geohash_tiles(
    docs: DataFrame, zooms: Sequence[int] = (4, 5, 6, 7), field: str = "pick_location"
) -> DataFrame:
    """Count documents per geohash tile at each zoom, with their centroid as a marker position.

    Documents are aggregated once at the finest zoom level, then rolled up to the coarser levels.
    """
    max_zoom = max(zooms)
    lat, lon = geo.lat_lon(field)
    row, column = geohash.tile_position(lat, lon, max_zoom)
    return (
        documents.filter_valid_location(docs, field)
        .groupBy(row.alias("tile_row"), column.alias("tile_column"))
        .agg(
            F.count("*").alias("docs"),
            F.sum(lat).alias("lats"),
            F.sum(lon).alias("lons"),
        )
        .withColumn("name", geohash.encode_geohash("tile_row", "tile_column", max_zoom))
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy("zoom", F.left("name", "zoom").alias("tile"))
        .agg(
            F.sum("docs").alias("docs"),
            (F.sum("lats") / F.sum("docs")).alias("centroid_lat"),
            (F.sum("lons") / F.sum("docs")).alias("centroid_lon"),
        )
    )


def sample_per_cell(docs: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to ``size`` documents per pickup cell, with sample weights.

    Rows are selected by a hash of the id, so the sample is stable across runs and file layouts.
    """
    lat, lon = geo.lat_lon("pick_location")
    points = documents.filter_valid_location(docs).select(
        "doc_id", *geo.cell(lat, lon), lat.alias("pick_lat"), lon.alias("pick_lon")
    )
    sampled = top_per_group(
        points, CELL, [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"], size, "draw"
    )
    weight = (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    return sampled.join(points.groupBy(*CELL).agg(weight), list(CELL)).select(
        *points.columns, "weight"
    )


def filter_identified_requests(user_docs: DataFrame) -> DataFrame:
    """Add ``user_key`` and drop requests with a null user key or event time."""
    keyed_requests = user_docs.withColumn("user_key", parsing.user_key("user_name"))
    return keyed_requests.filter(
        F.col("user_key").isNotNull() & F.col("event_time").isNotNull()
    )


def approx_active_users(user_docs: DataFrame) -> DataFrame:
    """Return approximate distinct users and exact request counts per hour, per day and overall.

    User keys are scanned once into hourly HyperLogLog sketches, which are merged at coarser grains.
    """
    hourly_sketches = materialize(
        filter_identified_requests(user_docs)
        .groupBy(
            clock.time_bucket_start("event_time", clock.SECONDS_PER_HOUR).alias("hour")
        )
        .agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg("user_key", _HLL_PRECISION).alias("users"),
        )
    )
    measures = (
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )
    grains = {
        "hour": hourly_sketches.groupBy(F.col("hour").alias("period_start")),
        "day": hourly_sketches.groupBy(
            clock.time_bucket_start("hour", clock.SECONDS_PER_DAY).alias("period_start")
        ),
        "all": hourly_sketches.groupBy(),
    }
    rollups = (
        grouped.agg(*measures).select(F.lit(name).alias("grain"), "*")
        for name, grouped in grains.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), rollups
    )


def estimate_from_predictions(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """Estimate each request's duration in minutes as the mean stored prediction for its route.

    Use predictions for the request's hour of day if available, otherwise fall back to all hours.
    """
    pickup = geo.lat_lon("pick_location")
    dropoff = geo.lat_lon("drop_location")
    route = F.when(
        geo.is_valid_point(*pickup) & geo.is_valid_point(*dropoff),
        F.struct(*geo.cell(*pickup, "from"), *geo.cell(*dropoff, "to")),
    ).alias("route")
    hour = F.when(F.col("at_hour").between(0, 23), F.col("at_hour")).alias("hour")
    route_predictions = predictions.select(
        route, hour, parsing.finite_or_null("predicted_timedelta").alias("minutes")
    )

    def build_estimate(count: Column, total: Column) -> Column:
        return F.struct(
            count.alias("predictions"), (total / count).alias("estimated_minutes")
        )

    hourly_entry = F.struct("hour", build_estimate(F.col("n"), F.col("total")))
    # One row per route, with at most 24 hourly entries. Materializing lets Spark broadcast it if
    # it is small, or otherwise split join partitions skewed by a popular route.
    route_estimates = materialize(
        route_predictions.dropna(subset=["minutes"])
        .filter(F.col("route").isNotNull())
        .groupBy("route", "hour")
        .agg(F.count("*").alias("n"), F.sum("minutes").alias("total"))
        .groupBy("route")
        .agg(
            build_estimate(F.sum("n"), F.sum("total")).alias("any_hour"),
            F.map_from_entries(
                F.collect_list(F.when(F.isnotnull("hour"), hourly_entry))
            ).alias("by_hour"),
        )
    )
    same_hour_estimate = F.try_element_at("by_hour", F.hour("event_time"))
    matched_on = (
        F.when(same_hour_estimate.isNotNull(), "route_hour")
        .when(F.isnotnull("any_hour"), "route")
        .otherwise("none")
    )
    return (
        requests.select("doc_id", "event_time", route)
        .join(route_estimates, "route", "left")
        .select(
            "doc_id",
            matched_on.alias("matched_on"),
            F.coalesce(same_hour_estimate, "any_hour").alias("best"),
        )
        .select("doc_id", "matched_on", "best.*")
        .fillna(0, subset=["predictions"])
    )
