"""Geospatial search queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.operators import cleaning, documents, geofences, nearby, search
from tripwright.schemas import CAR_INDEX, EVENT_INDEXES, USER_INDEX
from tripwright.sources.dataset import Dataset


def nearby_vehicles(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the three nearest cars within ten miles of the city centre and the total match count.

    ``options`` can override ``field``, ``lat``, ``lon``, ``radius``, ``unit`` or ``size``.
    """
    return search.nearby_vehicles(
        Dataset(spark, data_dir).index(CAR_INDEX), **options
    ).select(
        "hit_rank",
        "doc_id",
        *documents.flatten_points(),
        "trip_distance",
        "event_time",
        "distance_m",
        "total_matches",
    )


def documents_within_radius(spark: SparkSession, data_dir: str, **circle) -> DataFrame:
    """Return every car and rider whose pickup is within ten miles of the city centre.

    ``circle`` can override ``field``, ``lat``, ``lon``, ``radius`` or ``unit``.
    """
    docs = documents.union_indexes(Dataset(spark, data_dir).indexes(*EVENT_INDEXES))
    return search.filter_within_radius(docs, **circle).select(
        "index_name",
        "doc_id",
        *documents.flatten_points("pick_location"),
        "event_time",
        "distance_m",
    )


def radius_ring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups and dropoffs per index in one-mile rings around the city centre."""
    return search.count_by_distance_ring(Dataset(spark, data_dir).indexes())


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest hits and the total match count for each saved search."""
    data = Dataset(spark, data_dir)
    return search.run_saved_searches(data.table("saved_searches"), data.indexes())


def search_after_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest cars after applying pending upserts. Superseded positions never match."""
    data = Dataset(spark, data_dir)
    upserts = data.table("car_doc_writes").select(
        "doc_id", "write_seq", "pick_location"
    )
    stored_docs = documents.conform_documents(
        data.index(CAR_INDEX), upserts.schema
    ).select(*upserts.columns)
    current_docs = documents.apply_changes(
        stored_docs, upserts, ["doc_id"], "write_seq"
    )
    return search.nearby_vehicles(current_docs).select(
        "hit_rank",
        "doc_id",
        "write_seq",
        *documents.flatten_points("pick_location"),
        "distance_m",
        "total_matches",
    )


def nearest_cars_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three nearest cars reported in the five minutes before each ride request."""
    data = Dataset(spark, data_dir)
    return nearby.nearest_cars(data.index(USER_INDEX), data.index(CAR_INDEX))


def geofence_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the historical trips with a pickup, a dropoff or both in each geofence."""
    data = Dataset(spark, data_dir)
    trips = cleaning.cast_trip_columns(data.history())
    return geofences.geofence_counts(trips, data.table("geofences"))


def geofence_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean duration of clean trips per origin-destination geofence pair."""
    data = Dataset(spark, data_dir)
    return geofences.geofence_flows(data.clean_trips(), data.table("geofences"))
