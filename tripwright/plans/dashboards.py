"""Dashboard queries for charts and maps of the indexed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions import clock, geo
from tripwright.operators import documents, explore
from tripwright.schemas import CAR_INDEX, EVENT_INDEXES, PREDICTION_INDEX, USER_INDEX
from tripwright.sources.dataset import Dataset


def event_time_histogram(
    spark: SparkSession,
    data_dir: str,
    minutes: int = 15,
    start: str = "2023-04-03 06:00:00",
    end: str = "2023-04-05 18:00:00",
) -> DataFrame:
    """Count car and rider events and sum their distance per time bucket (15 minutes by default)."""
    indexes = Dataset(spark, data_dir).indexes(*EVENT_INDEXES)
    bucket_seconds = minutes * clock.SECONDS_PER_MINUTE
    return documents.union_indexes(
        {
            name: explore.time_histogram(docs, bucket_seconds, start, end)
            for name, docs in indexes.items()
        }
    )


def location_density(
    spark: SparkSession, data_dir: str, cell_degrees: float = geo.CELL_DEGREES
) -> DataFrame:
    """Compute a heat map of pickups and dropoffs for each index."""
    docs = documents.union_indexes(Dataset(spark, data_dir).indexes())
    return explore.location_density(docs, cell_degrees, by=["index_name"])


def geohash_tile_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count car pickups per geohash tile at four zoom levels."""
    return explore.geohash_tiles(Dataset(spark, data_dir).index(CAR_INDEX))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of cars, stratified by cell so that sparse cells stay visible."""
    return explore.sample_per_cell(Dataset(spark, data_dir).index(CAR_INDEX))


def predicted_minutes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored predictions by hour of day."""
    predictions = Dataset(spark, data_dir).index(PREDICTION_INDEX)
    profile = explore.hourly_profile(
        predictions, "at_hour", {"minutes": F.col("predicted_timedelta")}
    )
    return profile.drop("measure").toDF(
        "at_hour", "docs", "predictions", "mean_minutes", "min_minutes", "max_minutes"
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct riders requesting a car per hour, per day and overall."""
    return explore.approx_active_users(Dataset(spark, data_dir).index(USER_INDEX))


def stored_prediction_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each request's trip duration from stored predictions, without running the model."""
    dataset = Dataset(spark, data_dir)
    return explore.estimate_from_predictions(
        dataset.index(USER_INDEX), dataset.index(PREDICTION_INDEX)
    )
