"""Reports on the historical trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.operators import cleaning, history
from tripwright.sources.dataset import Dataset


def prepare_training_set(
    spark: SparkSession, data_dir: str, box: Box = SERVICE_AREA
) -> DataFrame:
    """Return cleaned trips as typed feature rows labelled with trip duration."""
    return cleaning.prepare_training_set(Dataset(spark, data_dir).history(), box)


def history_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trip duration, distance and passenger count by weekday and hour of day."""
    return history.weekly_profile(Dataset(spark, data_dir).clean_trips())


def vendor_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, passengers, miles and mean duration by vendor and day, with subtotals."""
    return history.vendor_daily_summary(Dataset(spark, data_dir).clean_trips())


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix between grid cells, with mean and median durations."""
    return history.route_flows(Dataset(spark, data_dir).clean_trips())


def top_routes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes for each hour of day."""
    return history.top_routes_per_hour(Dataset(spark, data_dir).clean_trips())


def traffic_speed_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median speed by pickup cell and hour of day, and slowdown against the cell median."""
    return history.speed_map(Dataset(spark, data_dir).clean_trips())


def trip_time_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips whose duration is an outlier for their distance."""
    return history.duration_outliers(Dataset(spark, data_dir).clean_trips())


def approx_trip_minute_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail percentiles of trip duration by hour of day."""
    return history.approx_minute_percentiles(Dataset(spark, data_dir).clean_trips())


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least one in 500 trips, with approximate counts."""
    return history.approx_busy_routes(Dataset(spark, data_dir).clean_trips())
