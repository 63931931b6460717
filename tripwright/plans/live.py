"""Streaming result tables. Each query runs its job to completion and reads the result table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripwright.scratch import new_scratch_dir
from tripwright.sources.dataset import Dataset
from tripwright.streaming import dashboards, nearby, riders, runner


def run_to_completion(
    spark: SparkSession, job: Callable[..., StreamingQuery], *inputs
) -> DataFrame:
    """Run a streaming job over all available input, and return its result table."""
    work_dir = new_scratch_dir(spark, "live")
    job(
        *inputs, f"{work_dir}/result", f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    return runner.read_result(spark, f"{work_dir}/result")


def stream_event_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event count and total distance by topic and five-minute tumbling window."""
    source = Dataset(spark, data_dir).topics("raw_messages")
    return run_to_completion(spark, dashboards.run_event_histogram, source)


def stream_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest pickup cells per 15-minute window, sliding every five minutes."""
    source = Dataset(spark, data_dir).topics("raw_messages")
    return run_to_completion(spark, dashboards.run_busiest_cells, source)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned events that match each saved search, per hour."""
    dataset = Dataset(spark, data_dir)
    inputs = dataset.topics("clean_messages"), dataset.table("saved_searches")
    return run_to_completion(spark, dashboards.run_search_alerts, *inputs)


def stream_geofence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count car events and ride requests in each geofence, per hour."""
    dataset = Dataset(spark, data_dir)
    inputs = dataset.topics("raw_messages"), dataset.table("geofences")
    return run_to_completion(spark, dashboards.run_geofence_counts, *inputs)


def stream_daily_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned trips by pickup date; late-arriving files update earlier dates."""
    return run_to_completion(
        spark, dashboards.run_daily_summary, Dataset(spark, data_dir).trip_lines()
    )


def stream_latest_user_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rider's last known position."""
    return run_to_completion(
        spark, riders.run_latest_positions, Dataset(spark, data_dir).stream("user_docs")
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rider's requests into sessions, splitting on inactivity gaps over 30 minutes."""
    return run_to_completion(
        spark, riders.run_user_sessions, Dataset(spark, data_dir).stream("user_docs")
    )


def stream_cars_near_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count car events within 500 metres and two minutes of each rider event."""
    source = Dataset(spark, data_dir).topics("raw_messages")
    return run_to_completion(spark, nearby.run_cars_near_users, source).select(
        "msg_partition", "msg_offset", "event_time", "cars_near", "nearest_m"
    )
