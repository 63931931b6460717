"""Ride demand queries by location and time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripwright.models import forecast
from tripwright.operators import demand
from tripwright.plans.prediction import HOLDOUT_START
from tripwright.schemas import CAR_INDEX, USER_INDEX
from tripwright.sources.dataset import Dataset


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cells and hours where pickups far exceeded the previous week's baseline."""
    return demand.demand_spikes(Dataset(spark, data_dir).clean_trips())


def live_vs_history_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live ride request locations with historical pickup locations."""
    dataset = Dataset(spark, data_dir)
    return demand.compare_live_to_history(
        dataset.index(USER_INDEX), dataset.clean_trips()
    )


def supply_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported cars with ride requests per cell and hour to identify supply shortages."""
    dataset = Dataset(spark, data_dir)
    return demand.supply_and_demand(dataset.index(CAR_INDEX), dataset.index(USER_INDEX))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected, arbitrarily shaped areas of high pickup density."""
    return demand.pickup_hotspots(Dataset(spark, data_dir).clean_trips())


def forecast_cell_demand(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Return a one-week forecast of hourly pickups per cell, alongside the actual counts."""
    return forecast.forecast_week(Dataset(spark, data_dir).clean_trips(), start)
