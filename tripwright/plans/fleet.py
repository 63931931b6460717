"""Fleet planning queries: utilisation, vehicle movements and carpooling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwright.models import dispatch, evaluation, staging, trip_time
from tripwright.operators import carpool, fleet, nearby, zones
from tripwright.schemas import CAR_INDEX, USER_INDEX
from tripwright.sources.dataset import Dataset


def trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and their passengers at each minute."""
    return fleet.trips_in_progress(Dataset(spark, data_dir).clean_trips())


def fleet_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly net vehicle arrivals per grid cell, with a running total for each day."""
    return fleet.fleet_imbalance(Dataset(spark, data_dir).clean_trips())


def fleet_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the nightly repositioning of empty vehicles to the day's trip origins."""
    return fleet.rebalancing_plan(Dataset(spark, data_dir).clean_trips())


def service_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells into service zones with few cross-zone trips."""
    return zones.service_zones(Dataset(spark, data_dir).clean_trips())


def next_pickup_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wait from each dropoff to the next pickup in the same grid cell."""
    return fleet.next_pickup_wait(Dataset(spark, data_dir).clean_trips())


def fleet_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain trips into vehicle runs; the number of runs estimates the minimum fleet size."""
    return fleet.trip_chains(Dataset(spark, data_dir).clean_trips())


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest travel times from the city centre to each cell, using observed trips."""
    return fleet.shortest_travel_times(Dataset(spark, data_dir).clean_trips())


def fleet_steady_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's stationary distribution, assuming trips start at the previous dropoff."""
    return fleet.stationary_distribution(Dataset(spark, data_dir).clean_trips())


def staging_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose 20 vehicle staging points so that historical pickups are close to the nearest one."""
    return staging.staging_points(Dataset(spark, data_dir).clean_trips())


def carpool_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of compatible carpool partners and the best match for each trip."""
    return carpool.carpool_partners(Dataset(spark, data_dir).clean_trips())


def carpool_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match compatible trips into shared rides, closest pairs first."""
    return carpool.carpool_pairs(Dataset(spark, data_dir).clean_trips())


def carpool_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vehicle trips that carpooling would have saved each day."""
    return carpool.carpool_savings(Dataset(spark, data_dir).clean_trips())


def assign_cars_to_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ride requests one-to-one with recently reported cars."""
    dataset = Dataset(spark, data_dir)
    return nearby.assign_cars(dataset.index(USER_INDEX), dataset.index(CAR_INDEX))


def shared_ride_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a multi-stop route, a car and predicted times to each request that can be served."""
    dataset = Dataset(spark, data_dir)
    model = trip_time.fit_trip_time(evaluation.prepare_examples(dataset.clean_trips()))
    return dispatch.plan_shared_rides(
        dataset.index(USER_INDEX), dataset.index(CAR_INDEX), model
    )
