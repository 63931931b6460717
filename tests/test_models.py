"""Tests for model properties that are not visible in query results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import functions as F

from tests.compare import to_rows, assert_same_rows
from tripwright import schemas
from tripwright.models import (
    dispatch,
    evaluation,
    forecast,
    intervals,
    staging,
    tree,
    trip_time,
)
from tripwright.operators import fleet
from tripwright.scratch import create_small_dataframe
from tripwright.sources.dataset import Dataset

_POINT_TYPE = "struct<lat: double, lon: double>"


@pytest.fixture(scope="module")
def trips(spark, awkward_dir):
    return evaluation.prepare_examples(
        Dataset(spark, awkward_dir).clean_trips(), "pickup_datetime"
    )


@pytest.fixture(scope="module")
def model(trips):
    return trip_time.fit_trip_time(trips)


def test_train_test_split_is_independent_of_partitioning(trips):
    train, test = trip_time.split_train_test(trips, ["trip_id"])
    repartitioned = trip_time.with_split(trips.repartition(7), ["trip_id"])
    assert_same_rows(
        repartitioned.filter("split = 'train'").select("trip_id"),
        to_rows(train.select("trip_id")),
    )
    assert train.count() + test.count() == trips.count()


def test_r_squared_matches_spark_ml_and_is_null_for_zero_variance(trips, model):
    scored = trip_time.score_trips(model, trips)
    expected = RegressionEvaluator(labelCol="time_delta", metricName="r2").evaluate(
        scored
    )
    assert trip_time.regression_metrics(scored).first().r2 == pytest.approx(expected)
    assert (
        trip_time.regression_metrics(scored.withColumn("time_delta", F.lit(0.1)))
        .first()
        .r2
        is None
    )


def test_reloaded_model_matches_original_predictions(spark, tmp_path, trips, model):
    model.write().save(str(tmp_path / "model"))
    reloaded = trip_time.load_model(spark, str(tmp_path / "model"))
    assert reloaded.stages[-1].depth <= trip_time.MAX_DEPTH
    assert_same_rows(
        trip_time.score_trips(reloaded, trips),
        to_rows(trip_time.score_trips(model, trips)),
    )


def test_custom_model_without_pipeline_loads_and_predicts(spark, tmp_path, trips):
    LinearRegression().fit(trip_time.assemble_features(trips)).write().save(
        str(tmp_path / "own")
    )
    requests = trips.limit(2).unionByName(
        trips.limit(1).drop("pick_up_hour"), allowMissingColumns=True
    )
    assert (
        trip_time.predict_requests(
            trip_time.load_model(spark, str(tmp_path / "own")), requests
        ).count()
        == 2
    )


def test_compare_models_accepts_custom_estimator(trips):
    result = evaluation.compare_models(
        trips, date(2023, 3, 27), {"ridge": LinearRegression(regParam=0.1)}
    )
    assert result.predictions.columns == ["trip_id", "minutes", "ridge_minutes"]
    assert [score.model for score in result.scores.collect()] == ["ridge"]


def test_truncated_deep_tree_matches_shallow_tree(trips, model):
    truncated = tree.score_at_depths(model, trips, [3]).select("trip_id", "depth_3")
    shallow = trip_time.score_trips(trip_time.fit_trip_time(trips, max_depth=3), trips)
    assert_same_rows(truncated, to_rows(shallow.select("trip_id", "prediction")))


def test_tree_fit_on_summary_matches_tree_fit_on_individual_trips(trips):
    summary_model = trip_time.fit_trip_time(trips, max_depth=4)
    binned = (
        PipelineModel(summary_model.stages[:-1])
        .transform(trips)
        .withMetadata("features", {})
    )
    reference_model = DecisionTreeRegressor(
        labelCol="time_delta", maxDepth=4, maxBins=25
    ).fit(binned)
    expected = to_rows(
        reference_model.transform(binned).select("trip_id", "prediction")
    )
    assert_same_rows(
        summary_model.transform(trips).select("trip_id", "prediction"), expected
    )


def test_model_fit_on_empty_data_returns_no_predictions(trips):
    assert (
        trip_time.score_trips(trip_time.fit_trip_time(trips.limit(0)), trips).count()
        == 0
    )


def test_staging_points_equal_pickup_locations_when_few_are_distinct(spark):
    pickups = create_small_dataframe(
        spark,
        [(40.5, -73.5)] * 3 + [(40.4, -73.6)],
        "pickup_latitude double, pickup_longitude double",
    )
    assert to_rows(staging.staging_points(pickups)) == [
        (1, 40.4, -73.6, 1, 0.0),
        (2, 40.5, -73.5, 3, 0.0),
    ]


def test_multi_day_trip_is_in_progress_for_its_full_duration(spark):
    start = datetime(2023, 3, 10, 23, 59, 30)
    rows = [
        (start, start + timedelta(days=3), 2),
        (datetime(2023, 3, 12), datetime(2023, 3, 12, 0, 2), -1),
    ]
    trips = create_small_dataframe(
        spark,
        rows,
        "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count int",
    )
    minutes_by_load = (
        fleet.trips_in_progress(trips)
        .groupBy("trips", "passengers")
        .agg(F.count_distinct("minute_start"))
    )
    assert_same_rows(minutes_by_load, [(1, 2, 3 * 1_440 - 2), (2, 1, 2)])


def test_shared_rides_require_available_seats_and_same_direction(spark, model):
    def make_point(lat, lon):
        return {"lat": lat, "lon": lon}

    event_time = datetime(2023, 4, 3, 23)
    origin = make_point(40.745, -73.975)
    north = make_point(40.765, -73.97)
    south = make_point(40.73, -73.97)
    request_rows = [
        (1, origin, north, event_time),
        (2, origin, north, event_time),
        (3, origin, south, event_time),
        (4, None, north, event_time),
    ]
    request_rows.append((5, origin, north, event_time + timedelta(days=2)))
    requests = create_small_dataframe(
        spark,
        request_rows,
        f"doc_id long, pick_location {_POINT_TYPE}, drop_location {_POINT_TYPE}, event_time timestamp_ntz",
    )
    car_rows = [
        (10, origin, event_time, 0),
        (11, make_point(40.746, -73.975), event_time, 1),
        (12, make_point(40.75, -73.975), event_time, 2),
    ]
    cars = create_small_dataframe(
        spark,
        car_rows,
        f"doc_id long, pick_location {_POINT_TYPE}, event_time timestamp_ntz, seat_available int",
    )
    plan = dispatch.plan_shared_rides(requests, cars, model).select(
        "doc_id", "status", "car_doc_id", "riders"
    )
    served = [(1, "served", 12, 2), (2, "served", 12, 2), (3, "served", 11, 1)]
    assert_same_rows(
        plan, [*served, (4, "unplannable", None, None), (5, "no_car", None, None)]
    )


def test_forecast_includes_cells_with_only_old_pickups(spark):
    rows = [(datetime(2023, 3, 20, 8), 40.705), (datetime(2022, 3, 20, 8), 40.805)]
    pickups = create_small_dataframe(
        spark, rows, "pickup_datetime timestamp_ntz, pickup_latitude double"
    )
    pickups = pickups.selectExpr(
        "*", "-73.95d AS pickup_longitude", "8 AS pick_up_hour"
    )
    week_forecast = forecast.forecast_week(pickups, date(2023, 3, 27))
    recent, old = sorted(
        week_forecast.groupBy("cell_lat").sum("forecast_pickups", "hour_mean").collect()
    )
    assert recent[1] > old[1] > 0 == old[2]


@pytest.mark.parametrize("size", [40, 400])
def test_prediction_intervals_use_held_out_errors_at_any_sample_size(spark, size):
    def make_noisy_trips(start: int, count: int):
        df = spark.range(start, start + count, numPartitions=1)
        for seed, name in enumerate(schemas.COORDINATES, start):
            df = df.withColumn(
                name, F.rand(seed) / 10 + (40.7 if "lat" in name else -73.99)
            )
        minutes = F.exp(2 + F.randn(start + 9))
        return df.withColumns({"pick_up_hour": F.col("id") % 24, "time_delta": minutes})

    train = make_noisy_trips(0, size)
    model = intervals.fit_intervals(train)
    in_interval = F.col("time_delta").between(
        F.col("low_minutes"), F.col("high_minutes")
    )
    assert (
        0.68
        < model.transform(make_noisy_trips(1_000, 2_000)).filter(in_interval).count()
        / 2_000
        < 0.92
    )
    duplicates = train.limit(1).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(size)))
    )
    weighted_model = intervals.fit_intervals(train.unionByName(duplicates.drop("copy")))
    assert weighted_model.high - weighted_model.low < model.high - model.low


def test_shared_rides_on_indexed_docs_reuse_freed_cars_and_ignore_future_reports(
    spark, model
):
    origin = {"lat": 40.751, "lon": -73.971}
    destination = {"lat": 40.771, "lon": -73.951}
    event_time = datetime(2023, 4, 3, 8, 1)
    minute = timedelta(minutes=1)
    base_schema = (
        f"doc_id string, event_time timestamp_ntz, pick_location {_POINT_TYPE}"
    )
    request_rows = [
        ("early", event_time - 30 * minute, origin, destination),
        ("a", event_time, origin, destination),
        ("b", event_time, origin, destination),
        ("later", event_time + 180 * minute, destination, origin),
    ]
    requests = create_small_dataframe(
        spark, request_rows, f"{base_schema}, drop_location {_POINT_TYPE}"
    )
    cars = create_small_dataframe(
        spark,
        [("car", event_time - minute, origin, None)],
        f"{base_schema}, seat_available int",
    )
    plan = dispatch.plan_shared_rides(requests, cars, model)
    assert_same_rows(
        plan.select("doc_id", "car_doc_id", "riders"),
        [("early", None, None), ("a", "car", 2), ("b", "car", 2), ("later", "car", 1)],
    )
