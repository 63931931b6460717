"""Evaluating trip-time models: against a lookup and each other, over time and by setting."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import reduce
from statistics import fmean
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions import clock
from tripwright.models import tree, trip_time
from tripwright.models.binning import OnBins
from tripwright.models.trip_time import FEATURES, LABEL_COLUMN, SEED
from tripwright.operators.cleaning import ROUTE, route_cells
from tripwright.scratch import (
    materialize,
    materialize_with_metrics,
    create_small_dataframe,
)

_TUNING_COLUMNS = (
    "max_depth int, max_bins int, trips long, baseline_mae double, "
    "train_r2 double, test_r2 double, test_mae double, is_best boolean"
)


class Evaluation(NamedTuple):
    """A prediction per held-out trip, and a small table of scores."""

    predictions: DataFrame
    scores: DataFrame


def is_pickup_before(day: date) -> Column:
    return F.col("pickup_datetime") < clock.timestamp_ntz_literal(day.isoformat())


def prepare_examples(trips: DataFrame, *extra: Column | str) -> DataFrame:
    """Store what models need of clean trips, since every fit reads it several times."""
    return materialize(trips.select("trip_id", *FEATURES, LABEL_COLUMN, *extra))


def route_baseline(trips: DataFrame, cutoff: date) -> DataFrame:
    """Score a lookup of the mean minutes before ``cutoff``, on the trips before and after it.

    The lookup goes by route and hour, then by route alone, then takes the overall mean. Trips are
    reduced to their distinct durations first, which bounds what a busy route brings to a task.
    """
    is_train = F.col("is_train")
    n = F.col("n")
    minutes = F.col(LABEL_COLUMN)
    trained = F.when(is_train, n)
    trained_minutes = F.when(is_train, n * minutes)
    side = is_pickup_before(cutoff).alias("is_train")
    durations = trips.groupBy(*route_cells(), "pick_up_hour", side, LABEL_COLUMN)
    histogram, seen = materialize_with_metrics(
        durations.agg(F.count("*").alias("n")),
        overall=F.sum(trained_minutes) / F.sum(trained),
    )

    def mean_within(*keys: str) -> Column:
        group = Window.partitionBy(*keys)
        return F.sum(trained_minutes).over(group) / F.sum(trained).over(group)

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value) / F.sum(n)

    overall = F.lit(seen["overall"]).cast("double")
    lookup = F.coalesce(
        mean_within(*ROUTE, "pick_up_hour"), mean_within(*ROUTE), overall
    )
    error = F.col("prediction") - minutes
    centred = minutes - overall
    variance = weighted_mean(centred * centred) - F.pow(weighted_mean(centred), 2)
    r2 = F.when(
        F.min(minutes) < F.max(minutes), 1 - weighted_mean(error * error) / variance
    )
    return (
        histogram.filter(overall.isNotNull())
        .repartition(*ROUTE)
        .withColumn("prediction", lookup)
        .groupBy(F.when(is_train, "train").otherwise("test").alias("split"))
        .agg(
            F.sum(n).alias("trips"),
            r2.alias("r2"),
            F.sqrt(weighted_mean(error * error)).alias("rmse"),
            weighted_mean(F.abs(error)).alias("mae"),
        )
    )


def default_regressors() -> dict[str, Estimator | OnBins]:
    """Return the regressors that are compared unless others are given."""
    # Coordinates vary in their third decimal only. Centring keeps the normal equations accurate.
    centre = StandardScaler(
        inputCol="features", outputCol="centred", withMean=True, withStd=False
    )
    linear = LinearRegression(featuresCol="centred", solver="normal")
    forest = RandomForestRegressor(
        numTrees=12,
        maxDepth=10,
        minInstancesPerNode=3,
        featureSubsetStrategy="0.8",
        seed=SEED,
    )
    boosted = GBTRegressor(
        maxIter=10, maxDepth=5, minInstancesPerNode=5, stepSize=0.4, seed=SEED
    )
    return {
        "linear": Pipeline(stages=[centre, linear]),
        "tree": trip_time.regression_tree(),
        "forest": OnBins(forest),
        "boosted": OnBins(boosted),
    }


def compare_models(
    trips: DataFrame,
    cutoff: date,
    regressors: Mapping[str, Estimator | OnBins] | None = None,
) -> Evaluation:
    """Train each regressor before ``cutoff`` and add ``<name>_minutes`` to the trips after it.

    To try another model, pass ``{**standard_models(), "name": estimator}``.
    """
    regressors = regressors or default_regressors()
    rows = prepare_examples(trips, is_pickup_before(cutoff).alias("is_train"))
    training = rows.filter("is_train")
    held_out = rows.filter(~F.col("is_train"))
    models = trip_time.run_concurrently(
        rows.sparkSession,
        lambda regressor: trip_time.fit_model(training, regressor),
        regressors.values(),
    )
    columns = {name: f"{name}_minutes" for name in regressors}
    for column, model in zip(columns.values(), models):
        held_out = trip_time.score_trips(model, held_out, column)
    predictions = materialize(
        held_out.select(
            "trip_id", F.col(LABEL_COLUMN).alias("minutes"), *columns.values()
        )
    )
    named = [F.col(column).alias(name) for name, column in columns.items()]
    stacked = predictions.unpivot("minutes", named, "model", "prediction")
    return Evaluation(
        predictions, trip_time.regression_metrics(stacked, ["model"], label="minutes")
    )


def backtest(trips: DataFrame, week_starts: Sequence[date]) -> Evaluation:
    """Predict each week's trips with a tree that has seen only trips finished before that week."""
    rows = prepare_examples(trips, "pickup_datetime", "dropoff_datetime")

    def replay(start: date) -> DataFrame:
        training = rows.filter(
            F.col("dropoff_datetime") < clock.timestamp_ntz_literal(start.isoformat())
        )
        week = rows.filter(
            ~is_pickup_before(start) & is_pickup_before(start + timedelta(days=7))
        )
        return trip_time.score_trips(trip_time.fit_trip_time(training), week).select(
            "trip_id",
            F.lit(start).alias("week_start"),
            F.lit(training.count()).cast("long").alias("training_trips"),
            F.col(LABEL_COLUMN).alias("minutes"),
            F.col("prediction").alias("predicted_minutes"),
        )

    predictions = reduce(
        DataFrame.unionByName,
        trip_time.run_concurrently(rows.sparkSession, replay, week_starts),
    )
    scores = trip_time.regression_metrics(
        predictions, ["week_start"], "minutes", "predicted_minutes"
    )
    return Evaluation(predictions, scores)


def tune_tree(
    trips: DataFrame,
    depths: Sequence[int] = (4, 8, 12, 16),
    bins: Sequence[int] = (25, 50),
    folds: int = 3,
) -> tuple[DataFrame, PipelineModel]:
    """Cross-validate every depth and bin count, then retrain the best setting on all trips.

    Only the deepest tree is grown for each bin count and fold; the shallower ones are its top.
    """
    spark = trips.sparkSession
    rows = prepare_examples(
        trips,
        F.floor(trip_time.deterministic_uniform(["trip_id"]) * folds).alias("fold"),
    )
    count, mean = rows.agg(F.count("*"), F.avg(LABEL_COLUMN)).first()
    baseline = rows.agg(
        trip_time.mae(LABEL_COLUMN, F.lit(mean).cast("double"))
    ).first()[0]

    def fold_scores(setting: tuple[int, int]) -> dict:
        max_bins, fold = setting
        model = trip_time.fit_trip_time(
            rows.filter(F.col("fold") != fold), max(depths), max_bins
        )
        measures = (
            measure(LABEL_COLUMN, f"depth_{depth}").alias(f"{measure.__name__}_{depth}")
            for depth in depths
            for measure in (trip_time.r2, trip_time.mae)
        )
        sides = tree.score_at_depths(model, rows, depths).groupBy(
            (F.col("fold") == fold).alias("held_out")
        )
        return {side["held_out"]: side for side in sides.agg(*measures).collect()}

    settings = list(itertools.product(bins, range(folds)))
    scores = dict(
        zip(settings, trip_time.run_concurrently(spark, fold_scores, settings))
    )

    def averaged(max_bins: int, held_out: bool, measure: str) -> float | None:
        sides = (scores[max_bins, fold].get(held_out) for fold in range(folds))
        values = [side[measure] for side in sides if side and side[measure] is not None]
        return fmean(values) if values else None

    grid = {
        (depth, max_bins): (
            averaged(max_bins, False, f"r2_{depth}"),
            averaged(max_bins, True, f"r2_{depth}"),
            averaged(max_bins, True, f"mae_{depth}"),
        )
        for depth, max_bins in sorted(itertools.product(depths, bins))
    }
    best = max(
        grid,
        key=lambda setting: (grid[setting][1] is not None, grid[setting][1] or 0.0),
    )
    report = [
        (*setting, count, baseline, *values, setting == best)
        for setting, values in grid.items()
    ]
    return create_small_dataframe(
        spark, report, _TUNING_COLUMNS
    ), trip_time.fit_trip_time(rows, *best)
