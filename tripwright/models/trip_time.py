"""The trip-time model: predicts duration in minutes from the pickup hour and both endpoints.

A model is any Spark ML ``PipelineModel`` that reads the ``FEATURES`` columns and adds
``prediction``, so a custom model can replace the regression tree everywhere.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import geo
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.models.binning import OnBins
from tripwright.operators import cleaning
from tripwright.operators.identity import ROW_ID_COLUMNS, with_row_id
from tripwright.scratch import materialize

log = logging.getLogger(__name__)

FEATURES = ("pick_up_hour", *schemas.COORDINATES)
LABEL_COLUMN = "time_delta"

# Default tree hyperparameters, and the training fraction used for validation.
MAX_DEPTH = 12
MAX_BINS = 25
TRAIN_FRACTION = 0.6
SEED = 0

_PARALLEL_FITS = 6
_EMPTY_PREDICTION_SQL = (
    "SELECT *, CAST(NULL AS DOUBLE) AS prediction FROM __THIS__ WHERE false"
)


def feature_assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def assemble_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector and ``label``. Passenger count and distance are not features."""
    return feature_assembler().transform(df).withColumn("label", F.col(LABEL_COLUMN))


def deterministic_uniform(key: Sequence[str], seed: int = SEED) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11) / 2**53


def with_split(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``), deterministic across runs and file layouts."""
    return df.withColumn(
        "split",
        F.when(deterministic_uniform(key, seed) < fraction, "train").otherwise("test"),
    )


def split_train_test(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets, using the same assignment as :func:`with_split`."""
    is_train = deterministic_uniform(key, seed) < fraction
    return df.filter(is_train), df.filter(~is_train)


def regression_tree(max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> OnBins:
    return OnBins(
        DecisionTreeRegressor(maxDepth=max_depth, maxBins=max_bins, seed=SEED)
    )


def empty_model() -> PipelineModel:
    """Return the placeholder model used when the training set is empty."""
    log.warning("there are no trips to learn from")
    return PipelineModel([SQLTransformer(statement=_EMPTY_PREDICTION_SQL)])


def fit_model(df: DataFrame, regressor: Estimator | OnBins) -> PipelineModel:
    """Fit any regressor that predicts ``label`` from ``features``. ``df`` is read more than once.

    If ``df`` is empty, the returned model outputs no rows.
    """
    if df.isEmpty():
        return empty_model()
    if isinstance(regressor, OnBins):
        return regressor.fit(df, ["pick_up_hour"], schemas.COORDINATES, LABEL_COLUMN)
    return PipelineModel([feature_assembler(), regressor.fit(assemble_features(df))])


def fit_trip_time(
    df: DataFrame, max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS
) -> PipelineModel:
    """Train the regression tree on cleaned trips."""
    return fit_model(df, regression_tree(max_depth, max_bins))


def run_concurrently(spark: SparkSession, func: Callable, items: Iterable) -> list:
    """Apply ``func`` to each item in a thread pool, keeping the cluster busy when one fit waits."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(func), item)
            for item in items
        ]
        return [future.result() for future in futures]


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved pipeline, or a standalone regression model that takes a ``features`` vector."""
    model = DefaultParamsReader.loadParamsInstance(path, spark)
    return (
        model
        if isinstance(model, PipelineModel)
        else PipelineModel([feature_assembler(), model])
    )


def score_trips(
    model: PipelineModel, df: DataFrame, output_col: str = "prediction"
) -> DataFrame:
    """Add the model's prediction to a batch or streaming DataFrame with no missing features."""
    return model.transform(df).select(
        *df.columns, F.col("prediction").alias(output_col)
    )


def r2(label: Column | str, prediction: Column | str) -> Column:
    """Return an aggregate for R-squared (1 - SSE/SST), which is null if the label is constant."""
    error = F.try_subtract(prediction, label)
    return 1 - F.try_divide(F.avg(error * error), F.var_pop(label))


def mae(label: Column | str, prediction: Column | str) -> Column:
    """Return an aggregate for the mean absolute error."""
    return F.avg(F.abs(F.try_subtract(prediction, label)))


def regression_metrics(
    df: DataFrame,
    group_by: Sequence[str] = (),
    label: str = LABEL_COLUMN,
    prediction: str = "prediction",
) -> DataFrame:
    """Return ``trips``, ``r2``, ``rmse`` and ``mae`` of scored trips, per group or overall."""
    return df.groupBy(*group_by).agg(
        F.count("*").alias("trips"),
        r2(label, prediction).alias("r2"),
        F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"),
        mae(label, prediction).alias("mae"),
    )


def flatten_predictions(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project scored trips to the published prediction schema, with the ``keep`` columns first."""
    minutes = F.col("prediction").cast("float").alias("prediction_mins")
    return scored.select(*keep, minutes, *FEATURES)


def request_features(
    requests: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Extract the features from request documents with two geo points and an ``event_time``."""
    (pick_lat, pick_lon), (drop_lat, drop_lon) = map(geo.lat_lon, schemas.GEO_FIELDS)
    values = (F.hour("event_time"), pick_lon, pick_lat, drop_lon, drop_lat)
    return requests.select(
        *keep, *(value.alias(name) for value, name in zip(values, FEATURES))
    )


def predict_requests(
    model: PipelineModel, df: DataFrame, box: Box = SERVICE_AREA
) -> DataFrame:
    """Add ``predicted_minutes``, dropping rows with a null hour or an endpoint outside the box."""
    valid_df = cleaning.geofence_trips(
        df.filter(F.col("pick_up_hour").isNotNull()), box
    )
    return score_trips(model, valid_df, "predicted_minutes")


class ValidationResult(NamedTuple):
    """All cleaned trips with their ``split`` and ``prediction``, plus test and train R-squared."""

    predictions: DataFrame
    r2_test: float | None
    r2_train: float | None


def validate_model(
    raw: DataFrame, box: Box = SERVICE_AREA, key: Sequence[str] = ("trip_id",)
) -> ValidationResult:
    """Clean raw historical trips, train on 60% of them and score all of them.

    The split hashes a trip's seven cleaned values and its index among its duplicates. It therefore
    does not depend on file layout or format, and each duplicate is assigned independently.
    """
    cleaned = materialize(cleaning.prepare_training_set(raw, box, key))
    with_ids = with_row_id(cleaned, cleaning.TRAINING_COLUMNS, key)
    trips = materialize(with_split(with_ids, ROW_ID_COLUMNS).drop(*ROW_ID_COLUMNS))
    scored = score_trips(fit_trip_time(trips.filter("split = 'train'")), trips)
    r2_by_split = dict(
        regression_metrics(scored, ["split"]).select("split", "r2").collect()
    )
    return ValidationResult(scored, r2_by_split.get("test"), r2_by_split.get("train"))


def predict_history(
    raw: DataFrame, box: Box = SERVICE_AREA, key: Sequence[str] = ("trip_id",)
) -> tuple[DataFrame, PipelineModel]:
    """Clean raw historical trips, train on all of them, and return predictions and the model."""
    trips = materialize(cleaning.prepare_training_set(raw, box, key))
    model = fit_trip_time(trips)
    return (
        flatten_predictions(score_trips(model, trips), keep=[*key, LABEL_COLUMN]),
        model,
    )
