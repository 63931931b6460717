"""Training, evaluation and inference for the trip-time model."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright import schemas, workflows
from tripwright.functions import parsing
from tripwright.models import evaluation, intervals, monitoring, tree, trip_time
from tripwright.models.registry import ModelRegistry
from tripwright.models.trip_time import LABEL_COLUMN
from tripwright.operators import cleaning, documents, lines, messages
from tripwright.plans.live import run_to_completion
from tripwright.scratch import new_scratch_dir
from tripwright.sources import indexes
from tripwright.sources.dataset import Dataset
from tripwright.sources.topics import FileTopics
from tripwright.streaming import scoring

log = logging.getLogger(__name__)

# The last week of the history is the holdout set; backtests cover the last four weeks.
HOLDOUT_START = date(2023, 3, 27)
BACKTEST_WEEKS = (
    date(2023, 3, 6),
    date(2023, 3, 13),
    date(2023, 3, 20),
    date(2023, 3, 27),
)


def _get_result_predictions(result: evaluation.Evaluation) -> DataFrame:
    for score in sorted(result.scores.collect()):
        log.info("%s: R-squared %s on %d trips", score[0], score["r2"], score["trips"])
    return result.predictions


def _create_temp_registry(data: Dataset) -> ModelRegistry:
    return ModelRegistry(data.spark, new_scratch_dir(data.spark, "models"))


def _collect_live_predictions(data: Dataset, registry: ModelRegistry) -> DataFrame:
    work_dir = new_scratch_dir(data.spark, "live-predictions")
    sink = FileTopics(data.spark, f"{work_dir}/topics").create()
    scoring.run_live_predictions(
        data.topics("raw_messages"),
        sink,
        registry,
        f"{work_dir}/checkpoint",
        catch_up=True,
    ).awaitTermination()
    return messages.decode_messages(sink.read(), scoring.LIVE_PREDICTION_FIELDS).select(
        *messages.parse_message_position("origin"),
        parsing.whole_number("pick_up_hour").alias("pick_up_hour"),
        *(parsing.number(name).alias(name) for name in schemas.COORDINATES),
        parsing.number("prediction_mins").alias("predicted_minutes"),
        parsing.whole_number("model_version").alias("model_version"),
    )


def predict_trip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the full history and publish a prediction for every clean trip."""
    sink = FileTopics(spark, new_scratch_dir(spark, "predictions"))
    return workflows.run_batch_job(Dataset(spark, data_dir).history(), sink)


def validate_trip_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 60% of the history and report R-squared for the train and test splits."""
    return workflows.run_batch_job(
        Dataset(spark, data_dir).history(), sink=None, validate=True
    )


def history_files_to_prediction_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trip files, train, score, publish and index, then return the indexed documents."""
    work_dir = new_scratch_dir(spark, "history-path")
    workflows.run_history_pipeline(
        Dataset(spark, data_dir).trip_lines(), f"{work_dir}/indexes", work_dir
    )
    return indexes.scan_documents(
        spark, f"{work_dir}/indexes", [schemas.PREDICTION_INDEX]
    ).select(
        *lines.parse_line_id("doc_id"),
        *documents.flatten_points(),
        F.col("@hour").alias("at_hour"),
        "predicted_timedelta",
    )


def archived_events_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive live events as CSV alongside the history, then score all trips in those files."""
    data = Dataset(spark, data_dir)
    work_dir = new_scratch_dir(spark, "feedback-path")
    sink = FileTopics(spark, f"{work_dir}/topics")
    return workflows.run_feedback_pipeline(
        data.topics("raw_messages"),
        data.history(),
        f"{work_dir}/archive",
        sink,
        work_dir,
    )


def predict_ride_requests(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict ride request durations in minutes, training a model if no saved one is given."""
    data = Dataset(spark, data_dir)
    if model_path is None:
        model_path = new_scratch_dir(spark, "model")
        trip_time.fit_trip_time(
            evaluation.prepare_examples(data.clean_trips())
        ).write().save(model_path)
    requests = trip_time.request_features(data.index(schemas.USER_INDEX))
    return trip_time.predict_requests(trip_time.load_model(spark, model_path), requests)


def trip_time_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the decision tree and return one human-readable rule per leaf."""
    trips = evaluation.prepare_examples(Dataset(spark, data_dir).clean_trips())
    return tree.extract_tree_rules(spark, trip_time.fit_trip_time(trips))


def tune_tree_depth(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cross-validate tree depth and bin count, and save the best model refit on all trips."""
    report, best_model = evaluation.tune_tree(Dataset(spark, data_dir).clean_trips())
    model_path = model_path or new_scratch_dir(spark, "best-model")
    best_model.write().save(model_path)
    log.info("the best model is saved in %s", model_path)
    return report


def compare_trip_time_models(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = HOLDOUT_START,
    own_models: Mapping[str, Estimator] | None = None,
) -> DataFrame:
    """Compare linear, decision tree, random forest, GBT and custom models on holdout trips."""
    regressors = {**evaluation.default_regressors(), **(own_models or {})}
    return _get_result_predictions(
        evaluation.compare_models(
            Dataset(spark, data_dir).clean_trips(), cutoff, regressors
        )
    )


def trip_time_backtest(
    spark: SparkSession, data_dir: str, week_starts: Sequence[date] = BACKTEST_WEEKS
) -> DataFrame:
    """Backtest weekly retraining, scoring each week with a tree trained only on earlier trips."""
    return _get_result_predictions(
        evaluation.backtest(Dataset(spark, data_dir).clean_trips(), week_starts)
    )


def route_baseline_r_squared(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Evaluate the historical route-average baseline that any model should outperform."""
    return evaluation.route_baseline(Dataset(spark, data_dir).clean_trips(), cutoff)


def trip_time_intervals(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Return an 80% prediction interval for each holdout trip's duration in minutes."""
    trips = evaluation.prepare_examples(
        Dataset(spark, data_dir).clean_trips(), "pickup_datetime"
    )
    is_train = evaluation.is_pickup_before(cutoff)
    predictions = intervals.fit_intervals(trips.filter(is_train)).transform(
        trips.filter(~is_train)
    )
    return predictions.select(
        "trip_id", F.col(LABEL_COLUMN).alias("minutes"), "low_minutes", "high_minutes"
    )


def trip_time_error_breakdown(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Report the decision tree's holdout error by hour of day, by trip length and overall."""
    return monitoring.error_breakdown(Dataset(spark, data_dir).clean_trips(), cutoff)


def live_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in hour, distance and zone between historical trips and live events."""
    data = Dataset(spark, data_dir)
    events = cleaning.geofence_trips(
        cleaning.clean_timestamped_events(data.topics("raw_messages").read())
    )
    events_with_hour = cleaning.with_pickup_hour(events, "event_time")
    deduplicated_events = events_with_hour.select(
        messages.message_id(), *trip_time.FEATURES
    ).distinct()
    return monitoring.feature_drift(data.clean_trips(), deduplicated_events)


def stored_prediction_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bias of stored predictions by hour, against observed trips on the same routes."""
    data = Dataset(spark, data_dir)
    predictions = data.index(schemas.PREDICTION_INDEX)
    return monitoring.stored_prediction_bias(predictions, data.clean_trips())


def stream_trip_time_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a prediction for every live event, using a saved model trained on the history."""
    data = Dataset(spark, data_dir)
    registry = _create_temp_registry(data).ensure(data.clean_trips())
    return _collect_live_predictions(data, registry).drop("model_version")


def stream_prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live model's hourly error against the durations reported in events."""
    data = Dataset(spark, data_dir)
    registry = _create_temp_registry(data).ensure(data.clean_trips())
    return run_to_completion(
        spark, scoring.run_error_monitor, data.topics("raw_messages"), registry
    )


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on new files, then score live events with the better of challenger and incumbent.

    Each prediction includes its model version and the result of the latest holdout evaluation.
    """
    data = Dataset(spark, data_dir)
    registry = _create_temp_registry(data)
    evaluations = run_to_completion(
        spark,
        scoring.run_model_refresh,
        data.clean_trips(),
        data.trip_lines(),
        registry,
    )
    latest_evaluation = evaluations.orderBy(F.desc("model_version")).limit(1)
    evaluation_columns = {
        "holdout_trips": "holdout_trips",
        "challenger_mae": "holdout_mae",
        "incumbent_mae": "incumbent_mae",
        "challenger_released": "released",
    }
    return _collect_live_predictions(data, registry).withColumns(
        {
            name: latest_evaluation.select(column).scalar()
            for name, column in evaluation_columns.items()
        }
    )
