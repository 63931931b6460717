"""Streaming inference, error monitoring and retraining for the trip-time model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripwright import schemas
from tripwright.functions import clock
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.models import trip_time
from tripwright.models.growing import IncrementalTree
from tripwright.models.registry import ModelRegistry, ModelVersion
from tripwright.models.trip_time import FEATURES, LABEL_COLUMN
from tripwright.operators import cleaning, lines, messages
from tripwright.scratch import (
    materialize,
    materialize_with_count,
    create_small_dataframe,
)
from tripwright.sources.tables import KeyedTable, TableLayout
from tripwright.sources.topics import Topics
from tripwright.sources.trip_files import LineSource
from tripwright.streaming import runner, totals
from tripwright.streaming.deliveries import for_each_deduplicated_batch

LIVE_PREDICTION_FIELDS = (*schemas.PREDICTION_FIELDS, "model_version")

_EVALUATION_SCHEMA = (
    "batch string, model_version long, training_trips long, holdout_trips long, "
    "holdout_mae double, incumbent_mae double, released boolean"
)


def run_live_predictions(
    source: Topics,
    sink: Topics,
    registry: ModelRegistry,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    catch_up: bool = False,
) -> StreamingQuery:
    """Publish a prediction for every live event that starts and ends inside the bounding box.

    Each batch is scored with the latest registered model, and each message includes its version.
    """

    def publish_predictions(batch_df: DataFrame, batch_id: int) -> None:
        model_version = registry.latest()
        events_df = cleaning.with_pickup_hour(
            cleaning.clean_timestamped_events(batch_df, box), "event_time"
        )
        requests_df = events_df.select(messages.message_id().alias("origin"), *FEATURES)
        predictions_df = trip_time.predict_requests(
            model_version.model, requests_df, box
        ).select(
            F.lit(schemas.PREDICTION_INDEX).alias("topic"),
            "origin",
            F.col("predicted_minutes").alias("prediction_mins"),
            F.lit(model_version.version).alias("model_version"),
            *FEATURES,
        )
        sink.publish(
            messages.encode_messages(predictions_df, LIVE_PREDICTION_FIELDS),
            runner.get_batch_name(batch_df, batch_id),
        )

    return for_each_deduplicated_batch(
        source.read(streaming=True), publish_predictions, checkpoint, catch_up
    )


def run_error_monitor(
    source: Topics,
    registry: ModelRegistry,
    path: str,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    catch_up: bool = False,
) -> StreamingQuery:
    """Track model error per pickup hour, using events that contain a complete, valid trip.

    The baseline always predicts the training mean. The latest model version is pinned to the
    checkpoint when the job first starts, so hourly aggregates never mix two models.
    """
    pinned_version = registry.pinned(f"{checkpoint}/model")
    baseline = F.lit(pinned_version.mean_minutes).cast("double")
    fields = [
        schemas.TRIP_COLUMNS[position] for position in cleaning.MODEL_COLUMN_POSITIONS
    ]
    mean_exprs = {
        "mean_minutes": F.avg(LABEL_COLUMN),
        "baseline_mae": trip_time.mae(LABEL_COLUMN, baseline),
        "model_mae": trip_time.mae(LABEL_COLUMN, "prediction"),
        "model_bias": F.avg(F.col("prediction") - F.col(LABEL_COLUMN)),
    }

    def aggregate_hourly_errors(batch_df: DataFrame) -> DataFrame:
        trips_df = cleaning.clean_trips(
            messages.decode_messages(batch_df, fields).drop("payload"), box
        )
        return (
            trip_time.score_trips(pinned_version.model, trips_df)
            .groupBy(
                clock.time_bucket_start(
                    "pickup_datetime", clock.SECONDS_PER_HOUR
                ).alias("hour_start")
            )
            .agg(
                F.count("*").alias("trips"),
                *(expr.alias(name) for name, expr in mean_exprs.items()),
            )
        )

    messages_df = source.read(streaming=True)
    key_columns = ["hour_start"]
    merge_functions = dict.fromkeys(
        mean_exprs, totals.make_weighted_mean_merger("trips")
    )
    return totals.run_incremental_aggregation(
        messages_df,
        aggregate_hourly_errors,
        key_columns,
        path,
        checkpoint,
        catch_up,
        merge_functions,
    )


def run_model_refresh(
    history: DataFrame,
    source: LineSource,
    registry: ModelRegistry,
    trials_path: str,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    holdout: float = 0.2,
    every: str = "1 hour",
    catch_up: bool = False,
) -> StreamingQuery:
    """Retrain as trip files arrive, and promote the new model if it outperforms the current one.

    A challenger is trained on the cleaned ``history`` and the ingested trips, which are
    deduplicated by line key and stored with the registry. A fixed fraction of the ingested trips
    is held out to compare both models by mean absolute error. Each evaluation is recorded in a
    table with the version the challenger would get if promoted. Live scoring picks up a promoted
    model in its next batch.

    The first evaluation after each start aggregates all training trips into an
    ``IncrementalTree``; later evaluations add only the new trips.
    """
    spark = source.spark
    columns = [*FEATURES, LABEL_COLUMN]
    history = materialize(history.select(*columns))
    registry.ensure(history)
    arrivals_dir = registry.arrivals().create()
    evaluations_table = KeyedTable(
        spark, trials_path, TableLayout(["batch"], buckets=1)
    )
    evaluations_table.ensure(StructType.fromDDL(f"{_EVALUATION_SCHEMA}, version long"))
    tree = IncrementalTree(spark)
    aggregated_batches = set()

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = runner.get_batch_name(batch_df, batch_id)
        next_version = registry.next_version()
        prior_evaluation = (
            evaluations_table.read().filter(F.col("batch") == batch_name).first()
        )
        if prior_evaluation and (
            not prior_evaluation.released
            or prior_evaluation.model_version < next_version
        ):
            return
        trips_df = cleaning.clean_trips(
            lines.parse_line_records(source.lines(batch_df)), box
        )
        # Duplicate trips are assigned to the same split, which prevents train/test leakage.
        split_df = trip_time.with_split(
            trips_df, ["pickup_datetime", *columns], 1 - holdout
        ).select(*lines.LINE_KEY, *columns, "split")
        reader = spark.read.schema(split_df.schema).option("recursiveFileLookup", True)
        new_trips_df = split_df.join(
            reader.parquet(arrivals_dir.path), list(lines.LINE_KEY), "anti"
        )
        arrivals_dir.add_once(batch_name, new_trips_df.write.parquet)
        stored_batches = {
            name for name in arrivals_dir.names("") if not name.startswith(("_", "."))
        }

        def read_split(batch_names: set[str], split_name: str) -> DataFrame:
            paths = (f"{arrivals_dir.path}/{name}" for name in sorted(batch_names))
            return (
                reader.parquet(*paths)
                .filter(F.col("split") == split_name)
                .select(*columns)
            )

        holdout_df, holdout_count = materialize_with_count(
            read_split(stored_batches, "test")
        )
        if not holdout_count:
            return
        if new_batches := stored_batches - aggregated_batches:
            train_df = history.unionByName(read_split(stored_batches, "train"))
            tree.add(
                read_split(new_batches, "train") if aggregated_batches else train_df,
                train_df,
            )
            aggregated_batches.update(new_batches)
        challenger = tree.fit()
        challenger_mae, incumbent_mae = (
            trip_time.regression_metrics(
                trip_time.score_trips(model, holdout_df)
            ).first()["mae"]
            for model in (challenger, registry.latest().model)
        )
        should_promote = challenger_mae is not None and (
            incumbent_mae is None or challenger_mae < incumbent_mae
        )
        evaluation = (
            batch_name,
            next_version,
            tree.trips,
            holdout_count,
            challenger_mae,
            incumbent_mae,
            should_promote,
        )
        runner.upsert_batch(
            evaluations_table,
            create_small_dataframe(spark, [evaluation], _EVALUATION_SCHEMA),
            batch_id,
        )
        if should_promote:
            registry.save(
                ModelVersion(next_version, challenger, tree.trips, tree.mean_minutes())
            )

    return runner.for_each_batch(
        source.stream(), retrain, checkpoint, catch_up, every=every
    )
