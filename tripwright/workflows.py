"""End-to-end workflows that chain multiple pipeline stages."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright import schemas
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.models import trip_time
from tripwright.operators import lines, messages
from tripwright.operators.identity import ROW_ID_COLUMNS, with_row_id
from tripwright.scratch import materialize
from tripwright.sources import trip_files
from tripwright.sources.folders import Folder
from tripwright.sources.topics import FileTopics, Topics
from tripwright.sources.trip_files import LineSource
from tripwright.streaming.cleaning import run_stream_routing
from tripwright.streaming.indexing import run_prediction_indexing, run_stream_indexing
from tripwright.streaming.ingest import archive_csv

log = logging.getLogger(__name__)


def publish_batch(
    df: DataFrame,
    sink: Topics,
    topic: str,
    fields: Sequence[str],
    origin: Column,
    batch_name: str | None = None,
) -> None:
    """Publish each row's ``fields`` as one keyless JSON message identified by ``origin``.

    Writes to file-based topics are idempotent per ``batch_name``.
    """
    routed_df = df.withColumns({"topic": F.lit(topic), "origin": origin})
    sink.publish(
        messages.encode_messages(routed_df, fields), batch_name or uuid.uuid4().hex
    )


def run_batch_job(
    raw_df: DataFrame,
    sink: Topics | None,
    validate: bool = False,
    box: Box = SERVICE_AREA,
    key: Sequence[str] = ("trip_id",),
    model_path: str | None = None,
    origin: Column | None = None,
) -> DataFrame:
    """Clean raw history, train the trip-time model, and return a prediction for every valid trip.

    By default the model is trained on all trips and its predictions are published to ``sink``.
    With ``validate`` it is trained on 60%, R-squared is reported for the train and test splits, and
    nothing is published. Messages are identified by ``origin``, an expression over the ``key``
    columns that defaults to their concatenation.
    """
    if validate:
        scored_df, r2_test, r2_train = trip_time.validate_model(raw_df, box, key)
        log.info(
            "R-squared is %s on the training trips and %s on the test trips",
            r2_train,
            r2_test,
        )
        split_r2 = (
            F.when(F.col("split") == "train", r2_train)
            .otherwise(r2_test)
            .cast("double")
        )
        label = F.col(trip_time.LABEL_COLUMN).alias("label")
        return scored_df.select(
            *key, "split", label, "prediction", split_r2.alias("split_r2")
        )

    if sink is None:
        raise ValueError("a sink is needed to publish the predictions to")
    predictions_df, model = trip_time.predict_history(raw_df, box, key)
    if model_path:
        model.write().save(model_path)
    origin = F.concat_ws(":", *key) if origin is None else origin
    publish_batch(
        predictions_df,
        sink,
        schemas.PREDICTION_INDEX,
        schemas.PREDICTION_FIELDS,
        origin,
    )
    return predictions_df.select(
        *key, *trip_time.FEATURES, trip_time.LABEL_COLUMN, "prediction_mins"
    )


def run_history_pipeline(
    source: LineSource,
    index_root: str,
    work_dir: str,
    box: Box = SERVICE_AREA,
    topics: Topics | None = None,
) -> None:
    """Generate predictions from trip files and index them under ``index_root``.

    Document IDs are derived from the source file and line, so a rerun upserts the new predictions
    without creating duplicates. ``work_dir`` holds the checkpoint and, by default, the topic.
    """
    topics = topics or FileTopics(source.spark, f"{work_dir}/topics")
    records_df = lines.parse_line_records(source.read()).drop("read_at")
    run_batch_job(
        records_df, topics, box=box, key=lines.LINE_KEY, origin=lines.format_line_id()
    )
    run_prediction_indexing(
        topics, index_root, f"{work_dir}/indexing", catch_up=True
    ).awaitTermination()


def run_feedback_pipeline(
    source: Topics,
    history_df: DataFrame,
    archive_dir: str,
    sink: Topics,
    work_dir: str,
    box: Box = SERVICE_AREA,
) -> DataFrame:
    """Archive live events and historical trips, train on both and publish the predictions.

    CSV files are written to ``live`` and ``history`` under ``archive_dir``. ``history`` has one
    snapshot subdirectory per content fingerprint, and only the current snapshot is used. The model
    uses only these files, and each valid trip is returned with its ``source``. ``work_dir`` holds
    the checkpoint and the predictions.

    Rerunning on the same trips only completes unfinished steps. When new trips arrive, all
    predictions are recomputed. Their IDs are content-based, so they overwrite the previously
    indexed documents.
    """
    spark = source.spark
    predictions_dir = Folder(source.spark, f"{work_dir}/predictions")
    archive_csv(
        source, f"{archive_dir}/live", f"{work_dir}/archiving", catch_up=True
    ).awaitTermination()
    fingerprint = _compute_fingerprint(history_df)
    history_dir = Folder(spark, f"{archive_dir}/history")
    history_dir.add_once(
        fingerprint, lambda path: trip_files.write_archive(history_df, path)
    )

    def read_archive(source_name: str, subdir: str) -> DataFrame:
        return trip_files.read_trips_csv(
            spark, f"{archive_dir}/{subdir}", archive=True
        ).select(
            F.lit(source_name).alias("source"),
            F.monotonically_increasing_id().alias("row"),
            "*",
        )

    raw_df = read_archive("live", "live").unionByName(
        read_archive("history", f"history/{fingerprint}")
    )

    def write_predictions(path: str) -> None:
        predictions_df, _ = trip_time.predict_history(
            raw_df, box, key=("source", "row")
        )
        content_columns = ("source", *trip_time.FEATURES, trip_time.LABEL_COLUMN)
        with_ids_df = with_row_id(materialize(predictions_df), content_columns, ["row"])
        with_ids_df.withColumn(
            "origin", F.concat_ws(":", "source", *ROW_ID_COLUMNS)
        ).write.parquet(path)

    input_hash = hashlib.sha256(
        "\n".join(sorted(raw_df.inputFiles())).encode()
    ).hexdigest()
    predictions_dir.add_once(input_hash, write_predictions)
    stored_df = spark.read.parquet((predictions_dir / input_hash).path)
    topic = schemas.PREDICTION_INDEX
    fields = schemas.PREDICTION_FIELDS
    publish_batch(stored_df, sink, topic, fields, F.col("origin"), input_hash)
    return stored_df.select(
        "source", *trip_time.FEATURES, trip_time.LABEL_COLUMN, "prediction_mins"
    )


def _compute_fingerprint(trips_df: DataFrame) -> str:
    """Return an order-independent fingerprint of the raw trips, including duplicates."""
    row_hash = F.xxhash64(F.to_json(F.struct(*schemas.TRIP_COLUMNS))).cast(
        "decimal(28, 0)"
    )
    row_count, hash_sum = trips_df.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"


def run_live_pipeline(
    source: Topics,
    index_root: str,
    work_dir: str,
    box: Box = SERVICE_AREA,
    topics: Topics | None = None,
    catch_up: bool = False,
) -> list[StreamingQuery]:
    """Clean raw events, route them to topics by type and index them for search under ``index_root``.

    The two stages communicate only through the topics and have separate checkpoints under
    ``work_dir``, so each can stop and resume independently. With ``catch_up``, this call blocks
    until both have finished.
    """
    topics = topics or FileTopics(source.spark, f"{work_dir}/topics").create()
    routing_query = run_stream_routing(
        source, topics, f"{work_dir}/routing", box, catch_up=catch_up
    )
    if catch_up:
        routing_query.awaitTermination()
    indexing_query = run_stream_indexing(
        topics, index_root, f"{work_dir}/indexing", catch_up=catch_up
    )
    if catch_up:
        indexing_query.awaitTermination()
    return [routing_query, indexing_query]
