"""File and event ingestion through topics. Each query runs its job and reads the output back."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from tripwright import schemas, workflows
from tripwright.functions import parsing
from tripwright.operators import documents, lines, messages, search
from tripwright.scratch import new_scratch_dir
from tripwright.sources import indexes, trip_files
from tripwright.sources.dataset import Dataset
from tripwright.sources.topics import FileTopics, stage_replay_batches
from tripwright.streaming import cleaning, ingest, progress, runner

_MEASURES = ("trip_distance", *schemas.COORDINATES)


def _parse_numeric_columns(column_names: Sequence[str]) -> list[Column]:
    return [parsing.number(name).alias(name) for name in column_names]


def _read_published_events(sink: FileTopics, fields: Sequence[str]) -> DataFrame:
    return messages.decode_messages(sink.read(), fields).withColumnRenamed(
        "timestamp", "event_timestamp"
    )


def ingest_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lines from the input trip files as timestamped raw events."""
    work_dir = new_scratch_dir(spark, "ingest")
    sink = FileTopics(spark, f"{work_dir}/topics").create()
    source = Dataset(spark, data_dir).trip_lines()
    ingest.ingest_trip_files(
        source, sink, f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    return _read_published_events(
        sink, ["vendor_id", "pickup_datetime", *schemas.EVENT_FIELDS]
    ).select(
        *lines.parse_line_id("origin"),
        "topic",
        "event_timestamp",
        "payload",
        "vendor_id",
        "pickup_datetime",
        *_parse_numeric_columns(_MEASURES),
    )


def load_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the input trip files into a typed history table partitioned by pickup date."""
    work_dir = new_scratch_dir(spark, "load")
    source = Dataset(spark, data_dir).trip_lines()
    trips = trip_files.load_trip_files(
        source, f"{work_dir}/history", f"{work_dir}/set_aside"
    )
    return trips.drop("folder", "trip_id")


def clean_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the car and rider events, and publish them to one topic."""
    work_dir = new_scratch_dir(spark, "clean")
    sink = FileTopics(spark, f"{work_dir}/topics").create()
    source = Dataset(spark, data_dir).topics("raw_messages")
    cleaning.run_stream_cleaning(
        source, sink, f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    return _read_published_events(sink, schemas.EVENT_FIELDS).select(
        *messages.parse_message_position("origin", "source_topic"),
        "topic",
        "event_timestamp",
        *_parse_numeric_columns(_MEASURES),
    )


def stream_progress_log(
    spark: SparkSession, data_dir: str, batches: int = 12
) -> DataFrame:
    """Replay and clean the raw events, logging each micro-batch's size, backlog and duration."""
    work_dir = new_scratch_dir(spark, "progress")
    raw_messages = Dataset(spark, data_dir).topics("raw_messages").read()
    source = stage_replay_batches(raw_messages, f"{work_dir}/raw", batches)
    with progress.logging_progress(spark, f"{work_dir}/log"):
        cleaning.run_stream_cleaning(
            source,
            FileTopics(spark, f"{work_dir}/topics"),
            f"{work_dir}/checkpoint",
            catch_up=True,
        ).awaitTermination()
    return progress.build_throughput_report(
        source.read(schemas.RAW_TOPICS), f"{work_dir}/log"
    ).drop("job_id")


def route_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the car and rider events, and route each event type to its own topic."""
    work_dir = new_scratch_dir(spark, "route")
    sink = FileTopics(spark, f"{work_dir}/topics").create()
    source = Dataset(spark, data_dir).topics("raw_messages")
    cleaning.run_stream_routing(
        source, sink, f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    pickup_columns = ("pickup_longitude", "pickup_latitude")
    return _read_published_events(sink, ["timestamp", *pickup_columns]).select(
        *messages.parse_message_position("origin", "source_topic"),
        "topic",
        "payload",
        "event_timestamp",
        *_parse_numeric_columns(pickup_columns),
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine live messages that fail validation, recording the rejection reason."""
    work_dir = new_scratch_dir(spark, "quarantine")
    source = Dataset(spark, data_dir).topics("raw_messages")
    cleaning.run_quarantine(
        source, f"{work_dir}/rejects", f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    return cleaning.read_quarantine(spark, f"{work_dir}/rejects")


def stream_drop_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw messages by dropping redeliveries and producer retries."""
    work_dir = new_scratch_dir(spark, "retries")
    source = Dataset(spark, data_dir).topics("raw_messages")
    cleaning.run_retry_filter(
        source, f"{work_dir}/messages", f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    return runner.read_result(spark, f"{work_dir}/messages").select(
        *cleaning.CAPTURED_COLUMNS
    )


def archive_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw events as CSV files, and read them back with the batch job's reader."""
    work_dir = new_scratch_dir(spark, "archive")
    source = Dataset(spark, data_dir).topics("raw_messages")
    ingest.archive_csv(
        source, f"{work_dir}/archive", f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    records = trip_files.read_trips_csv(spark, f"{work_dir}/archive")
    return lines.cast_records(records, schemas.DOUBLE_COLUMNS + schemas.INTEGER_COLUMNS)


def live_events_to_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, publish and index the raw events, then find the nearest cars and riders."""
    work_dir = new_scratch_dir(spark, "live-path")
    source = Dataset(spark, data_dir).topics("raw_messages")
    workflows.run_live_pipeline(source, f"{work_dir}/indexes", work_dir, catch_up=True)

    def find_nearest(index_name: str) -> DataFrame:
        docs = indexes.scan_documents(spark, f"{work_dir}/indexes", [index_name])
        tie_breakers = ("msg_partition", "msg_offset")
        docs_with_offsets = docs.select("*", *messages.parse_message_position("doc_id"))
        return search.nearby_vehicles(docs_with_offsets, ties=tie_breakers).select(
            "index_name",
            "hit_rank",
            *tie_breakers,
            *documents.flatten_points("pick_location"),
            "event_time",
            "distance_m",
            "total_matches",
        )

    return reduce(DataFrame.unionByName, map(find_nearest, schemas.EVENT_INDEXES))
