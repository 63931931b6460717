"""Queries that load, update and export the document tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators import documents, fields
from tripwright.schemas import CAR_INDEX, EVENT_INDEXES, PREDICTION_INDEX, RAW_TOPICS
from tripwright.scratch import new_scratch_dir
from tripwright.sources import indexes, retention
from tripwright.sources.dataset import Dataset
from tripwright.streaming import indexing

_CAR_FIELDS = ("trip_distance", "event_time", "seat_available")

# Default retention cutoff: documents from before the last stored day expire.
RETENTION_START = "2023-04-05"


def index_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned events into new car and rider tables, and read the documents back."""
    work_dir = new_scratch_dir(spark, "index-events")
    source = Dataset(spark, data_dir).topics("clean_messages")
    indexing.run_stream_indexing(
        source, f"{work_dir}/indexes", f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    return indexes.scan_documents(spark, f"{work_dir}/indexes", EVENT_INDEXES).select(
        "doc_id",
        "index_name",
        "doc_type",
        *documents.flatten_points(),
        *_CAR_FIELDS,
        "user_name",
    )


def index_prediction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the published predictions into a new table, and read the documents back."""
    work_dir = new_scratch_dir(spark, "index-predictions")
    source = Dataset(spark, data_dir).topics("prediction_messages")
    indexing.run_prediction_indexing(
        source, f"{work_dir}/indexes", f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    return indexes.scan_documents(
        spark, f"{work_dir}/indexes", [PREDICTION_INDEX]
    ).select(
        "doc_id",
        "index_name",
        "doc_type",
        *documents.flatten_points(),
        "predicted_timedelta",
        F.col("@hour").alias("at_hour"),
    )


def index_evolving_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index raw events with schema evolution (a column per new key), and profile the fields."""
    work_dir = new_scratch_dir(spark, "whole-events")
    source = Dataset(spark, data_dir).topics("raw_messages")
    indexing.run_dynamic_schema_indexing(
        source, f"{work_dir}/indexes", f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    tables = {
        name: indexes.read_documents(spark, f"{work_dir}/indexes/{name}")
        for name in RAW_TOPICS
    }
    field_stats = {topic: fields.list_fields(docs) for topic, docs in tables.items()}
    return documents.union_indexes(field_stats).withColumnRenamed("index_name", "topic")


def upsert_car_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of writes with the stored cars into a keyed table, and read it back."""
    dataset = Dataset(spark, data_dir)
    table = indexes.open_document_table(
        spark, new_scratch_dir(spark, "cars"), "write_seq"
    )
    indexes.merge_into(table, dataset.index(CAR_INDEX), dataset.table("car_doc_writes"))
    return table.read().select(
        "doc_id",
        *documents.flatten_points(),
        *_CAR_FIELDS,
        "write_seq",
        "writes",
        "outcome",
    )


def stream_upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed writes into a new keyed table, and return the latest version of each car."""
    work_dir = new_scratch_dir(spark, "upserts")
    writes = Dataset(spark, data_dir).stream("car_doc_writes")
    indexing.run_document_upserts(
        writes, f"{work_dir}/cars", f"{work_dir}/checkpoint", catch_up=True
    ).awaitTermination()
    cars = indexes.read_documents(spark, f"{work_dir}/cars")
    return cars.select("doc_id", "write_seq", *documents.flatten_points(), *_CAR_FIELDS)


def compact_car_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the writes into the car table, then compact it by date and spatial locality."""
    dataset = Dataset(spark, data_dir)
    table = indexes.open_document_table(
        spark, new_scratch_dir(spark, "cars"), "write_seq"
    )
    table.replace(
        dataset.index(CAR_INDEX).withColumn("write_seq", F.lit(None).cast("long"))
    )
    indexes.upsert_documents(dataset.table("car_doc_writes"), table)
    table.compact()
    table.remove_superseded()
    return table.read_compacted().select(
        "doc_id",
        "write_seq",
        "event_date",
        *documents.flatten_points("pick_location"),
        "block_no",
    )


def reindex_prediction_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex predictions with the declared schema, and return accepted and rejected documents."""
    work_dir = new_scratch_dir(spark, "reindex")
    target_table, quarantine_table = (
        indexes.open_document_table(spark, f"{work_dir}/{name}")
        for name in ("predictions", "set_aside")
    )
    indexes.reindex_predictions(
        Dataset(spark, data_dir).index(PREDICTION_INDEX), target_table, quarantine_table
    )
    all_docs = (
        target_table.read()
        .withColumn("accepted", F.lit(True))
        .unionByName(quarantine_table.read().withColumn("accepted", F.lit(False)))
    )
    return all_docs.select(
        "doc_id",
        "accepted",
        *documents.flatten_points(),
        "prediction_mins",
        "pick_up_hour",
    )


def scan_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all current car, rider and prediction documents under a common schema."""
    return documents.union_indexes(Dataset(spark, data_dir).indexes()).select(
        "index_name",
        "doc_id",
        documents.document_type("index_name").alias("doc_type"),
        *documents.flatten_points(),
        *_CAR_FIELDS,
        "user_name",
        "predicted_timedelta",
        "at_hour",
    )


def expire_old_documents(
    spark: SparkSession, data_dir: str, cutoff: str = RETENTION_START
) -> DataFrame:
    """Roll up expired car and rider documents into hourly counts per grid cell, then delete them.

    Return the rollups along with one row per retained document.
    """
    work_dir = new_scratch_dir(spark, "expiry")
    index_root = f"{work_dir}/indexes"
    summary_path = f"{work_dir}/summary"
    for name, docs in Dataset(spark, data_dir).indexes(*EVENT_INDEXES).items():
        unversioned_docs = docs.withColumn("version", F.lit(None).cast("long"))
        indexes.open_document_table(spark, f"{index_root}/{name}").replace(
            unversioned_docs
        )
    retention.expire_documents(spark, index_root, summary_path, cutoff)
    retained_docs = indexes.scan_documents(spark, index_root, EVENT_INDEXES)
    return retention.aggregate_hourly_counts(
        retained_docs, ["index_name", "doc_id"]
    ).unionByName(
        retention.read_summaries(spark, summary_path), allowMissingColumns=True
    )
