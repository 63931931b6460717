"""Retention for document tables: roll up expired documents into hourly counts per grid cell."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions import clock, geo
from tripwright.operators.explore import CELL, total_distance
from tripwright.schemas import EVENT_INDEXES
from tripwright.sources.folders import Folder
from tripwright.sources.tables import KeyedTable

SUMMARY_KEY = ("index_name", "hour_start", *CELL)

_SUMMARY_SCHEMA = (
    "index_name string, hour_start timestamp_ntz, cell_lat int, cell_lon int, "
    "docs long, total_distance double"
)
_EXPIRED_PREFIX = "expired-"


def aggregate_hourly_counts(
    documents: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count documents and sum their finite distances by ``group_cols``, hour and pickup cell.

    The hour is null if the event time is missing. The cell is null if there is no valid pickup.
    """
    lat, lon = geo.lat_lon("pick_location")
    cell = geo.cell(
        *(F.when(geo.is_valid_point(lat, lon), coord) for coord in (lat, lon))
    )
    hour_start = clock.time_bucket_start("event_time", clock.SECONDS_PER_HOUR).alias(
        "hour_start"
    )
    return documents.groupBy(*group_cols, hour_start, *cell).agg(
        F.count("*").alias("docs"), total_distance()
    )


def expire_documents(
    spark: SparkSession,
    root: str,
    summary_path: str,
    cutoff: str,
    index_names: Sequence[str] = EVENT_INDEXES,
) -> list[str]:
    """Roll up documents older than ``cutoff`` into the table at ``summary_path`` and delete them.

    Documents without an event time are retained. Later day partitions are neither read nor written
    unless they have unmerged writes. Each index deletes its expired documents and records their
    counts in one atomic commit, and the counts are then copied to ``summary_path`` exactly once.
    An interrupted run is therefore completed by the next, which also picks up newly expired and
    late-arriving documents. A document rewritten after it expired is counted again, because its id
    is no longer stored.

    Superseded directories written by this run are deleted. Those from other runs are no longer
    read, and their paths are returned.
    """
    summary_dir = Folder(spark, summary_path).create()
    stale_paths = []
    for name in index_names:
        table = KeyedTable(spark, f"{root}/{name}")
        table.remove_before(cutoff, functools.partial(_record, name))
        for record_name, path in table.records(_EXPIRED_PREFIX).items():
            summary_dir.add_once(
                record_name,
                lambda output_path: spark.read.parquet(path).write.parquet(output_path),
            )
        stale_paths += table.remove_superseded()
    return stale_paths


def _record(index_name: str, old: DataFrame) -> dict[str, DataFrame]:
    counts_df = aggregate_hourly_counts(
        old.withColumn("index_name", F.lit(index_name)), ["index_name"]
    )
    return {f"{_EXPIRED_PREFIX}{uuid.uuid4().hex}": counts_df}


def read_summaries(spark: SparkSession, summary_path: str) -> DataFrame:
    """Return expired document totals across all runs, with one row per index, hour and cell."""
    rollups_df = (
        spark.read.schema(_SUMMARY_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(summary_path)
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("docs", "total_distance"))
    return rollups_df.groupBy(*SUMMARY_KEY).agg(*sum_exprs)
