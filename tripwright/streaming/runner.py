"""Shared helpers for running streaming queries and managing their result tables."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tripwright.functions import clock
from tripwright.scratch import materialize_with_metrics, temporary_scratch
from tripwright.session import CODEGEN_SETTINGS, default_settings, is_local_mode
from tripwright.sources.folders import Folder
from tripwright.sources.tables import KeyedTable, TableLayout
from tripwright.sources.topics import Topics

BATCH_SECONDS = 2
BATCH_INTERVAL = f"{BATCH_SECONDS} seconds"

# Batches between compactions. Result tables are read in every batch, so they are compacted often.
COMPACT_EVERY = 50

# Beyond this many ranges, evaluating the predicate costs more than it saves in I/O.
_MOST_RANGES = 32

# Keep state on disk and checkpoint only each batch's changes. Session config takes precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    catch_up: bool = False,
    every: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Start a query that runs until stopped or, with ``catch_up``, until its input is exhausted."""
    trigger = {"availableNow": True} if catch_up else {"processingTime": every}
    settings = {**_STATE_SETTINGS, **CODEGEN_SETTINGS}
    if is_local_mode(spark):
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with default_settings(spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    catch_up: bool = False,
    mode: str = "append",
    every: str = BATCH_INTERVAL,
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``handler``, which must be idempotent on replay."""

    def handle_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with temporary_scratch(stream.sparkSession):
            handler(batch, batch_id)

    writer = stream.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup)
    return start(stream.sparkSession, writer, checkpoint, catch_up, every)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def get_batch_name(batch: DataFrame, batch_id: int) -> str:
    """Return a micro-batch name that is stable across replays and unique across queries."""
    query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query_id}-{batch_id:010d}"


def publish_stream(
    messages: DataFrame, sink: Topics, checkpoint: str, catch_up: bool = False
) -> StreamingQuery:
    """Publish a stateless stream with ``topic``, ``payload`` and ``origin`` columns."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        sink.publish(batch, get_batch_name(batch, batch_id))

    return for_each_batch(messages, publish_batch, checkpoint, catch_up)


def around(
    buckets: Iterable[int], margin: int, range_predicate: Callable[[int, int], Column]
) -> Column:
    """Return a filter for the ranges covering ``buckets``, padded by ``margin`` on each side.

    ``buckets`` are indexes such as epoch hours or days, and ``range_predicate`` tests a stored row
    against a range's first and last bucket. A late event therefore adds only its own buckets to the
    scan, not everything up to the present. If there are too many ranges, the closest are merged.
    """
    buckets = sorted(buckets)
    gaps = sorted(zip(buckets, buckets[1:]), key=lambda gap: gap[0] - gap[1])[
        : _MOST_RANGES - 1
    ]
    gaps = sorted(gap for gap in gaps if gap[1] - gap[0] > 2 * margin + 1)
    starts = buckets[:1] + [gap[1] for gap in gaps]
    ends = [gap[0] for gap in gaps] + buckets[-1:]
    predicates = (
        range_predicate(first - margin, last + margin)
        for first, last in zip(starts, ends)
    )
    return reduce(operator.or_, predicates, F.lit(False))


def make_overlap_predicate(start: Column, end: Column) -> Callable[[int, int], Column]:
    """Return a predicate for :func:`around` that tests if ``[start, end]`` overlaps an hour range."""

    def hour_to_timestamp(hour: int) -> Column:
        return clock.from_epoch_seconds(
            F.lit(hour * clock.SECONDS_PER_HOUR).cast("long")
        )

    return lambda first, last: (end >= hour_to_timestamp(first)) & (
        start < hour_to_timestamp(last + 1)
    )


def open_result_table(
    spark: SparkSession,
    path: str,
    columns: StructType | str,
    key: Sequence[str],
    checkpoint: str,
    time: str | None = None,
) -> KeyedTable:
    """Open or create a table whose rows are versioned by the batch IDs of a single checkpoint.

    Rows are partitioned by date and sorted by ``time``, so a batch reads only the hours it affects
    and compaction rewrites only the days that changed. The key must determine the date of ``time``.
    """
    schema = StructType.fromDDL(columns) if isinstance(columns, str) else columns
    layout = TableLayout(
        key, time=time, order=[time] if time else [], in_order=True, fixed_days=True
    )
    table = KeyedTable(spark, path, layout)
    # Batch IDs reset with a new checkpoint, so stored rows would take precedence over new writes.
    if (
        table.exists()
        and not table.is_blank()
        and not Folder(spark, checkpoint).names("offsets")
    ):
        raise ValueError(f"{path} was filled from another checkpoint than {checkpoint}")
    return table.ensure(StructType([*schema, StructField("version", LongType())]))


def materialize_with_replay_check(
    rows: DataFrame, batch_id: int
) -> tuple[DataFrame, bool]:
    """Materialize the stored rows a batch depends on and return them with a replay flag.

    Batches are written atomically, so any row at or above this batch's version indicates a replay.
    """
    materialized, metrics = materialize_with_metrics(
        rows, own=F.count_if(F.col("version") >= batch_id)
    )
    return materialized, metrics["own"] > 0


def upsert_batch(table: KeyedTable, rows: DataFrame, batch_id: int) -> None:
    """Upsert a batch's changed rows, versioned by ``batch_id``. Expects one row per key."""
    versioned = rows.withColumn("version", F.lit(batch_id))
    table.upsert(versioned.select(*table.schema.names), unique=True)
    compact_on_schedule(table, batch_id, COMPACT_EVERY)


def compact_on_schedule(table: KeyedTable, batch_id: int, every: int) -> None:
    """Compact the table once per ``every`` batches. A value of 0 disables compaction.

    Superseded files are deleted just before the next compaction, giving readers time to finish.
    """
    if every and (batch_id + 1) % every == 0:
        table.remove_superseded()
        table.compact()


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Return the current rows of a result table, excluding soft-deleted (``withdrawn``) rows."""
    rows = KeyedTable(spark, path).read()
    if "withdrawn" in rows.columns:
        rows = rows.filter(~F.col("withdrawn"))
    return rows.drop("version", "withdrawn")


def upsert_streaming_aggregate(
    aggregated: DataFrame,
    key: Sequence[str],
    path: str,
    checkpoint: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Upsert a streaming aggregation into a table. Each batch writes only the updated groups."""
    table = open_result_table(
        aggregated.sparkSession, path, aggregated.schema, key, checkpoint
    )
    return for_each_batch(
        aggregated,
        lambda batch, batch_id: upsert_batch(table, batch, batch_id),
        checkpoint,
        catch_up,
        "update",
    )
