"""Micro-batch progress logging and throughput reporting.

A listener writes Spark's progress report for each completed batch to a JSON file. This triggers no
Spark job, so monitoring does not slow the stream. A report is lost if the application crashes
between the batch commit and the listener's write; other log entries are unaffected.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tripwright.functions import clock
from tripwright.operators.ordered import with_running_aggregate
from tripwright.scratch import materialize
from tripwright.sources.folders import Folder
from tripwright.streaming.runner import BATCH_SECONDS

log = logging.getLogger(__name__)

MESSAGES_PER_SECOND = 100

_FINAL_REPORT_TIMEOUT_SECONDS = 60
_PROGRESS_SCHEMA = """
    id string, batchId long, timestamp timestamp, numInputRows long,
    durationMs struct<triggerExecution: long, addBatch: long>,
    observedMetrics struct<
        received: struct<messages: long, newest: long>, published: struct<messages: long>
    >
"""


class _ProgressListener(StreamingQueryListener):
    """Writes progress reports for queries that start while this listener is registered."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self.ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self.ended[str(event.runId)] = threading.Event()

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        spark = self._folder.spark
        if str(progress.runId) in self.ended and "addBatch" in progress.durationMs:
            file_name = f"{progress.id}-{progress.batchId:010d}.json"
            self._folder.add_once(
                file_name, lambda path: Folder(spark, path).write_text(progress.json)
            )

    def onQueryTerminated(self, event) -> None:
        if ended := self.ended.get(str(event.runId)):
            ended.set()


@contextmanager
def logging_progress(spark: SparkSession, path: str) -> Iterator[None]:
    """Log batch progress for streaming queries started in this context, until it exits.

    Reports arrive on another thread, so exiting waits for pending reports from terminated queries.
    A query resumed from its checkpoint appends to its existing log.
    """
    listener = _ProgressListener(Folder(spark, path).create())
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        active_run_ids = {query.runId for query in spark.streams.active}
        for run_id, ended in list(listener.ended.items()):
            if run_id not in active_run_ids and not ended.wait(
                _FINAL_REPORT_TIMEOUT_SECONDS
            ):
                log.warning(
                    "the last batches of run %s may be missing from %s", run_id, path
                )
        spark.streams.removeListener(listener)


def observe_received(messages: DataFrame) -> DataFrame:
    """Add observed metrics for each batch's input message count and latest message timestamp."""
    latest_ts = clock.to_epoch_micros(F.max("message_ts")).alias("newest")
    return messages.observe("received", F.count("*").alias("messages"), latest_ts)


def observe_published(messages: DataFrame) -> DataFrame:
    """Add an observed metric for each batch's published message count."""
    return messages.observe("published", F.count("*").alias("messages"))


def build_throughput_report(
    source: DataFrame,
    path: str,
    target_seconds: float = BATCH_SECONDS,
    messages_per_second: float = MESSAGES_PER_SECOND,
) -> DataFrame:
    """Return one row per logged batch of the jobs that consume the messages in ``source``.

    ``backlog`` counts the messages that had arrived by the end of the batch and are newer than the
    latest one consumed. ``kept_pace`` is true if the batch took at most ``target_seconds`` or,
    while catching up, processed at least ``messages_per_second``.
    """
    started_at = clock.to_utc_ntz("timestamp")
    running_window = Window.partitionBy("id").orderBy("batchId")
    batches = materialize(
        source.sparkSession.read.json(path, _PROGRESS_SCHEMA).select(
            F.col("id").alias("job_id"),
            F.col("batchId").alias("batch_id"),
            started_at.alias("started_at"),
            F.coalesce("observedMetrics.received.messages", "numInputRows").alias(
                "messages"
            ),
            F.col("observedMetrics.published.messages").alias("published"),
            F.col("durationMs.triggerExecution").alias("duration_ms"),
            F.max("observedMetrics.received.newest")
            .over(running_window)
            .alias("taken_until"),
        )
    )
    duration_seconds = F.col("duration_ms") / 1_000
    allowed_seconds = F.greatest(
        F.lit(target_seconds), F.col("messages") / messages_per_second
    )
    return batches.join(
        _compute_backlogs(batches, source), ["job_id", "batch_id"], "left"
    ).select(
        *batches.drop("taken_until").columns,
        "backlog",
        F.try_divide("messages", duration_seconds).alias("messages_per_second"),
        (duration_seconds <= allowed_seconds).alias("kept_pace"),
    )


def _compute_backlogs(batches: DataFrame, source: DataFrame) -> DataFrame:
    """Compute each batch's backlog from one running arrival count, evaluated at both its bounds."""
    batch_end = clock.to_epoch_micros("started_at") + F.col("duration_ms") * 1_000
    backlog_bounds = F.array("taken_until", F.greatest("taken_until", batch_end))
    boundary_rows = batches.filter(F.isnotnull("taken_until")).select(
        "job_id", "batch_id", F.posexplode(backlog_bounds).alias("is_end", "at")
    )
    arrivals = source.groupBy(clock.to_epoch_micros("message_ts").alias("at")).count()
    running_counts = with_running_aggregate(
        arrivals.unionByName(boundary_rows, allowMissingColumns=True),
        "arrived",
        F.sum,
        F.coalesce("count", F.lit(0)),
        keys=[],
        position=F.col("at") * 2 + F.isnotnull("job_id").cast("int"),
        block_width=2 * clock.SECONDS_PER_HOUR * clock.MICROS_PER_SECOND,
        include_own=True,
    )
    backlog = F.sum(F.col("arrived") * (2 * F.col("is_end") - 1)).alias("backlog")
    return (
        running_counts.filter(F.isnotnull("job_id"))
        .groupBy("job_id", "batch_id")
        .agg(backlog)
    )
