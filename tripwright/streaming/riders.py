"""Streaming jobs that track riders' latest positions and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright.functions import clock, geo
from tripwright.operators import documents
from tripwright.operators.explore import filter_identified_requests, total_distance
from tripwright.scratch import materialize_with_metrics
from tripwright.streaming import runner

SESSION_GAP_SECONDS = 1_800

_SESSION_SCHEMA = """
    user_key string, session_start timestamp_ntz, session_end timestamp_ntz,
    requests long, total_distance double, withdrawn boolean
"""


def run_latest_positions(
    user_docs: DataFrame, path: str, checkpoint: str, catch_up: bool = False
) -> StreamingQuery:
    """Maintain each rider's latest position. Late documents never overwrite a newer position."""
    lat, lon = geo.lat_lon("pick_location")
    position = F.struct(
        "event_time", "doc_id", lat.alias("pick_lat"), lon.alias("pick_lon")
    )
    latest_positions = (
        documents.filter_valid_location(filter_identified_requests(user_docs))
        .groupBy("user_key")
        .agg(
            F.max(position).alias("latest"),
            F.count("*").alias("reports"),
            F.min("event_time").alias("first_seen"),
        )
        .select(
            "user_key",
            "latest.doc_id",
            "latest.event_time",
            "latest.pick_lat",
            "latest.pick_lon",
            "reports",
            "first_seen",
        )
    )
    return runner.upsert_streaming_aggregate(
        latest_positions, ["user_key"], path, checkpoint, catch_up
    )


def run_user_sessions(
    user_docs: DataFrame,
    path: str,
    checkpoint: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    catch_up: bool = False,
) -> StreamingQuery:
    """Maintain a table of rider sessions, grouping requests at most ``gap_seconds`` apart.

    The table is the job's only state, so an arbitrarily late request can extend or merge sessions.
    Each batch is pre-aggregated to one partial session per rider and ``gap_seconds`` time bucket,
    which bounds the rows a task receives even for a hot key.
    """
    key = ["user_key", "session_start"]
    gap_micros = gap_seconds * clock.MICROS_PER_SECOND
    table = runner.open_result_table(
        user_docs.sparkSession, path, _SESSION_SCHEMA, key, checkpoint, "session_start"
    )
    start = F.col("session_start")
    end = F.col("session_end")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = (
            batch.groupBy(
                "user_key",
                clock.time_bucket_index("event_time", gap_seconds).alias("slot"),
            )
            .agg(
                F.min("event_time").alias("session_start"),
                F.max("event_time").alias("session_end"),
                F.count("*").alias("requests"),
                total_distance(),
            )
            .drop("slot")
            .withColumn("version", F.lit(None).cast("long"))
        )
        if not table.is_blank():
            partial_sessions, metrics = materialize_with_metrics(
                partial_sessions,
                hours=F.collect_set(
                    clock.time_bucket_index(start, clock.SECONDS_PER_HOUR)
                ),
            )
            # A partial session is shorter than the gap, so it can only merge with sessions
            # within two gaps of its start.
            margin_hours = 2 * gap_seconds // clock.SECONDS_PER_HOUR + 1
            time_filter = runner.around(
                metrics["hours"],
                margin_hours,
                runner.make_overlap_predicate(start, end),
            )
            candidate_sessions = table.read().filter(~F.col("withdrawn") & time_filter)
            stored_sessions, is_replay = runner.materialize_with_replay_check(
                candidate_sessions.join(partial_sessions, "user_key", "semi"), batch_id
            )
            if is_replay:
                return
            partial_sessions = partial_sessions.unionByName(
                stored_sessions.drop("withdrawn")
            )
        runner.upsert_batch(
            table, _compute_session_changes(partial_sessions, gap_micros), batch_id
        )

    return runner.for_each_batch(
        filter_identified_requests(user_docs), merge_batch, checkpoint, catch_up
    )


def _compute_session_changes(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge new partial sessions (null ``version``) with stored ones and return rows to upsert.

    If a stored session now starts earlier, its old key is soft-deleted by setting ``withdrawn``.
    """
    user_window = Window.partitionBy("user_key").orderBy(
        "session_start", F.asc_nulls_last("version")
    )
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = clock.to_epoch_micros("session_start") - clock.to_epoch_micros(
        F.max("session_end").over(preceding_window)
    )
    session_window = Window.partitionBy("user_key", "session_no")
    is_new = F.isnull("version")
    return (
        partial_sessions.withColumn(
            "opens", F.coalesce(idle_micros > gap_micros, F.lit(True))
        )
        .withColumn(
            "session_no",
            F.count_if("opens").over(
                user_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumns(
            {
                "changed": F.bool_or(is_new).over(session_window),
                "session_end": F.max("session_end").over(session_window),
                "requests": F.sum("requests").over(session_window),
                "total_distance": F.sum("total_distance").over(session_window),
                "withdrawn": ~F.col("opens"),
            }
        )
        .filter(F.col("changed") & (F.col("opens") | ~is_new))
    )
