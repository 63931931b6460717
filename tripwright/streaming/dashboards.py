"""Streaming dashboard aggregations, each maintained in a result table.

Windows are never finalized: an event updates its window no matter how late it arrives. State is one
row per window and group, so it grows with the time range and area covered, not with event volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright import schemas
from tripwright.functions import clock, geo
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.operators import cleaning, documents, geofences, lines, messages, search
from tripwright.operators.explore import CELL, total_distance
from tripwright.operators.ordered import top_per_group
from tripwright.scratch import materialize, materialize_with_metrics
from tripwright.sources.topics import Topics
from tripwright.sources.trip_files import LineSource
from tripwright.streaming import runner, totals
from tripwright.streaming.deliveries import for_each_deduplicated_batch

_CELL_COUNT_SCHEMA = (
    "window_start timestamp_ntz, cell_lat int, cell_lon int, events long"
)
_BUSIEST_CELLS_SCHEMA = """
    window_start timestamp_ntz, cell_rank int, cell_lat int, cell_lon int, events long
"""
_DAILY_SUMMARY_SCHEMA = """
    pickup_date date, trips long, total_minutes double, max_minutes double, files long,
    last_read_at timestamp_ntz
"""
_FILE_SUMMARY_SCHEMA = """
    pickup_date date, file_name string, batch_id long, trips long, seconds long,
    max_minutes double, last_read_at timestamp_ntz
"""


def run_event_histogram(
    source: Topics,
    path: str,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    window_minutes: int = 5,
    catch_up: bool = False,
) -> StreamingQuery:
    """Maintain the event count and total distance per topic and tumbling window."""
    window_start = clock.time_bucket_start(
        "event_time", window_minutes * clock.SECONDS_PER_MINUTE
    ).alias("window_start")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        grouped = cleaning.clean_timestamped_events(batch, box).groupBy(
            "topic", window_start
        )
        return grouped.agg(F.count("*").alias("events"), total_distance())

    stream = source.read(streaming=True)
    key = ["window_start", "topic"]
    return totals.run_incremental_aggregation(
        stream, aggregate_batch, key, path, checkpoint, catch_up
    )


def run_busiest_cells(
    source: Topics,
    path: str,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    size: int = 3,
    slide_minutes: int = 5,
    slides_per_window: int = 3,
    catch_up: bool = False,
) -> StreamingQuery:
    """Maintain the top ``size`` pickup cells by event count in each sliding window.

    Counts only increase, so only a window's previous top cells and its updated cells need ranking.
    """
    slide_seconds = slide_minutes * clock.SECONDS_PER_MINUTE
    last_bucket = clock.time_bucket_index("event_time", slide_seconds)
    spark, window_col = source.spark, "window_start"
    counts_table = runner.open_result_table(
        spark,
        f"{checkpoint}/cells",
        _CELL_COUNT_SCHEMA,
        [window_col, *CELL],
        checkpoint,
        window_col,
    )
    result_table = runner.open_result_table(
        spark,
        path,
        _BUSIEST_CELLS_SCHEMA,
        [window_col, "cell_rank"],
        checkpoint,
        window_col,
    )

    def update_rankings(batch: DataFrame, batch_id: int) -> None:
        batch_counts = (
            cleaning.clean_timestamped_events(batch, box)
            .withColumn(
                "slot",
                F.explode(F.sequence(last_bucket - slides_per_window + 1, last_bucket)),
            )
            .withColumn(
                window_col, clock.from_epoch_seconds(F.col("slot") * slide_seconds)
            )
            .groupBy(window_col, *geo.cell(*cleaning.PICKUP))
            .agg(F.count("*").alias("events"))
        )
        candidates = totals.merge_batch_totals(
            counts_table, materialize(batch_counts), batch_id
        )
        if not result_table.is_blank():
            candidates, hour_filter = totals.materialize_with_hour_filter(
                candidates, window_col
            )
            previous_top = (
                result_table.read()
                .filter(hour_filter)
                .join(candidates, window_col, "semi")
            )
            combined = candidates.unionByName(previous_top.select(*candidates.columns))
            candidates = combined.groupBy(window_col, *CELL).agg(
                F.max("events").alias("events")
            )
        ranked = top_per_group(
            candidates, [window_col], [F.desc("events"), *CELL], size, "cell_rank"
        )
        runner.upsert_batch(result_table, ranked, batch_id)

    return for_each_deduplicated_batch(
        source.read(streaming=True), update_rankings, checkpoint, catch_up
    )


def run_search_alerts(
    source: Topics,
    searches: DataFrame,
    path: str,
    checkpoint: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Maintain hourly aggregates of the cleaned events within each saved search's radius.

    The searches are read once, when the job starts.
    """
    search_index = search.index_searches_by_cell(search.filter_valid_searches(searches))

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        decoded = messages.decode_messages(batch, schemas.EVENT_FIELDS)
        docs = documents.event_documents(decoded, keep=["topic"])
        timestamped_docs = docs.filter(F.isnotnull("event_time")).withColumnRenamed(
            "topic", "index_name"
        )
        return (
            search.find_search_matches(timestamped_docs, search_index, ["event_time"])
            .groupBy(
                "search_id",
                clock.time_bucket_start("event_time", clock.SECONDS_PER_HOUR).alias(
                    "hour_start"
                ),
            )
            .agg(
                F.count("*").alias("matches"),
                F.min("distance_m").alias("nearest_m"),
                F.min("event_time").alias("first_match"),
            )
        )

    stream = source.read(streaming=True)
    key = ["hour_start", "search_id"]
    merge_funcs = dict.fromkeys(("nearest_m", "first_match"), F.min)
    return totals.run_incremental_aggregation(
        stream, aggregate_batch, key, path, checkpoint, catch_up, merge_funcs
    )


def run_geofence_counts(
    source: Topics,
    fences: DataFrame,
    path: str,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    catch_up: bool = False,
) -> StreamingQuery:
    """Maintain hourly counts of car events and ride requests per geofence.

    The geofences are read once, when the job starts.
    """
    fence_index = geofences.index_fences_by_cell(fences)
    is_car = F.col("topic") == schemas.CARS_TOPIC

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        events = cleaning.clean_timestamped_events(batch, box)
        return (
            geofences.in_fences(events, fence_index, cleaning.PICKUP, "fence_id")
            .groupBy(
                "fence_id",
                clock.time_bucket_start("event_time", clock.SECONDS_PER_HOUR).alias(
                    "hour_start"
                ),
            )
            .agg(
                F.count_if(is_car).alias("cars"), F.count_if(~is_car).alias("requests")
            )
        )

    stream = source.read(schemas.RAW_TOPICS, streaming=True)
    key = ["hour_start", "fence_id"]
    return totals.run_incremental_aggregation(
        stream, aggregate_batch, key, path, checkpoint, catch_up
    )


def _pickup_date_between(*days: int) -> Column:
    return F.col("pickup_date").between(
        *(F.date_from_unix_date(F.lit(day)) for day in days)
    )


def run_daily_summary(
    source: LineSource,
    path: str,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    catch_up: bool = False,
) -> StreamingQuery:
    """Maintain a summary of cleaned trips per pickup date as trip files arrive.

    Partial aggregates per date, file and batch are stored in the checkpoint directory. Each batch
    recomputes the affected dates from that small table, so replays are idempotent.
    """
    spark = source.spark
    file_summary_key = ["pickup_date", "file_name", "batch_id"]
    daily_table = runner.open_result_table(
        spark, path, _DAILY_SUMMARY_SCHEMA, ["pickup_date"], checkpoint
    )
    file_summary_table = runner.open_result_table(
        spark,
        f"{checkpoint}/deliveries",
        _FILE_SUMMARY_SCHEMA,
        file_summary_key,
        checkpoint,
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        trips = cleaning.clean_trips(
            lines.parse_line_records(source.lines(batch)), box
        ).withColumns(
            {
                "pickup_date": F.col("pickup_datetime").cast("date"),
                "file_name": F.concat("folder", "file_name"),
                "batch_id": F.lit(batch_id),
            }
        )
        batch_totals = trips.groupBy(*file_summary_key).agg(
            F.count("*").alias("trips"),
            F.sum("trip_seconds").alias("seconds"),
            F.max("time_delta").alias("max_minutes"),
            F.max("read_at").alias("last_read_at"),
        )
        batch_totals, metrics = materialize_with_metrics(
            batch_totals, days=F.collect_set(F.unix_date("pickup_date"))
        )
        runner.upsert_batch(file_summary_table, batch_totals, batch_id)
        date_filter = runner.around(metrics["days"], 0, _pickup_date_between)
        summary = (
            file_summary_table.read()
            .filter(date_filter)
            .groupBy("pickup_date")
            .agg(
                F.sum("trips").alias("trips"),
                (F.sum("seconds") / clock.SECONDS_PER_MINUTE).alias("total_minutes"),
                F.max("max_minutes").alias("max_minutes"),
                F.count_distinct("file_name").alias("files"),
                F.max("last_read_at").alias("last_read_at"),
                F.max("batch_id").alias("changed_in"),
            )
        )
        runner.upsert_batch(
            daily_table, summary.filter(F.col("changed_in") == batch_id), batch_id
        )

    return runner.for_each_batch(source.stream(), merge_batch, checkpoint, catch_up)
