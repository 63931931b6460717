"""Streaming jobs that ingest trip files as raw events and archive raw events as history files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright import schemas
from tripwright.operators import lines, messages
from tripwright.sources.folders import Folder
from tripwright.sources.topics import Topics
from tripwright.sources.trip_files import (
    ARCHIVE_BATCH_PREFIX,
    LineSource,
    write_archive,
)
from tripwright.streaming import runner
from tripwright.streaming.deliveries import for_each_deduplicated_batch

RAW_EVENT_FIELDS = (*schemas.TRIP_COLUMNS, "timestamp")


def lines_to_events(file_lines: DataFrame, topic: str) -> DataFrame:
    """Convert each record line to a raw event, using its read time as the ingest timestamp."""
    return (
        lines.cast_to_event_types(lines.parse_line_records(file_lines))
        .transform(messages.stamp_ingest_time, "read_at")
        .transform(messages.encode_messages, RAW_EVENT_FIELDS, keep_nulls=True)
        .select(
            F.lit(topic).alias("topic"),
            "payload",
            lines.format_line_id().alias("origin"),
        )
    )


def ingest_trip_files(
    source: LineSource,
    sink: Topics,
    checkpoint: str,
    topic: str = schemas.CARS_TOPIC,
    catch_up: bool = False,
) -> StreamingQuery:
    """Publish trips from incoming CSV files as raw events. Malformed lines do not affect others."""

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        sink.publish(
            lines_to_events(source.lines(batch), topic),
            runner.get_batch_name(batch, batch_id),
        )

    return runner.for_each_batch(source.stream(), publish_batch, checkpoint, catch_up)


def archive_csv(
    source: Topics, path: str, checkpoint: str, catch_up: bool = False
) -> StreamingQuery:
    """Archive each raw event exactly once, without validation, to CSV files readable as history."""
    archive = Folder(source.spark, path).create()
    select_exprs = [f"nullif({name}, '') AS {name}" for name in schemas.TRIP_COLUMNS]

    def archive_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = messages.decode_messages(
            batch,
            schemas.TRIP_COLUMNS,
            verbatim=schemas.STRING_COLUMNS + schemas.TIME_COLUMNS,
        )
        records = decoded.filter(~F.col("malformed")).selectExpr(*select_exprs)
        name = ARCHIVE_BATCH_PREFIX + runner.get_batch_name(batch, batch_id)
        archive.add_once(name, lambda output_path: write_archive(records, output_path))

    stream = source.read(schemas.RAW_TOPICS, streaming=True)
    return for_each_deduplicated_batch(stream, archive_batch, checkpoint, catch_up)
