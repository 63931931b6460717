"""Streaming cleaning jobs: publish valid messages and quarantine rejected ones with a reason."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from tripwright import schemas
from tripwright.functions import clock
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.operators import cleaning, messages
from tripwright.scratch import materialize_with_metrics
from tripwright.sources.folders import Folder
from tripwright.sources.topics import Topics
from tripwright.streaming import progress, runner
from tripwright.streaming.deliveries import for_each_deduplicated_batch

RETRY_WINDOW_SECONDS = 600
CAPTURED_COLUMNS = (*messages.POSITION_COLUMNS, "message_ts", "payload")

_QUARANTINE_SCHEMA = StructType(
    [
        *(
            schemas.MESSAGE_SCHEMA[name]
            for name in (*messages.POSITION_COLUMNS, "message_ts")
        ),
        StructField("reason", StringType()),
        schemas.MESSAGE_SCHEMA["payload"],
    ]
)


def clean_messages(raw_df: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Return the messages that pass cleaning, with the six event fields encoded as the payload."""
    events = messages.encode_messages(
        cleaning.clean_events(raw_df, box), schemas.EVENT_FIELDS
    )
    return events.select("topic", "payload", messages.message_id().alias("origin"))


def _build_cleaned_stream(source: Topics, topics: Sequence[str], box: Box) -> DataFrame:
    received_df = progress.observe_received(source.read(topics, streaming=True))
    return progress.observe_published(clean_messages(received_df, box))


def run_stream_cleaning(
    source: Topics,
    sink: Topics,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    to: str = schemas.CAR_INDEX,
    catch_up: bool = False,
) -> StreamingQuery:
    """Clean car and user events and publish them all to one topic. The job is stateless."""
    cleaned_df = _build_cleaned_stream(source, schemas.RAW_TOPICS, box)
    return runner.publish_stream(
        messages.merge_topics(cleaned_df, to), sink, checkpoint, catch_up
    )


def run_stream_routing(
    source: Topics,
    sink: Topics,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    routes: Mapping[str, str] = messages.EVENT_ROUTES,
    catch_up: bool = False,
) -> StreamingQuery:
    """Clean the events from each source topic in ``routes`` and publish them to its target topic."""
    cleaned_df = _build_cleaned_stream(source, list(routes), box)
    return runner.publish_stream(
        messages.route_topics(cleaned_df, routes), sink, checkpoint, catch_up
    )


def run_quarantine(
    source: Topics,
    path: str,
    checkpoint: str,
    box: Box = SERVICE_AREA,
    catch_up: bool = False,
) -> StreamingQuery:
    """Write each rejected message to a Parquet table exactly once, with its rejection reason."""
    quarantine_dir = Folder(source.spark, path).create()

    def write_rejected(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = cleaning.rejected_events(batch_df, box).select(
            *_QUARANTINE_SCHEMA.names
        )
        quarantine_dir.add_once(
            f"batch={runner.get_batch_name(batch_df, batch_id)}",
            rejected_df.write.parquet,
        )

    received_df = source.read(schemas.RAW_TOPICS, streaming=True)
    return for_each_deduplicated_batch(
        received_df, write_rejected, checkpoint, catch_up
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Return the rejected messages from all committed batches."""
    return (
        spark.read.schema(_QUARANTINE_SCHEMA)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def run_retry_filter(
    source: Topics,
    path: str,
    checkpoint: str,
    seconds: int = RETRY_WINDOW_SECONDS,
    catch_up: bool = False,
) -> StreamingQuery:
    """Maintain a table of messages, deduplicating payloads resent to a topic within ``seconds``.

    Messages are grouped into time buckets of that length. Only the first occurrence of a payload
    in a bucket is retained, and it is marked ``withdrawn`` if the last occurrence in the previous
    bucket is within ``seconds``. The table stores the first message and last timestamp per payload
    and bucket, so an out-of-order message can still retract a later one.
    """
    key_cols = ["slot", "content"]
    buckets_per_hour = max(clock.SECONDS_PER_HOUR // seconds, 1)
    content_hash = F.unhex(
        F.sha2(F.concat_ws(":", F.length("topic"), "topic", "payload"), 256)
    )
    keyed_df = (
        source.read(streaming=True)
        .filter(F.col("payload").isNotNull())
        .select(
            clock.time_bucket_index("message_ts", seconds).alias("slot"),
            content_hash.alias("content"),
            F.col("message_ts").alias("last_ts"),
            *CAPTURED_COLUMNS,
        )
    )
    first_message = F.min(
        F.struct("message_ts", "msg_partition", "msg_offset", "topic", "payload")
    )
    schema = keyed_df.withColumn("withdrawn", F.lit(False)).schema
    time_col = "message_ts" if clock.SECONDS_PER_DAY % seconds == 0 else None
    table = runner.open_result_table(
        source.spark, path, schema, key_cols, checkpoint, time_col
    )

    def aggregate_by_bucket(rows: DataFrame) -> DataFrame:
        aggregated_df = rows.groupBy(*key_cols).agg(
            first_message.alias("first"),
            F.max("last_ts").alias("last_ts"),
            F.bool_or("arrived").alias("arrived"),
        )
        return aggregated_df.select(*key_cols, "last_ts", "first.*", "arrived")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = aggregate_by_bucket(batch_df.withColumn("arrived", F.lit(True)))
        if not table.is_blank():
            buckets_df, metrics = materialize_with_metrics(
                buckets_df,
                hours=F.collect_set(clock.floor_div(F.col("slot"), buckets_per_hour)),
            )
            in_affected_range = runner.around(
                metrics["hours"],
                1,
                lambda first, last: F.col("slot").between(
                    first * buckets_per_hour, (last + 1) * buckets_per_hour
                ),
            )
            stored_df = table.read().filter(in_affected_range)
            stored_df = stored_df.join(buckets_df, "content", "semi").select(
                *batch_df.columns, F.lit(False).alias("arrived")
            )
            buckets_df = aggregate_by_bucket(buckets_df.unionByName(stored_df))
        prev_bucket_window = (
            Window.partitionBy("content").orderBy("slot").rangeBetween(-1, -1)
        )
        gap_micros = clock.to_epoch_micros("message_ts") - clock.to_epoch_micros(
            F.max("last_ts").over(prev_bucket_window)
        )
        flagged_df = buckets_df.withColumns(
            {
                "withdrawn": F.coalesce(
                    gap_micros <= seconds * clock.MICROS_PER_SECOND, F.lit(False)
                ),
                "affected": F.col("arrived")
                | F.bool_or("arrived").over(prev_bucket_window),
            }
        )
        runner.upsert_batch(table, flagged_df.filter("affected"), batch_id)

    return runner.for_each_batch(keyed_df, merge_batch, checkpoint, catch_up)
