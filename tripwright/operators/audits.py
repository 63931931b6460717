"""Data-quality reports on input files, raw historical trips and captured topics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import clock, parsing
from tripwright.functions.geo import SERVICE_AREA, Box
from tripwright.operators import cleaning, lines, sieve
from tripwright.operators.messages import POSITION_COLUMNS, decode_messages
from tripwright.operators.ordered import exact_median, with_running_aggregate
from tripwright.scratch import materialize, materialize_with_count

_OFFSETS_PER_BLOCK = 1 << 16


def audit_files(file_lines: DataFrame) -> DataFrame:
    """Count each file's lines by kind, and validate the pickup timestamps of its records."""
    is_record = F.col("kind").isin(*lines.RECORD_KINDS)
    pickup_text = lines.field(schemas.TRIP_COLUMNS.index("pickup_datetime"))
    return (
        lines.classify_lines(file_lines)
        .withColumn("pickup", F.when(is_record, pickup_text))
        .withColumn("pickup", parsing.trip_time("pickup"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.count_if(F.col("kind") == kind).alias(f"{kind}_lines")
                for kind in lines.LINE_KINDS
            ),
            F.count_if(is_record & F.isnull("pickup")).alias("bad_pickup_times"),
            F.min("pickup").alias("first_pickup"),
            F.max("pickup").alias("last_pickup"),
        )
    )


def cleaning_funnel(raw: DataFrame, box: Box = SERVICE_AREA) -> DataFrame:
    """Count, per vendor, the trips dropped by each cleaning rule and the trips kept."""
    parsed = cleaning.cast_trip_columns(cleaning.parse_trip_times(raw))
    counts = parsed.groupBy(
        parsing.normalise_vendor_code("vendor_id").alias("vendor"),
        cleaning.cleaning_outcome(box).alias("outcome"),
    ).agg(F.count("*").alias("trips"))
    vendor_total = F.sum("trips").over(Window.partitionBy("vendor"))
    return counts.withColumn("share", F.col("trips") / vendor_total)


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each trip column: nulls, unparseable values, exact distinct count and ranges.

    Values are pre-aggregated, so each distinct string is shuffled and parsed only once.
    """
    column_name = F.col("column_name")
    text = F.col("text")
    strings_df = raw.selectExpr(
        *(f"string({column}) AS {column}" for column in schemas.TRIP_COLUMNS)
    )
    unpivoted = strings_df.unpivot(
        [], strings_df.columns, "column_name", "text"
    ).withColumn("n", F.lit(1))
    placeholder_rows = raw.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(schemas.TRIP_COLUMNS))).alias("column_name"),
        F.lit(0).alias("n"),
    )
    parsed_columns = {
        "number": F.when(
            column_name.isin(*schemas.DOUBLE_COLUMNS), parsing.number("text")
        ).when(
            column_name.isin(*schemas.INTEGER_COLUMNS), parsing.whole_number("text")
        ),
        "time": F.when(
            column_name.isin(*schemas.TIME_COLUMNS), parsing.trip_time("text")
        ),
    }
    is_unparseable = (
        text.isNotNull()
        & ~column_name.isin(*schemas.STRING_COLUMNS)
        & F.isnull("number")
        & F.isnull("time")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (
        unpivoted.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name", "text")
        .agg(F.sum("n").alias("n"))
        .withColumns(parsed_columns)
        .groupBy("column_name")
        .agg(
            count_rows_where(text.isNull()).alias("null_values"),
            count_rows_where(is_unparseable).alias("bad_values"),
            F.count(text).alias("distinct_values"),
            F.max(F.length(text)).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.min("time").alias("min_time"),
            F.max("time").alias("max_time"),
        )
    )


def find_duplicate_trips(raw: DataFrame) -> DataFrame:
    """Report each group of records that are exact duplicates across all 18 raw columns.

    The first pass shuffles only a hash of each record. Candidate duplicates are then grouped by
    the columns themselves, so hash collisions cannot cause false positives.
    """
    hashed = raw.withColumn("trip_hash", F.xxhash64(*schemas.TRIP_COLUMNS))
    duplicate_hashes, num_hashes = materialize_with_count(
        hashed.groupBy("trip_hash").count().filter("count > 1")
    )
    candidates = sieve.apply_bloom_filter(
        hashed, duplicate_hashes, "trip_hash", num_hashes
    )
    groups = candidates.groupBy(*schemas.TRIP_COLUMNS).agg(
        F.min("trip_id").alias("first_trip_id"),
        F.max("trip_id").alias("last_trip_id"),
        F.count("*").alias("copies"),
    )
    return groups.filter(F.col("copies") > 1).select(
        "first_trip_id", "last_trip_id", "copies", "vendor_id", "pickup_datetime"
    )


def audit_offsets(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the redelivered and missing offsets in each topic partition.

    Offsets are pre-aggregated into blocks of bounded size, so the window sorts only one row per
    block.
    """
    partition_keys = [*by, "topic", "msg_partition"]
    offsets = F.col("offsets")
    gap_sizes = F.expr(
        "transform(offsets, (offset, i) -> offset - offsets[greatest(i - 1, 0)] - 1)"
    )
    blocks = (
        messages.groupBy(
            *partition_keys,
            clock.floor_div("msg_offset", _OFFSETS_PER_BLOCK).alias("block"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.sort_array(F.collect_set("msg_offset")).alias("offsets"),
        )
        .withColumn("holes", F.filter(gap_sizes, lambda size: size > 0))
        .select(
            *partition_keys,
            "deliveries",
            F.size(offsets).alias("messages"),
            F.array_min(offsets).alias("first"),
            F.array_max(offsets).alias("last"),
            F.size("holes").alias("gaps"),
            F.array_max("holes").alias("longest"),
        )
    )
    previous_block_end = F.lag("last").over(
        Window.partitionBy(*partition_keys).orderBy("first")
    )
    leading_gap = F.coalesce(F.col("first") - previous_block_end - 1, F.lit(0))
    return (
        blocks.withColumn("leading_gap", leading_gap)
        .groupBy(*partition_keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("messages").alias("messages"),
            (F.sum("deliveries") - F.sum("messages")).alias("redeliveries"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            (F.sum("gaps") + F.count_if(F.col("leading_gap") > 0)).alias("gaps"),
            (F.max("last") - F.min("first") - F.sum("messages") + 1).alias(
                "missing_offsets"
            ),
            F.max(F.greatest("longest", "leading_gap")).alias("longest_gap"),
        )
    )


def event_delays(messages: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Report arrival delays and early, late and out-of-order events per topic and arrival hour."""
    timestamped = cleaning.with_event_time(decode_messages(messages, ["timestamp"]))
    event_micros = clock.to_epoch_micros("event_time")
    arrival_micros = clock.to_epoch_micros("message_ts")
    events = materialize(
        timestamped.select(
            *POSITION_COLUMNS,
            event_micros.alias("sent"),
            clock.time_bucket_start("message_ts", clock.SECONDS_PER_HOUR).alias(
                "arrival_hour"
            ),
            ((arrival_micros - event_micros) / clock.MICROS_PER_SECOND).alias("delay"),
        ).distinct()
    )
    group_keys = ["topic", "arrival_hour"]
    counts = (
        with_running_aggregate(
            events,
            "latest_before",
            F.max,
            F.col("sent"),
            keys=["topic", "msg_partition"],
            position=F.col("msg_offset"),
            block_width=_OFFSETS_PER_BLOCK,
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("delay") < 0).alias("early_events"),
            F.count_if(F.col("delay") > late_seconds).alias("late_events"),
            F.count_if(F.col("sent") < F.col("latest_before")).alias("out_of_order"),
            F.max("delay").alias("max_delay"),
        )
    )
    return counts.join(exact_median(events, group_keys, "delay"), group_keys).select(
        *counts.columns[:-1], F.col("median").alias("median_delay"), "max_delay"
    )
