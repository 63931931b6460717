"""Parsing, serializing, identifying and routing JSON messages."""

from __future__ import annotations

import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import clock
from tripwright.operators.hints import with_columns_no_pushdown

POSITION_COLUMNS = ("topic", "msg_partition", "msg_offset")

EVENT_ROUTES = {
    schemas.CARS_TOPIC: schemas.CAR_INDEX,
    schemas.USERS_TOPIC: schemas.USER_INDEX,
}

LENIENT_JSON_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

_SENTINEL = f"m{secrets.token_hex(12)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "broken",
}
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_POSITION_PATTERN = r"(?s)^(.*?)-(-?\d+)-(-?\d+)\z"


def decode_messages(
    df: DataFrame, fields: Sequence[str], verbatim: Sequence[str] = ()
) -> DataFrame:
    """Parse the payload's ``fields`` into string columns and add a ``malformed`` flag.

    A payload is malformed unless it is a single JSON object. Quoted and unquoted numbers are both
    accepted, missing keys become null and extra keys are ignored. The JSON parser normalizes
    unquoted numbers (``1.50`` becomes ``1.5``), except in the ``verbatim`` fields.
    """
    payload = F.col("payload")
    if verbatim:
        unquoted_number_pattern = (
            rf'("(?:{"|".join(verbatim)})"\s*+:\s*+)({_JSON_NUMBER})'
        )
        payload = F.regexp_replace(payload, unquoted_number_pattern, '$1"$2"')
    fields_ddl = ", ".join(f"`{name}`: string" for name in (*fields, _SENTINEL))
    parsed = _with_parsed_record(df, payload, f"struct<{fields_ddl}>")
    return parsed.selectExpr(
        *df.columns, "_record IS NULL AS malformed", "_record.*"
    ).drop(_SENTINEL)


def decode_objects(df: DataFrame) -> DataFrame:
    """Keep messages that are a single JSON object and add ``fields``, a map of key to variant.

    Duplicate keys resolve to their last value, and keys with null values are dropped. Duplicate
    keys in nested objects require the ``LENIENT_JSON_CONF`` settings.
    """
    parsed = _with_parsed_record(df, F.col("payload"), "map<string, variant>")
    keys = F.map_keys("_record")
    key_count = F.size("_record")

    def should_keep_entry(entry: Column, index: Column) -> Column:
        is_last = F.col("_distinct") | ~F.array_contains(
            F.slice(keys, index + 2, key_count), entry["key"]
        )
        return (
            is_last & F.isnotnull(entry["value"]) & ~F.is_variant_null(entry["value"])
        )

    helper_columns = {
        "_record": F.col("_record"),
        "_distinct": F.size(F.array_distinct(keys)) == key_count,
    }
    fields = F.map_from_entries(F.filter(F.map_entries("_record"), should_keep_entry))
    valid_messages = with_columns_no_pushdown(parsed, helper_columns).filter(
        F.isnotnull("_record")
    )
    return valid_messages.select(*df.columns, fields.alias("fields"))


def _with_parsed_record(df: DataFrame, payload: Column, record_type: str) -> DataFrame:
    """Add ``_record``: the parsed payload, or null if it is not a single JSON object."""
    # ``from_json`` ignores anything after the first value, so wrap the payload in an array that
    # ends with an unguessable sentinel. The parser only reaches it if the payload is well formed.
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), payload, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    parsed = F.from_json(
        wrapped,
        f"{_SENTINEL} array<{record_type}>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    items = f"_parsed.{_SENTINEL}"
    is_valid = f"_parsed.broken IS NULL AND size({items}) = 2 AND get({items}, 1).{_SENTINEL} IS NOT NULL"
    record_expr = f"if({is_valid}, {items}[0], NULL) AS _record"
    return with_columns_no_pushdown(df, {"_parsed": parsed}).selectExpr(
        "*", record_expr
    )


def encode_messages(
    df: DataFrame, fields: Sequence[str], keep_nulls: bool = False
) -> DataFrame:
    """Serialize ``fields`` to a JSON ``payload``, omitting nulls unless ``keep_nulls`` is set."""
    options = {"ignoreNullFields": str(not keep_nulls).lower()}
    return df.withColumn("payload", F.to_json(F.struct(*fields), options))


def stamp_ingest_time(df: DataFrame, clock_column: str | None = None) -> DataFrame:
    """Add the event ``timestamp`` from a wall-clock column, defaulting to the current UTC time."""
    ingest_time = clock_column or clock.to_utc_ntz(F.current_timestamp())
    return df.withColumn("timestamp", clock.millisecond_text(ingest_time))


def merge_topics(df: DataFrame, target_topic: str) -> DataFrame:
    """Route every message to ``target_topic``."""
    return df.withColumn("topic", F.lit(target_topic))


def route_topics(df: DataFrame, routes: Mapping[str, str] = EVENT_ROUTES) -> DataFrame:
    """Map each message's topic to its destination, dropping messages that have no route."""
    route_map = F.create_map(
        *(F.lit(name) for route in routes.items() for name in route)
    )
    routable = df.filter(F.col("topic").isin(*routes))
    return routable.withColumn("topic", F.try_element_at(route_map, "topic"))


def message_id() -> Column:
    """Return a unique message id that is stable across redeliveries.

    The id is the topic, partition and offset. A message published by one of these jobs keeps the
    id of its source record, so republishing the record is idempotent downstream.
    """
    return F.coalesce("origin", F.concat_ws("-", *POSITION_COLUMNS))


def parse_message_position(
    id_column: Column | str, topic_column: str = "topic"
) -> list[Column]:
    """Parse the id of an external message back into its topic, partition and offset."""
    topic, partition, offset = (
        F.regexp_extract(id_column, _POSITION_PATTERN, i) for i in (1, 2, 3)
    )
    return [
        topic.alias(topic_column),
        partition.try_cast("int").alias("msg_partition"),
        offset.try_cast("long").alias("msg_offset"),
    ]
