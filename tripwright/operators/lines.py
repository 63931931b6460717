"""Line parsing for source CSV files, which have a header and no quoting or escaped commas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import parsing
from tripwright.operators.hints import with_columns_no_pushdown

# ``folder`` is the file's URI without the file name, or empty for captured lines.
LINE_KEY = ("folder", "file_name", "line_no")
LINE_KINDS = ("header", "empty", "long", "short", "full")
RECORD_KINDS = ("short", "full")

# Columns serialized as JSON strings in events. The others are JSON numbers.
_QUOTED_IN_EVENTS = (
    "vendor_id",
    *schemas.TIME_COLUMNS,
    "store_and_fwd_flag",
    "payment_type",
)
_INTEGER_COLUMNS = ("passenger_count", "rate_code")


def classify_lines(
    lines: DataFrame, columns: Sequence[str] = schemas.TRIP_COLUMNS
) -> DataFrame:
    """Add each line's ``fields`` and its ``kind``, the first of ``LINE_KINDS`` that applies."""
    text = F.col("line_text")
    content = F.left(text, F.length(text) - text.endswith("\r").cast("int"))
    # Limit the split to one field more than a full record, regardless of line length.
    split = with_columns_no_pushdown(
        lines, {"fields": F.split(content, ",", len(columns) + 1)}
    )
    field_count = F.size("fields")
    kind = (
        F.when((F.col("line_no") == 1) | text.startswith(f"{columns[0]},"), "header")
        .when(text.isNull() | text.isin("", "\r"), "empty")
        .when(field_count > len(columns), "long")
        .when(field_count < len(columns), "short")
        .otherwise("full")
    )
    return split.withColumn("kind", kind)


def field(position: int) -> Column:
    """Return one field of a classified line, or null if it is empty or missing."""
    return F.expr(f"nullif(get(fields, {position}), '')")


def parse_line_records(
    lines: DataFrame, columns: Sequence[str] = schemas.TRIP_COLUMNS
) -> DataFrame:
    """Split lines into string columns. Null-pad short lines; skip header, empty and long lines."""
    records = classify_lines(lines, columns).filter(F.col("kind").isin(*RECORD_KINDS))
    values = (field(position).alias(name) for position, name in enumerate(columns))
    return records.select(*LINE_KEY, "read_at", *values)


def filter_overlong_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that have too many fields to be parsed as a trip."""
    return classify_lines(lines).filter(F.col("kind") == "long").select(*lines.columns)


def cast_records(
    records: DataFrame, columns: Sequence[str] = schemas.TRIP_COLUMNS
) -> DataFrame:
    """Cast the given trip columns to their schema types. Unparseable values become null."""
    return records.withColumns(
        {name: parsing.parse_trip_field(name) for name in columns}
    )


def cast_to_event_types(records: DataFrame) -> DataFrame:
    """Cast the trip columns to the JSON types used in raw events."""
    values = {
        name: parsing.number(name)
        for name in schemas.TRIP_COLUMNS
        if name not in _QUOTED_IN_EVENTS
    }
    # A source value of ``2`` must not be serialized as ``2.0``, which is no longer an integer.
    for name in _INTEGER_COLUMNS:
        integer_value = parsing.whole_number(name).cast("variant")
        values[name] = F.coalesce(integer_value, values[name].cast("variant"))
    return records.withColumns(values)


def format_line_id() -> Column:
    """Build a line id from the full file URI and the line number."""
    return F.concat_ws(":", F.concat_ws("", "folder", "file_name"), "line_no")


def parse_line_id(line_id: Column | str) -> list[Column]:
    """Parse a line id into ``file_name`` and ``line_no``."""
    return [
        F.regexp_replace(line_id, r"(?s)^[a-z][a-z\d+.-]*:/(.*/)?|:-?\d+\z", "").alias(
            "file_name"
        ),
        F.substring_index(line_id, ":", -1).try_cast("long").alias("line_no"),
    ]
