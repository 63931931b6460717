"""Tests for dynamic-schema tables, which add a field for each new key. All messages are synthetic."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructField, StructType, VariantType

from tests.compare import assert_same_rows
from tests.test_streaming import delete_last_commit
from tripwright.operators import fields
from tripwright.sources.tables import KeyedTable
from tripwright.sources.topics import FileTopics
from tripwright.streaming.indexing import run_dynamic_schema_indexing

FIRST_PAYLOADS = [
    '{"a": 1, "later": null}',
    "{}",
    '{"a": " 2.5e1 ", "A": "é"}',
    "[1]",
    '{"b": 1} x',
    None,
]
SECOND_PAYLOADS = [
    '{"a": "text 😀", "later": true, "": 3, " a": "true", "a.b`c": [1], "topic": "t"}',
    '{"a": {"x": 1, "x": 2}, "_id": 7, "event_date": "x", "gone": 1, "gone": null}',
    '{"a": 5, "a": -0.5, "later": 1e999, "A": 123456789012345678901234567890123456789012}',
    '{"ü": "NaN", "zz": "\\u00e9\\n"}',
]


def reference_field_catalog(events: list[tuple]) -> list[tuple]:
    """Compute the expected per-field statistics from distinct ``(arrival_time, payload)`` messages."""
    doc_count, values_by_key = 0, {}
    for arrival_time, payload in events:
        try:
            items = json.loads(payload).items()
        except (AttributeError, TypeError, ValueError):
            continue
        doc_count += 1
        for key, value in items:
            if value is not None:
                decimal_match = re.fullmatch(
                    r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(value)
                )
                number = (
                    float(value)
                    if decimal_match and math.isfinite(float(value))
                    else None
                )
                char_count = (
                    len(value) if isinstance(value, str) and number is None else 0
                )
                values_by_key.setdefault(key, []).append(
                    (arrival_time, number, char_count)
                )
    rows = []
    for key, values in values_by_key.items():
        arrival_times, numbers, char_counts = zip(*values)
        numbers = [number for number in numbers if number is not None]
        stats = (
            len(numbers),
            min(numbers, default=None),
            max(numbers, default=None),
            sum(char_counts),
        )
        rows.append(
            (key, len(values), doc_count - len(values), min(arrival_times), *stats)
        )
    return rows


@given(
    st.sets(st.text() | st.sampled_from(["%", "%25", "_id", "event_date", "A", "a"]))
)
def test_keys_map_to_case_insensitively_unique_columns(keys):
    columns = [fields.column_name(key) for key in keys]
    assert len({name.lower() for name in columns} - {"event_date"}) == len(keys)
    schema = StructType([StructField(name, VariantType()) for name in columns])
    assert fields.field_names(schema) == list(keys)


def test_schema_evolution_preserves_new_keys_and_types_across_restarts(spark, tmp_path):
    source = FileTopics(spark, str(tmp_path / "in")).create()
    rows = []

    def write_batch(payloads: list, offset: int) -> None:
        metadata = {"topic": "cars", "message_ts": datetime(2023, 4, 3 + offset)}
        new_rows = [
            {**metadata, "msg_offset": n, "payload": p}
            for n, p in enumerate(payloads, offset)
        ]
        pq.write_table(
            pa.Table.from_pylist(new_rows + rows[:1]), f"{source.path}/{offset}.parquet"
        )
        rows.extend(new_rows)

    def run_indexing() -> None:
        paths = str(tmp_path), str(tmp_path / "checkpoint")
        run_dynamic_schema_indexing(
            source, *paths, ["cars"], True, 2, 9
        ).awaitTermination()

    write_batch(FIRST_PAYLOADS, 0)
    run_indexing()
    table = KeyedTable(spark, str(tmp_path / "cars"))
    assert fields.field_names(table.schema) == ["a", "A"]
    write_batch(SECOND_PAYLOADS, 10)
    run_indexing()
    delete_last_commit(tmp_path / "checkpoint")
    run_indexing()
    assert len(fields.field_names(table.schema)) == 9
    assert_same_rows(
        table.read().selectExpr("to_json(a)", "isnull(later)", "size(_more)"),
        [
            ("1", True, 0),
            (None, True, 0),
            ('" 2.5e1 "', True, 0),
            ('"text 😀"', False, 0),
        ]
        + [('{"x":2}', True, 0), ("-0.5", False, 0), (None, True, 2)],
    )
    events = [(row["message_ts"], row["payload"]) for row in rows]
    assert_same_rows(fields.list_fields(table.read()), reference_field_catalog(events))
