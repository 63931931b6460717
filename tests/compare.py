"""Helpers for comparing Spark results with DuckDB results and expected rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = (
    "trip_history",
    "trip_lines",
    "raw_messages",
    "clean_messages",
    "prediction_messages",
    "car_docs",
    "user_docs",
    "prediction_docs",
    "car_doc_writes",
    "saved_searches",
    "geofences",
    "documents",
)


def connect_duckdb(
    data_dir: str, **frames: DataFrame | pa.Table
) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each dataset table and each entry in ``frames``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    for name, frame in frames.items():
        connection.register(name, to_arrow_table(frame))
    return connection


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def to_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in to_arrow_table(result).columns)))


def _sort_rows(rows: list[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
        ]

    return sorted(rows, key=sort_key)


def _values_match(got, expected) -> bool:
    if isinstance(got, float) and isinstance(expected, float):
        both_nan = math.isnan(got) and math.isnan(expected)
        return both_nan or math.isclose(got, expected, rel_tol=1e-9, abs_tol=1e-7)
    return got == expected


def assert_same_rows(
    got: DataFrame | pa.Table | list[tuple], expected: list[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    got = got if isinstance(got, list) else to_rows(got)
    for got_row, expected_row in zip(_sort_rows(got), _sort_rows(expected)):
        assert len(got_row) == len(expected_row) and all(
            map(_values_match, got_row, expected_row)
        ), f"got {got_row}, expected {expected_row} ({len(got)} rows against {len(expected)})"
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result's column names, types and rows match a DuckDB query on the same dataset."""
    got = to_arrow_table(result)
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    schemas = [
        [(f.name, str(f.type)) for f in table.schema] for table in (got, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}, expected {schemas[1]}"
    assert_same_rows(got, to_rows(expected))


def write_csv_files(lines: pa.Table, output_dir: Path) -> str:
    """Reconstruct the source CSV files from a table of ingested lines."""
    output_dir.mkdir(exist_ok=True)
    for row in lines.sort_by("line_no").to_pylist():
        with open(output_dir / row["file_name"], "ab") as file:
            file.write(f"{row['line_text'] or ''}\n".encode())
    return str(output_dir)
