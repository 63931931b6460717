"""Read and write trip CSV files, and load them into the typed history table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwright import schemas
from tripwright.functions import clock
from tripwright.operators import lines as line_ops
from tripwright.operators.hints import ROW_BITS, broadcast_if_small
from tripwright.scratch import materialize_with_count
from tripwright.session import CODEGEN_SETTINGS, default_settings, pin_file_splits
from tripwright.sources.folders import Folder, create_file_stream_reader, to_stream_path

# CSV dialect of history files: a header row, with quotes escaped by doubling inside quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Archives may have line breaks in quoted fields. Such files are not splittable, so cap their size.
ARCHIVE_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": "1000000"}

# An archive written by a stream has one subdirectory per micro-batch.
ARCHIVE_BATCH_PREFIX = "batch="

# Bits of a loaded trip's id reserved for the row within its task and the task within its load.
_ROW_BITS, _TASK_BITS = 26, 20


class LineSource(Protocol):
    """A source of input file lines, as ``schemas.TRIP_LINE_SCHEMA`` rows plus a ``folder`` column."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Return all currently available lines."""

    def stream(self) -> DataFrame:
        """Stream files as they arrive. Pass each micro-batch through :meth:`lines`."""

    def lines(self, batch_df: DataFrame) -> DataFrame:
        """Return the lines of one micro-batch."""


@dataclass(frozen=True)
class CsvFolder:
    """A landing directory for CSV files. Large files are split across tasks."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        # Line numbering first counts the lines per split, so both scans must use the same splits.
        pin_file_splits(self.spark)
        return self.lines(
            self._with_place(self.spark.read.text(self.path, lineSep="\n"))
        )

    def stream(self) -> DataFrame:
        reader = create_file_stream_reader(self.spark, self.files_per_batch)
        return self._with_place(
            reader.text(to_stream_path(self.spark, self.path), lineSep="\n")
        )

    def lines(self, batch_df: DataFrame) -> DataFrame:
        return self._numbered(
            batch_df.withColumn("row", F.monotonically_increasing_id())
        )

    @staticmethod
    def _with_place(text_df: DataFrame) -> DataFrame:
        escaped_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
        return text_df.select(
            F.regexp_replace("_metadata.file_path", r"[^/]*\z", "").alias("folder"),
            F.url_decode(escaped_name).alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            clock.to_utc_ntz(F.current_timestamp()).alias("read_at"),
            F.col("value").alias("line_text"),
        )

    @staticmethod
    def _numbered(rows: DataFrame) -> DataFrame:
        """Assign per-file line numbers, offsetting each split by the line count of earlier splits."""
        split_key = ["folder", "file_name", "split"]
        file_window = Window.partitionBy(*split_key[:-1]).orderBy("split")
        offsets_df = (
            rows.groupBy(*split_key)
            .agg(F.count("*").alias("rows"), F.max("row").alias("last_row"))
            .select(
                *split_key,
                (F.sum("rows").over(file_window) - F.col("last_row")).alias("shift"),
            )
        )
        joined_df = rows.join(
            broadcast_if_small(*materialize_with_count(offsets_df)), split_key
        )
        line_no = (F.col("row") + F.col("shift")).alias("line_no")
        return joined_df.select("folder", "file_name", line_no, "read_at", "line_text")


@dataclass(frozen=True)
class LineTable:
    """A Parquet table of lines captured from input files."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self.lines(
            self.spark.read.schema(schemas.TRIP_LINE_SCHEMA).parquet(self.path)
        )

    def stream(self) -> DataFrame:
        reader = create_file_stream_reader(self.spark, self.files_per_batch).schema(
            schemas.TRIP_LINE_SCHEMA
        )
        return reader.parquet(to_stream_path(self.spark, self.path))

    def lines(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(F.lit("").alias("folder"), "*")


def write_archive(trips: DataFrame, path: str) -> None:
    """Write the 18 trip columns unchanged to a new directory, as CSV files with headers."""
    trips.select(*schemas.TRIP_COLUMNS).write.options(**ARCHIVE_OPTIONS).csv(path)


def read_trips_csv(spark: SparkSession, path: str, archive: bool = False) -> DataFrame:
    """Read CSV files with headers into the 18 trip columns, by position and as strings.

    Input files have one record per line and are split across tasks. ``archive`` files are read in
    multiline mode, without splitting. Archives written by a stream are detected automatically.
    """
    reader = spark.read.schema(schemas.RAW_TRIP_SCHEMA).options(**CSV_OPTIONS)
    if archive or Folder(spark, path).names(ARCHIVE_BATCH_PREFIX):
        reader = reader.options(multiLine=True, lineSep="\n", recursiveFileLookup=True)
    return reader.csv(path)


def read_csv_tolerant(
    spark: SparkSession, path: str, columns: Sequence[str] = schemas.TRIP_COLUMNS
) -> DataFrame:
    """Read malformed, unquoted CSV files, padding short lines and skipping overlong ones."""
    return line_ops.parse_line_records(CsvFolder(spark, path).read(), columns)


def read_history(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Read history as ``trip_id`` and the 18 trip columns, from ``csv`` or ``parquet`` files.

    Parquet input may have string columns or be a typed table from :func:`load_trip_files`. The
    typed table is cheapest: it needs no parsing, and the geofence filter is pushed down to the scan.

    A CSV record's id encodes its split number and row index. It is unique, needs no shuffle and is
    stable within a session. Load the files into a table to get persistent ids.
    """
    if file_format == "csv":
        pin_file_splits(spark)
        trip_id = F.monotonically_increasing_id().alias("trip_id")
        return read_trips_csv(spark, path).select(trip_id, "*")
    if file_format != "parquet":
        raise ValueError(f"history is read from csv or parquet, not {file_format!r}")
    return spark.read.parquet(path).select("trip_id", *schemas.TRIP_COLUMNS)


def _with_trip_ids(trips: DataFrame, table_dir: Folder) -> DataFrame:
    """Add a ``trip_id`` that is unique across the table, built from the load, task and row index."""
    load_id = (table_dir / "_loads").claim_number()
    task_id = F.spark_partition_id().cast("long")
    row_index = F.col("trip_id").bitwiseAND(2**ROW_BITS - 1)
    trip_id = F.shiftleft(task_id + (load_id << _TASK_BITS), _ROW_BITS) + row_index
    is_in_range = (task_id < 1 << _TASK_BITS) & (row_index < 1 << _ROW_BITS)
    overflow_error = F.raise_error(
        "too many splits, or rows in one; load fewer files at a time"
    )
    numbered_df = trips.withColumn("trip_id", F.monotonically_increasing_id())
    return numbered_df.withColumn(
        "trip_id", F.when(is_in_range, trip_id).otherwise(overflow_error)
    )


def _append_new_lines(
    rows: DataFrame, table_dir: Folder, partition_cols: Sequence[str] = ()
) -> DataFrame:
    reader = table_dir.spark.read.schema(rows.schema)
    new_df = rows
    if table_dir.names("[!_.]"):
        incoming_files_df = (
            rows.select("folder", "file_name", *partition_cols)
            .distinct()
            .alias("arriving")
        )
        join_conditions = [
            F.col(f"stored.{name}").eqNullSafe(F.col(f"arriving.{name}"))
            for name in incoming_files_df.columns
        ]
        loaded_df = (
            reader.parquet(table_dir.path)
            .alias("stored")
            .join(incoming_files_df, join_conditions, "semi")
        )
        new_df = rows.join(
            loaded_df.select(*line_ops.LINE_KEY), list(line_ops.LINE_KEY), "anti"
        )
    # Rebalance to avoid small files and to split skewed date partitions.
    rebalanced_df = new_df.hint("rebalance", *partition_cols)
    rebalanced_df.write.mode("append").partitionBy(*partition_cols).parquet(
        table_dir.path
    )
    return reader.parquet(table_dir.path)


def load_trip_files(
    source: LineSource, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load input files into a typed table partitioned by ``pickup_date``, and return that table.

    Overlong lines go to the table at ``quarantine_path``. Lines are keyed by full file path and
    line number, and those already loaded are skipped. Reloading a file is therefore idempotent and
    completes a partial load, while a file with the same name in another directory counts as new.
    """
    lines = source.read()
    trips = line_ops.cast_records(line_ops.parse_line_records(lines)).drop("read_at")
    trips = _with_trip_ids(trips, Folder(source.spark, table_path))
    dated_df = trips.withColumn("pickup_date", F.col("pickup_datetime").cast("date"))
    _append_new_lines(
        line_ops.filter_overlong_lines(lines), Folder(source.spark, quarantine_path)
    )
    with default_settings(source.spark, CODEGEN_SETTINGS):
        return _append_new_lines(
            dated_df, Folder(source.spark, table_path), ["pickup_date"]
        )
