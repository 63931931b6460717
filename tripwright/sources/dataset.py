"""Readers for a dataset directory containing one Parquet file or subdirectory per table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripwright import schemas
from tripwright.operators.cleaning import clean_trips
from tripwright.sources.folders import Folder, create_file_stream_reader, to_stream_path
from tripwright.sources.indexes import read_documents
from tripwright.sources.topics import FileTopics
from tripwright.sources.trip_files import CsvFolder, LineSource, LineTable, read_history

INDEX_TABLES = {
    schemas.CAR_INDEX: "car_docs",
    schemas.USER_INDEX: "user_docs",
    schemas.PREDICTION_INDEX: "prediction_docs",
}


def read_table_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, including both existing and newly added files."""
    reader = create_file_stream_reader(spark, files_per_batch).schema(
        spark.read.parquet(path).schema
    )
    return reader.parquet(to_stream_path(spark, path))


@dataclass(frozen=True)
class Dataset:
    """The tables under ``folder``, each stored as ``<name>.parquet``.

    The trip history and incoming trip lines may instead be directories of CSV files with headers,
    named ``trip_history.csv`` and ``trip_lines.csv``. A document table may be a keyed table.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str, file_format: str = "parquet") -> str:
        return f"{self.folder.rstrip('/')}/{name}.{file_format}"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return read_table_stream(self.spark, self.path(name))

    def topics(self, name: str) -> FileTopics:
        """Open a table of captured messages as a topic source."""
        return FileTopics(self.spark, self.path(name))

    def history(self) -> DataFrame:
        """Return the raw historical trips."""
        file_format = self._format_of("trip_history")
        return read_history(
            self.spark, self.path("trip_history", file_format), file_format
        )

    def clean_trips(self) -> DataFrame:
        """Return the cleaned historical trips."""
        return clean_trips(self.history())

    def trip_lines(self) -> LineSource:
        """Return a line source for the incoming trip files."""
        file_format = self._format_of("trip_lines")
        source_cls = CsvFolder if file_format == "csv" else LineTable
        return source_cls(self.spark, self.path("trip_lines", file_format))

    def index(self, name: str) -> DataFrame:
        """Return the current documents in an index."""
        return read_documents(self.spark, self.path(INDEX_TABLES[name]))

    def indexes(self, *names: str) -> dict[str, DataFrame]:
        """Return the named indexes, or all indexes if no names are given."""
        return {name: self.index(name) for name in names or INDEX_TABLES}

    def _format_of(self, name: str) -> str:
        return (
            "csv" if Folder(self.spark, self.path(name, "csv")).exists() else "parquet"
        )
