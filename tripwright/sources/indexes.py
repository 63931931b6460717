"""Document indexes: one keyed table per topic, under a common root directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tripwright import schemas
from tripwright.functions import clock, parsing
from tripwright.operators import documents as document_ops
from tripwright.sources.tables import KeyedTable, TableLayout

_METADATA_FIELDS = (
    StructField("doc_id", StringType()),
    StructField("version", LongType()),
    StructField("doc_type", StringType()),
)


def open_document_table(
    spark: SparkSession, path: str, version_col: str = "version"
) -> KeyedTable:
    """Open a document table, partitioned by day and pickup location to match search filters."""
    return KeyedTable(
        spark, path, TableLayout(["doc_id"], version_col, "event_time", "pick_location")
    )


def get_index_schema(index_name: str) -> StructType:
    """Return the storage schema of an index."""
    if index_name not in schemas.DECLARED_FIELDS:
        raise ValueError(f"no fields are declared for the index {index_name!r}")
    undeclared_fields = schemas.UNDECLARED_FIELDS.get(index_name, ())
    return StructType(
        [*_METADATA_FIELDS, *schemas.DECLARED_FIELDS[index_name], *undeclared_fields]
    )


def ensure_table(
    spark: SparkSession, root: str, index_name: str, reset: bool = False
) -> KeyedTable:
    """Create an index from its declared schema if it does not exist, or if ``reset`` is set."""
    return open_document_table(spark, f"{root}/{index_name}").ensure(
        get_index_schema(index_name), reset
    )


def upsert_documents(documents: DataFrame, table: KeyedTable) -> None:
    """Upsert documents by id, cast to the table's types. A newer version replaces the whole document.

    New fields are added to the table schema and read as null in older documents.
    """
    table.upsert(document_ops.conform_documents(documents, table.schema))


def write_by_topic(documents: DataFrame, tables: dict[str, KeyedTable]) -> None:
    """Upsert each document into the table for its ``topic``."""
    typed_df = documents.withColumn("doc_type", document_ops.document_type("topic"))
    for topic, table in tables.items():
        upsert_documents(typed_df.filter(F.col("topic") == topic).drop("topic"), table)


def read_documents(
    spark: SparkSession, path: str, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Read the current documents from a keyed table or a plain Parquet table.

    ``start`` (inclusive) and ``end`` (exclusive) filter the documents by event time.
    """
    if (table := KeyedTable(spark, path)).exists():
        return table.read(start, end)
    return spark.read.parquet(path).filter(
        clock.is_in_time_range("event_time", start, end)
    )


def scan_documents(
    spark: SparkSession, root: str, index_names: Sequence[str]
) -> DataFrame:
    """Return all current documents in the given indexes, including uncompacted writes."""
    index_dfs = {name: read_documents(spark, f"{root}/{name}") for name in index_names}
    return document_ops.union_indexes(index_dfs)


def merge_into(
    table: KeyedTable, stored_df: DataFrame, updates_df: DataFrame
) -> KeyedTable:
    """Merge ``updates_df`` into ``stored_df`` and overwrite the table with the result.

    ``stored_df`` may be read from the table itself. The merge is atomic and idempotent.
    """
    return table.replace(
        document_ops.merge_writes(stored_df, updates_df, table.layout.version)
    )


def reindex_predictions(
    source_df: DataFrame, target: KeyedTable, quarantine: KeyedTable
) -> None:
    """Rebuild ``target`` from stored predictions, using their declared column names and types.

    Documents with an invalid geo point go to ``quarantine``. Both tables are fully overwritten.
    """
    hour_col = "@hour" if "@hour" in source_df.columns else "at_hour"
    renamed_df = source_df.select(
        "doc_id",
        *schemas.GEO_FIELDS,
        parsing.finite_or_null(F.col("predicted_timedelta").cast("float")).alias(
            "prediction_mins"
        ),
        F.col(hour_col).alias("pick_up_hour"),
    )
    declared_fields = schemas.DECLARED_FIELDS[schemas.PREDICTION_INDEX]
    documents = document_ops.conform_documents(renamed_df, declared_fields).withColumn(
        target.layout.version, F.lit(None).cast("long")
    )
    quarantine.replace(documents.filter(~document_ops.has_valid_or_missing_points()))
    target.replace(documents.filter(document_ops.has_valid_or_missing_points()))
