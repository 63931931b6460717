"""Build and upsert documents: records with two geo points, keyed by id and replaced in full."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tripwright import schemas
from tripwright.functions import geo, parsing
from tripwright.operators.messages import message_id

_TEXT_PARSERS = {
    DoubleType(): parsing.number,
    FloatType(): parsing.number,
    IntegerType(): parsing.whole_number,
    TimestampNTZType(): parsing.event_time,
}


def assign_document_ids(messages: DataFrame) -> DataFrame:
    """Add ``doc_id``. Redeliveries share an id; identical payloads at different offsets do not."""
    return messages.withColumn("doc_id", message_id())


def document_type(index_name: Column | str) -> Column:
    """Derive the document type from an index name by dropping its last character (the plural s)."""
    return F.left(index_name, F.length(index_name) - 1)


def _location_columns() -> list[Column]:
    return [
        geo.point(
            parsing.number(f"{prefix}_latitude"), parsing.number(f"{prefix}_longitude")
        ).alias(name)
        for prefix, name in zip(("pickup", "dropoff"), schemas.GEO_FIELDS)
    ]


def event_documents(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert decoded events to documents, ``keep`` columns first. Ranges are not checked."""
    return decoded.select(
        *keep,
        *_location_columns(),
        parsing.number("trip_distance").alias("trip_distance"),
        parsing.event_time("timestamp").alias("event_time"),
    )


def prediction_documents(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert decoded predictions to documents, ``keep`` columns first. Ranges are not checked."""
    return decoded.select(
        *keep,
        *_location_columns(),
        parsing.number("prediction_mins").alias("predicted_timedelta"),
        parsing.whole_number("pick_up_hour").alias("@hour"),
    )


def conform_documents(documents: DataFrame, schema: StructType) -> DataFrame:
    """Cast documents to ``schema``, adding missing columns as null and preserving extra ones."""
    source_types = {field.name: field.dataType for field in documents.schema}

    def conform_column(name: str, target_type: DataType) -> Column:
        if name not in source_types:
            return F.lit(None).cast(target_type)
        if source_types[name] == StringType() and target_type in _TEXT_PARSERS:
            return _TEXT_PARSERS[target_type](name).cast(target_type)
        return F.col(name).try_cast(target_type)

    return documents.withColumns(
        {f.name: conform_column(f.name, f.dataType) for f in schema}
    )


def flatten_points(*fields: str) -> list[Column]:
    """Flatten the given geo point fields (both by default) into columns such as ``pick_lat``."""
    return [
        F.col(f"{field}.{axis}").alias(f"{field.removesuffix('_location')}_{axis}")
        for field in fields or schemas.GEO_FIELDS
        for axis in ("lat", "lon")
    ]


def has_valid_or_missing_points() -> Column:
    """Return whether each geo point of a document is valid or has both coordinates null."""

    def is_valid_or_missing(field: str) -> Column:
        lat, lon = geo.lat_lon(field)
        return F.coalesce(geo.is_valid_point(lat, lon), lat.isNull() & lon.isNull())

    return reduce(Column.__and__, map(is_valid_or_missing, schemas.GEO_FIELDS))


def filter_valid_location(
    documents: DataFrame, field: str = "pick_location"
) -> DataFrame:
    """Keep the documents whose point in ``field`` is valid."""
    return documents.filter(geo.is_valid_point(*geo.lat_lon(field)))


def filter_valid_pickup_and_time(documents: DataFrame) -> DataFrame:
    """Keep the documents that have a valid pickup and an event time."""
    return filter_valid_location(documents).filter(F.col("event_time").isNotNull())


def union_indexes(indexes: Mapping[str, DataFrame]) -> DataFrame:
    """Union the indexes, tagging rows with ``index_name`` and filling missing columns with null."""
    tagged_dfs = (
        df.select(F.lit(name).alias("index_name"), "*") for name, df in indexes.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def explode_valid_points(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``keep``, ``geo_field``, ``lat`` and ``lon`` for each valid point of a document."""
    points = (
        F.struct(F.lit(field).alias("geo_field"), f"{field}.lat", f"{field}.lon")
        for field in schemas.GEO_FIELDS
    )
    return documents.select(*keep, F.inline(F.array(*points))).filter(
        geo.is_valid_point("lat", "lon")
    )


def _latest_by_version(columns: Sequence[str], version_col: str) -> Column:
    # Wrap the version in a struct so max_by treats null as the oldest instead of skipping the row.
    return F.max_by(F.struct(*columns), F.struct(version_col)).alias("newest")


def get_latest_versions(
    df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate to the latest version per key, pre-aggregating hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(_latest_by_version(value_cols, version_col))
    return latest.select(*key_cols, "newest.*").select(*df.columns)


def apply_changes(
    stored: DataFrame,
    changes: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
    in_order: bool = False,
) -> DataFrame:
    """Return the current rows of a keyed table with pending ``changes`` applied (merge-on-read).

    Only the changes are aggregated. Stored rows are anti-joined against the changed keys, so
    filters on the result still push down to their scan and never return a superseded row. Set
    ``in_order`` when no change is older than its stored row to skip the reverse anti join.
    """
    changes = get_latest_versions(
        changes.select(*stored.columns), key_cols, version_col
    )

    def drop_superseded(df: DataFrame, other: DataFrame, operator: str) -> DataFrame:
        other = other.selectExpr(
            *(f"{name} AS _rival_{name}" for name in (*key_cols, version_col))
        )
        same_key = " AND ".join(f"{name} = _rival_{name}" for name in key_cols)
        is_superseded = f"coalesce(_rival_{version_col} {operator} {version_col}, {version_col} IS NULL)"
        return df.join(other, F.expr(f"{same_key} AND {is_superseded}"), "anti")

    if not in_order:
        current_changes = drop_superseded(
            changes, stored.filter(F.col(version_col).isNotNull()), ">"
        )
        return drop_superseded(stored, changes, ">=").unionByName(current_changes)
    return (
        stored.join(changes, list(key_cols), "anti")
        .select(*stored.columns)
        .unionByName(changes)
    )


def merge_writes(
    stored: DataFrame, writes: DataFrame, version_col: str = "write_seq"
) -> DataFrame:
    """Upsert full-document writes into the stored documents by ``doc_id``.

    The highest version is kept, and any write replaces a stored document with a null version. The
    result includes each id's distinct ``writes`` count and ``outcome``: kept, replaced or inserted.
    """
    value_cols = [name for name in writes.columns if name != "doc_id"]
    stored = conform_documents(stored, writes.schema).select(
        "doc_id", F.struct(*value_cols).alias("stored")
    )
    latest_writes = writes.groupBy("doc_id").agg(
        _latest_by_version(value_cols, version_col),
        F.count_distinct(version_col).alias("writes"),
    )
    keep_stored = F.isnull("newest") | (
        F.col(f"stored.{version_col}") > F.col(f"newest.{version_col}")
    )
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(keep_stored, "kept")
        .otherwise("replaced")
    )
    merged = stored.join(latest_writes, "doc_id", "full").withColumn(
        "winner", F.when(keep_stored, F.col("stored")).otherwise(F.col("newest"))
    )
    return merged.select(
        "doc_id",
        "winner.*",
        F.coalesce("writes", F.lit(0)).alias("writes"),
        outcome.alias("outcome"),
    )
