"""Convert JSON events to documents with a dynamic schema of one column per key.

Each column is a variant, so a field can hold a number in one document and a string or an object in
another. Keys are not always valid column names, and Spark column names are case-insensitive, so all
characters except lowercase letters, digits and non-leading underscores are encoded as ``%xx``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwright.functions import clock, parsing
from tripwright.operators import messages

# Without a limit, a producer that embeds ids in its keys would make the table too wide to read.
# Fields beyond the limit are preserved in the ``_more`` overflow map.
MAX_COLUMNS = 1_000

# Field columns never start with an underscore, so they cannot collide with these names.
METADATA_SCHEMA = (
    "_id string, _version long, _message_ts timestamp_ntz, _more map<string, variant>"
)

_EMPTY_KEY = "%"
_ESCAPE_PATTERN = re.compile(r"[^a-z0-9_]|^_|^(?=(?:event_date|block_no)\Z).")


def column_name(key: str) -> str:
    """Encode a JSON key as a column name. Distinct keys map to distinct names."""
    return (
        _ESCAPE_PATTERN.sub(lambda match: "%" + match[0].encode().hex("%"), key)
        or _EMPTY_KEY
    )


def field_names(schema: StructType) -> list[str]:
    """Return the JSON keys that have a column in ``schema``."""
    columns = (name for name in schema.names if not name.startswith("_"))
    return ["" if name == _EMPTY_KEY else unquote(name) for name in columns]


def to_variant_documents(raw_messages: DataFrame) -> DataFrame:
    """Convert each JSON object to a document with its ``topic`` and all fields in ``_more``."""
    return messages.decode_objects(raw_messages).select(
        "topic",
        messages.message_id().alias("_id"),
        clock.to_epoch_micros("message_ts").alias("_version"),
        F.col("message_ts").alias("_message_ts"),
        F.col("fields").alias("_more"),
    )


def promote_fields_to_columns(
    docs: DataFrame, known_fields: Sequence[str], max_columns: int = MAX_COLUMNS
) -> DataFrame:
    """Promote ``known_fields`` and new fields from ``_more`` to columns. ``docs`` is read twice.

    If the new fields do not all fit within ``max_columns``, the most frequent are promoted.
    """
    keys = docs.select(F.explode(F.map_keys("_more")).alias("key"))
    new_key_counts = (
        keys.filter(~F.col("key").isin(*known_fields)).groupBy("key").count()
    )
    top_new_keys = new_key_counts.orderBy(F.desc("count"), "key").take(
        max(max_columns - len(known_fields), 0)
    )
    promoted_keys = [*known_fields, *(row.key for row in top_new_keys)]
    columns = {column_name(name): F.col("_more")[name] for name in promoted_keys}
    overflow = F.map_filter("_more", lambda key, _: ~key.isin(*promoted_keys))
    return docs.withColumns({**columns, "_more": overflow})


def list_fields(docs: DataFrame) -> DataFrame:
    """Profile each field of a table: document counts, first-seen time and value statistics.

    ``docs`` and ``missing_docs`` count documents with and without a value. ``numbers`` counts the
    finite decimal values, quoted or not, and ``text_chars`` sums the lengths of all other strings.
    """
    column_entries = [
        F.struct(F.lit(name).alias("key"), F.col(column_name(name)).alias("value"))
        for name in field_names(docs.schema)
    ]
    is_text = F.isnull("number") & (F.schema_of_variant("value") == "STRING")
    return (
        docs.select(
            "_message_ts",
            F.inline(F.concat(F.map_entries("_more"), F.array(*column_entries))),
        )
        .filter(F.isnotnull("value"))
        .withColumn("text", F.col("value").cast("string"))
        .withColumn("number", parsing.number("text"))
        .groupBy(F.col("key").alias("field_name"))
        .agg(
            F.count("*").alias("docs"),
            (docs.agg(F.count("*")).scalar() - F.count("*")).alias("missing_docs"),
            F.min("_message_ts").alias("first_seen"),
            F.count("number").alias("numbers"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.sum(F.when(is_text, F.length("text")).otherwise(0)).alias("text_chars"),
        )
    )
