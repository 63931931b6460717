"""Streaming jobs that load topics and document writes into keyed document tables.

Each job compacts its tables every ``compact_every`` batches. Set it to 0 to only append, which
suits large tables that are compacted by a separate job.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripwright import schemas
from tripwright.functions import clock
from tripwright.operators import documents, fields, messages
from tripwright.scratch import materialize
from tripwright.session import default_settings
from tripwright.sources import indexes
from tripwright.sources.tables import KeyedTable, TableLayout
from tripwright.sources.topics import Topics
from tripwright.streaming import runner

# Ten minutes at the default trigger interval.
COMPACT_EVERY = 300


def _start_indexing_query(
    source: Topics,
    topics: Sequence[str],
    payload_fields: Sequence[str],
    to_documents: Callable[[DataFrame, Sequence[str]], DataFrame],
    root: str,
    checkpoint: str,
    catch_up: bool,
    compact_every: int,
) -> StreamingQuery:
    tables = {
        topic: indexes.ensure_table(source.spark, root, topic) for topic in topics
    }
    decoded = (
        messages.decode_messages(source.read(topics, streaming=True), payload_fields)
        .filter(~F.col("malformed"))
        .transform(documents.assign_document_ids)
        .withColumn("version", clock.to_epoch_micros("message_ts"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        indexes.write_by_topic(
            batch if len(tables) == 1 else materialize(batch), tables
        )
        for table in tables.values():
            runner.compact_on_schedule(table, batch_id, compact_every)

    return runner.for_each_batch(
        to_documents(decoded, ["topic", "doc_id", "version"]),
        write_batch,
        checkpoint,
        catch_up,
    )


def run_stream_indexing(
    source: Topics,
    root: str,
    checkpoint: str,
    topics: Sequence[str] = schemas.EVENT_INDEXES,
    catch_up: bool = False,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Index cleaned events as documents, in one table per topic under ``root``.

    Document IDs are derived from their messages, so a replay overwrites only the same documents.
    """
    payload_fields = schemas.EVENT_FIELDS
    to_documents = documents.event_documents
    return _start_indexing_query(
        source,
        topics,
        payload_fields,
        to_documents,
        root,
        checkpoint,
        catch_up,
        compact_every,
    )


def run_prediction_indexing(
    source: Topics,
    root: str,
    checkpoint: str,
    catch_up: bool = False,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Index published predictions as documents in the predictions table under ``root``."""
    topics = [schemas.PREDICTION_INDEX]
    payload_fields = schemas.PREDICTION_FIELDS
    to_documents = documents.prediction_documents
    return _start_indexing_query(
        source,
        topics,
        payload_fields,
        to_documents,
        root,
        checkpoint,
        catch_up,
        compact_every,
    )


def run_dynamic_schema_indexing(
    source: Topics,
    root: str,
    checkpoint: str,
    topics: Sequence[str] = schemas.RAW_TOPICS,
    catch_up: bool = False,
    compact_every: int = COMPACT_EVERY,
    max_columns: int = fields.MAX_COLUMNS,
) -> StreamingQuery:
    """Index full JSON objects in one table per topic, evolving the schema as new keys appear.

    No predefined schema, validation or geofencing is applied. Messages that are not JSON objects
    are skipped without failing the batch.
    """
    spark = source.spark
    layout = TableLayout(["_id"], "_version", "_message_ts", order=["_message_ts"])
    schema = StructType.fromDDL(fields.METADATA_SCHEMA)
    tables = {
        name: KeyedTable(spark, f"{root}/{name}", layout).ensure(schema)
        for name in topics
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        docs = materialize(fields.to_variant_documents(batch))
        for topic, table in tables.items():
            topic_docs = docs.filter(F.col("topic") == topic)
            known_fields = fields.field_names(table.schema)
            table.upsert(
                fields.promote_fields_to_columns(
                    topic_docs.drop("topic"), known_fields, max_columns
                )
            )
            runner.compact_on_schedule(table, batch_id, compact_every)

    stream = source.read(topics, streaming=True)
    with default_settings(spark, messages.LENIENT_JSON_CONF):
        return runner.for_each_batch(stream, write_batch, checkpoint, catch_up)


def run_document_upserts(
    writes: DataFrame,
    path: str,
    checkpoint: str,
    version: str = "write_seq",
    catch_up: bool = False,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Upsert a stream of full documents, keeping the highest ``version`` in any arrival order."""
    table = indexes.open_document_table(writes.sparkSession, path, version).ensure(
        writes.schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        indexes.upsert_documents(batch, table)
        runner.compact_on_schedule(table, batch_id, compact_every)

    return runner.for_each_batch(writes, write_batch, checkpoint, catch_up)
