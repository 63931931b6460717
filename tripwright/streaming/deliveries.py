"""Exact deduplication of redelivered messages, with no time limit.

A message ID ends in a sequence number: a partition offset or a line number in a file. The numbers
seen for each ID prefix (``series``) are tracked as one bit each, in Spark's 32,768-bit bitmaps.
A billion messages take 125 MB before compression, so state never needs to be evicted.

Only the message IDs of a batch are aggregated. The few duplicate IDs are then joined back, so
payloads are neither shuffled nor serialized to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright.operators.hints import broadcast_if_small
from tripwright.operators.messages import message_id
from tripwright.scratch import materialize_with_count
from tripwright.sources.tables import KeyedTable
from tripwright.streaming import runner

LEDGER_DIR = "delivered"

_BLOCK_BITS = 15
_TRAILING_NUMBER_PATTERN = r"(0|[1-9]\d{0,17})\z"

# Bitmaps are sorted by hash shard in storage, so a batch can look up only the ones it needs.
_NUM_SHARDS = 1 << 16
_NARROW_ROWS_PER_BITMAP = 100

_LEDGER_KEY = ["shelf", "series", "block"]
_LEDGER_SCHEMA = "shelf int, series string, block long, seen binary"


def for_each_deduplicated_batch(
    messages: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Call ``handler`` on each micro-batch of a message stream, with duplicates removed.

    Messages are marked as seen only after ``handler`` returns. After a restart, it receives the
    same rows with the same batch ID, or no rows if it had already finished processing them.
    """
    ledger = runner.open_result_table(
        messages.sparkSession,
        f"{checkpoint}/{LEDGER_DIR}",
        _LEDGER_SCHEMA,
        _LEDGER_KEY,
        checkpoint,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        keyed_batch = _with_place(batch)
        id_counts = keyed_batch.groupBy(*_LEDGER_KEY, "bit").agg(
            F.min("row").alias("first_row"), F.count("*").alias("copies")
        )
        bitmaps = keyed_batch.groupBy(*_LEDGER_KEY).agg(
            F.bitmap_construct_agg("bit").alias("seen")
        )
        if not ledger.is_blank():
            stored_bitmaps, bitmap_count = _load_bitmaps(ledger, keyed_batch)
            lookup = broadcast_if_small(
                stored_bitmaps, bitmap_count * _NARROW_ROWS_PER_BITMAP
            )
            first_row = F.when(
                ~_is_bit_set(F.col("seen"), F.col("bit")), F.col("first_row")
            )
            id_counts = id_counts.join(lookup, _LEDGER_KEY, "left").withColumn(
                "first_row", first_row
            )
            grouped_bitmaps = bitmaps.unionByName(stored_bitmaps).groupBy(*_LEDGER_KEY)
            bitmaps = grouped_bitmaps.agg(F.bitmap_or_agg("seen").alias("seen"))
        duplicates = id_counts.filter(
            (F.col("copies") > 1) | F.isnull("first_row")
        ).drop("seen")
        duplicates = broadcast_if_small(*materialize_with_count(duplicates))
        flagged = keyed_batch.join(duplicates, [*_LEDGER_KEY, "bit"], "left")
        deduplicated = flagged.filter(
            F.isnull("copies") | (F.col("row") == F.col("first_row"))
        )
        handler(deduplicated.select(*batch.columns), batch_id)
        runner.upsert_batch(ledger, bitmaps, batch_id)

    return runner.for_each_batch(messages, process_batch, checkpoint, catch_up)


def _with_place(batch: DataFrame) -> DataFrame:
    """Add each message's bitmap key, bit position and a ``row`` ID that is stable across scans."""
    qualified_id = F.concat_ws(":", F.length("topic"), "topic", message_id())
    digits = F.regexp_extract(qualified_id, _TRAILING_NUMBER_PATTERN, 1)
    sequence_number = F.coalesce(digits.try_cast("long"), F.lit(-1))
    return batch.withColumns(
        {
            "row": F.monotonically_increasing_id(),
            "series": F.left(qualified_id, F.length(qualified_id) - F.length(digits)),
            "block": F.shiftright(sequence_number, _BLOCK_BITS),
            "bit": sequence_number.bitwiseAND(2**_BLOCK_BITS - 1),
        }
    ).withColumn("shelf", F.pmod(F.hash("series", "block"), F.lit(_NUM_SHARDS)))


def _load_bitmaps(ledger: KeyedTable, keyed_batch: DataFrame) -> tuple[DataFrame, int]:
    shards = [row.shelf for row in keyed_batch.select("shelf").distinct().collect()]
    stored = ledger.read().filter(runner.around(shards, 0, F.col("shelf").between))
    matched = stored.join(
        keyed_batch.select(*_LEDGER_KEY).distinct(), _LEDGER_KEY, "semi"
    )
    return materialize_with_count(matched.select(*_LEDGER_KEY, "seen"))


def _is_bit_set(bitmap: Column, bit: Column) -> Column:
    byte = F.substring(bitmap, F.shiftright(bit, 3).cast("int") + 1, 1)
    value = F.coalesce(F.conv(F.hex(byte), 16, 10).cast("int"), F.lit(0))
    return F.getbit(value, (bit % 8).cast("int")) == 1
