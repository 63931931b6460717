"""Deterministic surrogate keys for rows with no natural key, independent of file layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.operators.hints import broadcast_if_small
from tripwright.operators.ordered import with_running_aggregate
from tripwright.scratch import materialize_with_count

ROW_ID_COLUMNS = ("content_hash", "copy_no")

# A row's duplicates are numbered across 1,024 tasks, each covering this range of a 64-bit hash.
_HASHES_PER_TASK = 2**54


def with_row_id(
    df: DataFrame, columns: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a hash of ``columns`` and a zero-based sequence number among rows with the same hash.

    The composite key is unique, and the set of keys is independent of row order and partitioning.
    ``tiebreakers`` only decide which duplicate gets which number. Apart from the hashes, only
    duplicate rows are shuffled. ``df`` is scanned several times.
    """
    hash_col, seq_col = ROW_ID_COLUMNS
    hashed = df.withColumn(hash_col, F.xxhash64(*columns))
    dup_keys = hashed.groupBy(hash_col).count().filter("count > 1").select(hash_col)
    dup_keys = broadcast_if_small(*materialize_with_count(dup_keys))
    dup_rows = with_running_aggregate(
        hashed.join(dup_keys, hash_col, "semi"),
        seq_col,
        F.sum,
        F.lit(1).cast("long"),
        keys=[hash_col],
        position=F.xxhash64(*tiebreakers),
        block_width=_HASHES_PER_TASK,
    )
    keyed = hashed.join(dup_keys, hash_col, "anti").unionByName(
        dup_rows, allowMissingColumns=True
    )
    return keyed.select(*hashed.columns, F.coalesce(seq_col, F.lit(0)).alias(seq_col))
