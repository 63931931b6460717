"""Ranks, running aggregates and medians that stay parallel when group sizes are heavily skewed.

A window function processes each group in a single task. These operators split a group into blocks
first and send only one summary row per block to that task. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwright.functions.clock import floor_div
from tripwright.scratch import materialize

# Up to this rank, Spark applies the per-group limit within each task before the shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1_000
_SALT_BUCKETS = 256

_ID_BLOCKS = 1 << 20
_MIN_IDS_PER_BLOCK = 1 << 16

# The median is located using log-scale histogram bins with a relative width of about 0.1%.
_BINS_PER_LOG_UNIT = 1_024


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Keep the first ``limit`` rows of each group, numbered from 1 in ``rank_column``."""

    def take_top_rows(
        rows: DataFrame, partition_by: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return rows.withColumn(rank_column, row_number).filter(
            F.col(rank_column) <= limit
        )

    if limit > _WINDOW_GROUP_LIMIT_THRESHOLD:
        df = take_top_rows(
            df, [*keys, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))]
        )
    return take_top_rows(df, keys)


def with_running_aggregate(
    df: DataFrame,
    output_column: str,
    aggregate: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    position: Column,
    block_width: int,
    include_own: bool = False,
) -> DataFrame:
    """Add the running ``sum``, ``min`` or ``max`` of ``value`` over the group's preceding rows.

    Rows are ordered by ``position``, an integer that is unique within its group, so a task sorts
    at most ``block_width`` rows of a group. ``df`` is read twice.
    """
    rows = df.withColumns({"_value": value, "_position": position}).withColumn(
        "_block", floor_div("_position", block_width)
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        rows.groupBy(*keys, "_block")
        .agg(aggregate("_value").alias("_value"))
        .withColumn("_value", aggregate("_value").over(preceding_blocks))
    )
    # A prefix aggregate row has a null position, so it sorts first in its block.
    preceding_rows = (
        Window.partitionBy(*keys, "_block")
        .orderBy(F.asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
    )
    return (
        rows.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(output_column, aggregate("_value").over(preceding_rows))
        .filter(F.col("_position").isNotNull())
        .drop("_value", "_position", "_block")
    )


def with_row_index(
    df: DataFrame, output_column: str, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add a zero-based row index per group, ordered by a unique id. ``df`` is read three times."""
    min_id, max_id = df.agg(F.min(id_column), F.max(id_column)).first()
    id_range = 0 if min_id is None else max_id - min_id
    indexed = with_running_aggregate(
        df,
        output_column,
        F.sum,
        F.lit(1).cast("long"),
        keys=keys,
        position=F.col(id_column),
        block_width=max(_MIN_IDS_PER_BLOCK, id_range // _ID_BLOCKS),
    )
    return indexed.withColumn(output_column, F.coalesce(output_column, F.lit(0)))


def exact_median(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return ``keys``, the row count ``n`` and the exact ``median`` of a column without nulls.

    The first pass builds a fine-grained histogram and finds the bins that contain the middle
    ranks. The second pass ranks only the distinct values in those bins. ``df`` is read twice.
    """
    magnitude = F.floor(F.log1p(F.abs(value_column)) * _BINS_PER_LOG_UNIT)
    binned = df.select(
        *keys,
        value_column,
        F.when(F.col(value_column) < 0, -magnitude).otherwise(magnitude).alias("bin"),
    )

    def contains_median_rank(last_rank: Column) -> Column:
        lower = floor_div(F.col("n") + 1, 2)
        upper = floor_div("n", 2) + 1
        return (last_rank >= lower) & (last_rank - F.col("rows") < upper)

    window = Window.partitionBy(*keys)
    median_bins = materialize(
        binned.groupBy(*keys, "bin")
        .agg(F.count("*").alias("rows"))
        .withColumns(
            {
                "n": F.sum("rows").over(window),
                "last": F.sum("rows").over(window.orderBy("bin")),
            }
        )
        .filter(contains_median_rank(F.col("last")))
        .select(*keys, "bin", "n", (F.col("last") - F.col("rows")).alias("below"))
    )
    return (
        binned.join(median_bins, [*keys, "bin"])
        .groupBy(*keys, "n", value_column)
        .agg(F.count("*").alias("rows"), F.min("below").alias("below"))
        .withColumn(
            "last",
            F.min("below").over(window)
            + F.sum("rows").over(window.orderBy(value_column)),
        )
        .filter(contains_median_rank(F.col("last")))
        .groupBy(*keys, "n")
        .agg((F.min(value_column) / 2 + F.max(value_column) / 2).alias("median"))
    )
