"""Optimizer hints and workarounds for the few cases where Spark's default plan is expensive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 500_000

# The low bits of ``monotonically_increasing_id``, which hold the row number within a partition.
ROW_BITS = 33


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown on them.

    Spark pushes a filter below a projection by inlining the expression into every comparison, so
    a string would be parsed once per bound of a range check. Filters cannot be pushed through a
    generator, so the new values are wrapped in one that emits a single row. Pruning and pushdown
    still apply to the other columns.
    """
    if not columns:
        return df
    computed = df.withColumns(dict(columns))
    quoted_names = {name: f"`{name}`" for name in computed.columns}
    passthrough_cols = (
        quoted for name, quoted in quoted_names.items() if name not in columns
    )
    barrier_expr = (
        f"inline(array(struct({', '.join(quoted_names[name] for name in columns)})))"
    )
    return computed.selectExpr(*passthrough_cols, barrier_expr).selectExpr(
        *quoted_names.values()
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``MAX_BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks for a compute-heavy stage with a small input."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
