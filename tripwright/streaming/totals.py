"""Incremental aggregation that deduplicates redelivered messages and never drops late data.

The result table is the only state. Each batch is aggregated independently, then merged into the
existing rows with matching keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwright.functions import clock
from tripwright.scratch import materialize_with_metrics
from tripwright.sources.tables import KeyedTable
from tripwright.streaming import runner
from tripwright.streaming.deliveries import for_each_deduplicated_batch

MergeFunctions = Mapping[str, Callable[[str], Column]]


def run_incremental_aggregation(
    messages_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    key_columns: Sequence[str],
    path: str,
    checkpoint: str,
    catch_up: bool = False,
    merge_functions: MergeFunctions | None = None,
) -> StreamingQuery:
    """Maintain a table with the result of ``aggregate_fn`` over all messages received so far.

    ``aggregate_fn`` must return one row per key, and the first of ``key_columns`` must be a time
    column. Rows with the same key are merged by summing each non-key column, unless
    ``merge_functions`` specifies a different aggregate for that column.
    """
    schema = aggregate_fn(messages_df).schema
    table = runner.open_result_table(
        messages_df.sparkSession, path, schema, key_columns, checkpoint, key_columns[0]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch_totals(table, aggregate_fn(batch_df), batch_id, merge_functions)

    return for_each_deduplicated_batch(messages_df, process_batch, checkpoint, catch_up)


def merge_batch_totals(
    table: KeyedTable,
    totals_df: DataFrame,
    batch_id: int,
    merge_functions: MergeFunctions | None = None,
) -> DataFrame:
    """Idempotently merge a batch's totals into a table and return the updated totals for its keys."""
    if not table.is_blank():
        key_columns = list(table.layout.key)
        totals_df, hour_filter = materialize_with_hour_filter(totals_df, key_columns[0])
        matched_df = (
            table.read().filter(hour_filter).join(totals_df, key_columns, "semi")
        )
        existing_df, is_replay = runner.materialize_with_replay_check(
            matched_df, batch_id
        )
        if is_replay:
            return existing_df.select(*totals_df.columns)
        measure_columns = (
            name for name in totals_df.columns if name not in key_columns
        )
        merge_exprs = (
            (merge_functions or {}).get(name, F.sum)(name).alias(name)
            for name in measure_columns
        )
        totals_df = (
            totals_df.unionByName(existing_df.drop("version"))
            .groupBy(*key_columns)
            .agg(*merge_exprs)
        )
    runner.upsert_batch(table, totals_df, batch_id)
    return totals_df


def materialize_with_hour_filter(
    df: DataFrame, time_column: str
) -> tuple[DataFrame, Column]:
    """Materialize ``df`` and return it with a filter for the hours present in ``time_column``."""
    hours = F.collect_set(clock.time_bucket_index(time_column, clock.SECONDS_PER_HOUR))
    df, metrics = materialize_with_metrics(df, hours=hours)
    return df, runner.around(
        metrics["hours"],
        0,
        runner.make_overlap_predicate(F.col(time_column), F.col(time_column)),
    )


def make_weighted_mean_merger(weight_column: str) -> Callable[[str], Column]:
    """Return a function that merges means, weighted by the row counts in ``weight_column``."""
    return lambda mean_column: F.sum(F.col(mean_column) * F.col(weight_column)) / F.sum(
        weight_column
    )
