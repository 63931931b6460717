"""Helpers for inspecting the columns and row counts of a job's shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, SparkSession

from tripwright import scratch
from tripwright.session import default_settings

# Disable automatic broadcast joins so small test tables are shuffled like large ones.
_NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@dataclass(frozen=True)
class ShuffleStats:
    columns: frozenset[str]
    rows: int


def collect_shuffles(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[ShuffleStats]:
    """Run a job and return shuffle stats for its result and every materialized intermediate."""
    shuffles, original_store = [], scratch._store

    def record_shuffles(df: DataFrame) -> DataFrame:
        df.collect()
        shuffles.extend(_find_shuffles(df._jdf.queryExecution().executedPlan()))
        return df

    with pytest.MonkeyPatch.context() as monkeypatch, default_settings(
        spark, _NO_BROADCAST_CONF
    ):
        monkeypatch.setattr(
            scratch,
            "_store",
            lambda df, path: original_store(record_shuffles(df), path),
        )
        record_shuffles(job())
    return shuffles


def count_shuffled_rows(shuffles: list[ShuffleStats], *columns: str) -> int:
    """Return the total row count of the shuffles that include all the given columns."""
    return sum(
        shuffle.rows for shuffle in shuffles if shuffle.columns.issuperset(columns)
    )


def _find_shuffles(node) -> Iterator[ShuffleStats]:
    name = node.nodeName()
    if name == "Exchange":
        row_count = node.metrics().apply("shuffleRecordsWritten").value()
        yield ShuffleStats(frozenset(node.schema().fieldNames()), row_count)
    elif name == "AdaptiveSparkPlan":
        yield from _find_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _find_shuffles(node.plan())
    for index in range(node.children().size()):
        yield from _find_shuffles(node.children().apply(index))
