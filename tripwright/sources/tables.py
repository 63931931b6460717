"""Merge-on-read keyed tables on plain Parquet: day partitions plus appended batches.

    days/_snapshot=2/event_date=2023-04-05/...   one row per key
    batches/batch-0000000007/...                 a Spark table bucketed by key

An upsert appends a batch, so it writes only the incoming rows and is safe to replay. Readers
resolve the latest versions in one aggregation, where bucketing avoids a shuffle. ``compact`` is a
Spark job that merges the batches into the affected day partitions. Files are never overwritten:
rewritten partitions go to a new snapshot directory, whose ``_table.json`` manifest also references
the unchanged partitions.

A table supports one appending job and one compacting job running concurrently.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwright.functions import clock
from tripwright.operators import neighbourhoods
from tripwright.operators.documents import apply_changes, get_latest_versions
from tripwright.operators.neighbourhoods import BLOCK_COLUMN
from tripwright.scratch import (
    materialize_with_count,
    remove_owned_dir,
    temporary_scratch,
)
from tripwright.sources.bucketed import read_bucketed, write_bucketed
from tripwright.sources.folders import Folder

DAY = "event_date"

_SNAPSHOT = "_snapshot="
_BATCH = "batch-"
_WIDER = "-wider"
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Keep row groups small so that predicate pushdown can skip more data.
_ROW_GROUP_BYTES = 8 * 1024 * 1024

_written_in_this_run: set[str] = set()


@dataclass(frozen=True)
class TableLayout:
    """The physical layout of a table.

    Rows are partitioned by the date of the ``time`` column. Within a partition they are clustered
    by location on the ``point`` column if set, or else sorted by ``order`` and the key. ``buckets``
    defaults to the session's shuffle partitions if set, or else to its default parallelism.

    Two optional guarantees make reads and compaction cheaper. ``in_order``: writes arrive in
    non-decreasing version order. ``fixed_days``: all versions of a key have the same date.
    """

    key: Sequence[str]
    version: str = "version"
    time: str | None = None
    point: str | None = None
    order: Sequence[str] = ()
    buckets: int | None = None
    in_order: bool = False
    fixed_days: bool = False

    def day(self) -> Column:
        return (F.col(self.time) if self.time else F.lit(None)).cast("date")


@dataclass(frozen=True)
class _TableState:
    """Point-in-time table metadata. ``days`` maps each day partition to the snapshot storing it."""

    layout: TableLayout
    schema: StructType
    snapshot: int = 0
    days: dict[str, int] = field(default_factory=dict)
    unsorted_days: Sequence[str] = ()
    merged_batches: int = 0
    last_batch: int = 0

    @property
    def has_batches(self) -> bool:
        return self.last_batch > self.merged_batches


class KeyedTable:
    """A table whose current row for each key is the one with the highest version.

    The layout is persisted with the table, so it is only required when creating the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout | None = None
    ):
        self.spark = spark
        self._days, self._batches = (
            Folder(spark, path) / name for name in ("days", "batches")
        )
        self._layout = layout

    @property
    def schema(self) -> StructType:
        return self._state().schema

    @property
    def layout(self) -> TableLayout:
        return self._layout or self._state().layout

    def exists(self) -> bool:
        return bool(self._snapshots())

    def is_blank(self) -> bool:
        """Return whether the table has no day partitions and no unmerged batches."""
        state = self._state()
        return not state.days and not state.has_batches

    def ensure(self, schema: StructType, reset: bool = False) -> KeyedTable:
        """Create an empty table. An existing table is left unchanged unless ``reset`` is set."""
        if reset or not self.exists():
            self._commit(self._emptied(schema), None)
        return self

    def replace(self, rows: DataFrame) -> KeyedTable:
        """Atomically overwrite the table with ``rows``, which must be unique by key.

        Rows are only partitioned by day. Sorting is deferred to the next compaction.
        """
        state = self._emptied(rows.schema)
        dated_df = rows.withColumn(DAY, state.layout.day())
        if state.layout.time:
            dated_df = dated_df.hint("rebalance", DAY)
        if state.layout.point:
            dated_df = dated_df.withColumn(BLOCK_COLUMN, F.lit(0))
        self._commit(state, dated_df, is_sorted=False)
        return self

    def upsert(self, rows: DataFrame, unique: bool = False) -> None:
        """Atomically upsert whole rows. Rows older than the stored row for their key are ignored.

        New columns are added to the schema and are null in existing rows. Columns missing from
        ``rows`` are filled with null. Unless the rows are known to be ``unique`` by key, each task
        deduplicates to its latest versions first, so a hot key shuffles only one row per task.
        """
        state = self._state()
        layout = state.layout
        existing_cols = {name.lower() for name in state.schema.names}
        new_fields = [
            column
            for column in _to_nullable_schema(rows.schema)
            if column.name.lower() not in existing_cols
        ]
        schema = StructType([*state.schema, *new_fields])
        rows = _cast_to_schema(rows, schema)
        if not unique:
            rows = get_latest_versions(rows, layout.key, layout.version)
        if (
            unique
            or int(rows.sparkSession.conf.get(_SHUFFLE_PARTITIONS)) != layout.buckets
        ):
            rows = rows.repartition(layout.buckets, *layout.key)

        def write_batch(path: str) -> None:
            write_bucketed(rows, Folder(self.spark, path), layout.key, layout.buckets)
            if new_fields:
                Folder(self.spark, f"{path}/_schema.json").write_text(schema.json())

        batch_name = (
            f"{_BATCH}{state.last_batch + 1:010d}{_WIDER if new_fields else ''}"
        )
        self._add(self._batches, batch_name, write_batch)

    def read(self, start: str | None = None, end: str | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the time range ``[start, end)``.

        Day partitions outside the range are pruned. Only their keys and versions are read, and
        only while there are unmerged batches whose rows they might supersede.
        """
        return self._read(self._state(), start, end)

    def read_compacted(self) -> DataFrame:
        """Return the rows as of the last compaction, with the day and block partition columns."""
        state = self._state()
        return self._stored(state, state.days)

    def compact(self) -> None:
        """Merge the batches into the affected day partitions and sort those for faster searches."""
        state = self._state()
        if state.has_batches or state.unsorted_days:
            self._rewrite(state, state.unsorted_days, F.lit(True), {})

    def remove_before(
        self, cutoff: str, build_records: Callable[[DataFrame], Mapping[str, DataFrame]]
    ) -> None:
        """Delete rows older than ``cutoff`` and merge the batches, rewriting only affected days.

        ``build_records`` derives named DataFrames from the deleted rows. These are written in the
        same atomic commit, so they exist if and only if the rows were deleted.
        """
        state = self._state()
        if not (expired_df := self._read(state, None, cutoff)).isEmpty():
            is_retained = ~F.coalesce(
                F.col(state.layout.time) < clock.timestamp_ntz_literal(cutoff),
                F.lit(False),
            )
            self._rewrite(
                state,
                _prune_day_partitions(state, None, cutoff),
                is_retained,
                build_records(expired_df),
            )

    def records(self, prefix: str) -> dict[str, str]:
        """Return the paths of all deletion records whose name starts with ``prefix``, by name."""
        snapshot_dirs = map(self._snapshot, self._snapshots())
        return {
            name: (folder / name).path
            for folder in snapshot_dirs
            for name in folder.names(prefix)
        }

    def remove_superseded(self) -> list[str]:
        """Delete the superseded day partitions and merged batches written by this run.

        Call this only when no reader can still be using an earlier table state. Paths written by
        other runs are returned instead, for their owner or a storage retention policy to delete.
        """
        state = self._state()
        merged_batches = [
            name for name in self._batches.names(_BATCH) if _is_merged(name, state)
        ]
        candidates = [
            (self._batches / name, self._batches / name) for name in merged_batches
        ]
        for snapshot_id in (
            snapshot_id
            for snapshot_id in self._snapshots()
            if snapshot_id < state.snapshot
        ):
            snapshot_dir = self._snapshot(snapshot_id)
            stale_days = (
                day
                for day in _list_day_partitions(snapshot_dir)
                if state.days.get(day) != snapshot_id
            )
            candidates += [
                (snapshot_dir, snapshot_dir / f"{DAY}={day}") for day in stale_days
            ]
        unowned_paths = []
        for commit_dir, stale_dir in candidates:
            if commit_dir.address in _written_in_this_run:
                remove_owned_dir(self.spark, stale_dir.path)
                _written_in_this_run.discard(stale_dir.address)
            else:
                unowned_paths.append(stale_dir.path)
        return unowned_paths

    def _read(
        self, state: _TableState, start: str | None, end: str | None
    ) -> DataFrame:
        if (start or end) and not state.layout.time:
            raise ValueError("the table has no time to filter by")
        needs_all_partitions = state.has_batches and not (
            state.layout.in_order or state.layout.fixed_days
        )
        rows = self._current(
            state,
            (
                state.days
                if needs_all_partitions
                else _prune_day_partitions(state, start, end)
            ),
        )
        if start:
            rows = rows.filter(
                F.col(DAY) >= clock.timestamp_ntz_literal(start).cast("date")
            )
        if end:
            rows = rows.filter(
                F.col(DAY) <= clock.timestamp_ntz_literal(end).cast("date")
            )
        return rows.filter(clock.is_in_time_range(state.layout.time, start, end)).drop(
            DAY
        )

    def _current(self, state: _TableState, days: Collection[str]) -> DataFrame:
        layout = state.layout
        if not state.has_batches:
            return self._stored(state, days).drop(BLOCK_COLUMN)
        if not days:
            return get_latest_versions(
                self._appended(state), layout.key, layout.version
            )
        stored_df = self._stored(state, days).drop(BLOCK_COLUMN)
        appended_df = self._appended(state)
        return apply_changes(
            stored_df, appended_df, layout.key, layout.version, layout.in_order
        )

    def _stored(self, state: _TableState, days: Collection[str]) -> DataFrame:
        schema = StructType(
            [*state.schema, *StructType.fromDDL(f"{DAY} date, {BLOCK_COLUMN} int")]
        )
        if not days:
            return _cast_to_schema(self.spark.range(0).drop("id"), schema)
        paths = (
            f"{self._days.path}/{_SNAPSHOT}{state.days[day]}/{DAY}={day}"
            for day in days
        )
        reader = self.spark.read.schema(schema).option("basePath", self._days.path)
        return reader.parquet(*paths).drop(_SNAPSHOT.removesuffix("="))

    def _appended(self, state: _TableState) -> DataFrame:
        rows = read_bucketed(
            self._batches, state.schema, state.layout.key, state.layout.buckets
        )
        batch_id = F.regexp_extract(
            "_metadata.file_path", rf"{_BATCH}(\d+)[^/]*/[^/]*\z", 1
        )
        is_unmerged = batch_id.cast("long").between(
            state.merged_batches + 1, state.last_batch
        )
        return rows.filter(is_unmerged).withColumn(DAY, state.layout.day())

    def _rewrite(
        self,
        state: _TableState,
        days: Collection[str],
        keep: Column,
        records: Mapping[str, DataFrame],
    ) -> None:
        """Rewrite the given day partitions and any others affected by the unmerged batches."""
        if state.has_batches:
            affected_df = self._appended(state)
            if not state.layout.fixed_days:
                stored_df = self._stored(state, state.days)
                matched_df = stored_df.join(affected_df, list(state.layout.key), "semi")
                affected_df = affected_df.select(DAY).union(matched_df.select(DAY))
            affected_days = (
                affected_df.select(F.col(DAY).cast("string")).distinct().collect()
            )
            days = {
                *days,
                *(day or _NO_DAY for (day,) in affected_days),
            } & state.days.keys()
        unchanged_days = {
            day: snapshot_id
            for day, snapshot_id in state.days.items()
            if day not in days
        }
        with temporary_scratch(self.spark):
            rows, row_count = materialize_with_count(
                self._current(state, days).filter(keep)
            )
            clustered_df = _arranged(rows, state.layout) if row_count else None
            self._commit(replace(state, days=unchanged_days), clustered_df, records)

    def _commit(
        self,
        kept: _TableState,
        rows: DataFrame | None,
        records: Mapping[str, DataFrame] | None = None,
        is_sorted: bool = True,
    ) -> None:
        """Commit a snapshot that contains ``rows`` and references the day partitions in ``kept``."""
        snapshot_id = kept.snapshot + 1
        partition_cols = [DAY, BLOCK_COLUMN] if kept.layout.point else [DAY]

        def write_snapshot(path: str) -> None:
            if rows is not None:
                writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
                writer.partitionBy(*partition_cols).parquet(path)
            for name, record_df in (records or {}).items():
                record_df.write.parquet(f"{path}/{name}")
            written_days = _list_day_partitions(Folder(self.spark, path))
            unsorted_days = [day for day in kept.unsorted_days if day in kept.days]
            manifest = {
                "layout": asdict(kept.layout),
                "schema": kept.schema.jsonValue(),
                "days": kept.days | dict.fromkeys(written_days, snapshot_id),
                "unsorted_days": unsorted_days if is_sorted else written_days,
                "merged_batches": kept.last_batch,
            }
            Folder(self.spark, f"{path}/_table.json").write_text(json.dumps(manifest))

        self._add(self._days, f"{_SNAPSHOT}{snapshot_id}", write_snapshot)

    def _add(self, parent: Folder, name: str, write_fn: Callable[[str], None]) -> None:
        if not parent.add_once(name, write_fn):
            raise OSError(f"another writer created {parent.path}/{name}")
        _written_in_this_run.add((parent / name).address)

    def _state(self) -> _TableState:
        # List batches first, so one that is concurrently merged and deleted appears in the snapshot.
        batches = self._batches.names(_BATCH)
        snapshots = self._snapshots()
        if not snapshots:
            raise FileNotFoundError(
                f"there is no table at {self._days.path.rpartition('/')[0]}"
            )
        manifest = json.loads(
            (self._snapshot(snapshots[-1]) / "_table.json").read_text()
        )
        layout = TableLayout(**manifest.pop("layout"))
        schema = StructType.fromJson(manifest.pop("schema"))
        state = _TableState(layout, schema, snapshots[-1], **manifest)
        unmerged_batches = [name for name in batches if not _is_merged(name, state)]
        if schema_change_batches := [
            name for name in unmerged_batches if name.endswith(_WIDER)
        ]:
            schema_json = (
                self._batches / f"{schema_change_batches[-1]}/_schema.json"
            ).read_text()
            state = replace(state, schema=StructType.fromJson(json.loads(schema_json)))
        return replace(state, last_batch=state.merged_batches + len(unmerged_batches))

    def _emptied(self, schema: StructType) -> _TableState:
        """Return an empty table state, unsetting a time or point column missing from ``schema``."""
        layout = self.layout
        parallelism = self.spark.sparkContext.defaultParallelism
        layout = replace(
            layout,
            time=layout.time if layout.time in schema.names else None,
            point=layout.point if layout.point in schema.names else None,
            buckets=layout.buckets
            or int(self.spark.conf.get(_SHUFFLE_PARTITIONS, str(parallelism))),
        )
        previous_state = self._state() if self.exists() else _TableState(layout, schema)
        return replace(
            previous_state, layout=layout, schema=_to_nullable_schema(schema), days={}
        )

    def _snapshots(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_SNAPSHOT)) for name in self._days.names(_SNAPSHOT)
        )

    def _snapshot(self, number: int) -> Folder:
        return self._days / f"{_SNAPSHOT}{number}"


def _arranged(rows: DataFrame, layout: TableLayout) -> DataFrame:
    if layout.point:
        should_cluster = F.isnotnull(DAY) if layout.time else F.lit(True)
        return neighbourhoods.cluster_by_location(
            rows, layout.point, DAY, layout.key, should_cluster
        )
    sort_cols = list(dict.fromkeys([DAY, *layout.order, *layout.key]))
    return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _cast_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    cols_by_name = {name.lower(): F.col(f"`{name}`") for name in rows.columns}
    values = (cols_by_name.get(name.lower(), F.lit(None)) for name in schema.names)
    return rows.select(
        *(value.cast(f.dataType).alias(f.name) for value, f in zip(values, schema))
    )


def _to_nullable_schema(schema: StructType) -> StructType:
    if conflicting_cols := {DAY, BLOCK_COLUMN} & {
        name.lower() for name in schema.names
    }:
        raise ValueError(
            f"a table names its folders {sorted(conflicting_cols)}, so no column can"
        )
    return schema.toNullable()


def _is_merged(batch_name: str, state: _TableState) -> bool:
    return int(batch_name.split("-")[1]) <= state.merged_batches


def _list_day_partitions(snapshot_dir: Folder) -> list[str]:
    return [name.partition("=")[2] for name in snapshot_dir.names(f"{DAY}=")]


def _prune_day_partitions(
    state: _TableState, start: str | None, end: str | None
) -> list[str]:
    """Return the day partitions that may contain timestamps in ``[start, end)``."""
    if not start and not end:
        return list(state.days)
    min_ts = datetime.fromisoformat(start) if start else datetime.min
    max_ts = (
        datetime.fromisoformat(end) - timedelta(microseconds=1) if end else datetime.max
    )
    return [
        day
        for day in state.days.keys() - {_NO_DAY}
        if not re.match(r"(?!0000)\d{4}-", day)
        or str(min_ts.date()) <= day <= str(max_ts.date())
    ]
