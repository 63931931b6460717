"""Tests for keyed tables: bucketing, partitioning, clustering, schema evolution and cleanup."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import to_rows, assert_same_rows
from tripwright.operators import search
from tripwright.scratch import create_small_dataframe
from tripwright.sources import indexes, retention, tables
from tripwright.sources.folders import Folder
from tripwright.sources.tables import KeyedTable, TableLayout

ROW_SCHEMA = "id int, version long, value string"


def cars(spark, ids: range, version: int, day_expr: str):
    """Generate car documents in a narrow latitude band, with a third at the same coordinates.

    ``day_expr`` is a SQL expression over ``id`` that gives the day of the month.
    """
    lat_expr = "if(id % 3 = 0, 40.7005, 40.7 + pmod(hash(id), 9973) / 9973e3)"
    lon_expr = "if(id % 3 = 0, -73.5, -74 + pmod(hash(id, 1), 9973) / 9973e0)"
    return spark.range(ids.start, ids.stop).selectExpr(
        "id AS doc_id",
        f"{version}L AS version",
        f"named_struct('lat', double({lat_expr}), 'lon', double({lon_expr})) AS pick_location",
        "2D AS trip_distance",
        f"make_timestamp_ntz(2023, 4, int({day_expr}), int(id % 24), 0, 0) AS event_time",
    )


def list_data_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("*.parquet") if "expired-" not in str(path)}


def count_rows_on_disk(folder: Path) -> int:
    return sum(pq.read_metadata(path).num_rows for path in list_data_files(folder))


def count_scanned_rows(df) -> int:
    """Execute a shuffle-free query and return the number of rows scanned after data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_appended_batches_are_merged_on_read_without_shuffle(spark, tmp_path, capsys):
    table = KeyedTable(
        spark, str(tmp_path / "it's a table"), TableLayout(["id"], buckets=3)
    )
    for version in (2, 3, 1):
        batch_df = create_small_dataframe(
            spark, [(n % 20, version, f"v{version}") for n in range(60)], ROW_SCHEMA
        )
        table.ensure(batch_df.schema).upsert(batch_df.filter(f"id % {version} = 0"))
    expected = [
        (n, v, f"v{v}") for n in range(20) for v in [3 if n % 3 == 0 else 2 - n % 2]
    ]
    assert_same_rows(table.read(), expected)
    table.read().explain()
    plan = capsys.readouterr().out
    assert (
        "Exchange" not in plan
        and plan.count("FileScan") == 1
        and "Bucketed: true" in plan
    )
    assert len(list_data_files(tmp_path)) <= 9
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_column_added_in_later_batch_is_null_in_older_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TableLayout(["id"], buckets=1))
    table.replace(create_small_dataframe(spark, [(1, 1, "stored")], ROW_SCHEMA))
    indexes.upsert_documents(
        create_small_dataframe(spark, [(2, 1, "wide", 4)], f"{ROW_SCHEMA}, seats int"),
        table,
    )
    indexes.upsert_documents(
        create_small_dataframe(spark, [(3, 1)], "id int, version long"), table
    )
    expected = [(1, 1, "stored", None), (2, 1, "wide", 4), (3, 1, None, None)]
    for _ in range(2):
        assert_same_rows(KeyedTable(spark, str(tmp_path)).read(), expected)
        table.compact()


def test_batch_appended_during_compaction_is_preserved(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), TableLayout(["id"], buckets=1))
    first_df, second_df = (
        create_small_dataframe(spark, [(1, n, "x"), (n, n, "x")], ROW_SCHEMA)
        for n in (2, 3)
    )
    table.ensure(first_df.schema).upsert(first_df)
    original_arranged = tables._arranged
    monkeypatch.setattr(
        tables,
        "_arranged",
        lambda *args: table.upsert(second_df) or original_arranged(*args),
    )
    table.compact()
    assert table.remove_superseded() == []
    assert_same_rows(table.read(), [(1, 3, "x"), (2, 2, "x"), (3, 3, "x")])


def test_compaction_deduplicates_and_enables_date_and_lat_lon_pruning(
    spark, tmp_path, monkeypatch
):
    table = indexes.open_document_table(spark, str(tmp_path))
    table.replace(cars(spark, range(12_000), 1, "if(id < 10, 3, 4)"))
    indexes.upsert_documents(cars(spark, range(5, 6_000), 2, "4"), table)

    def collect_hits() -> list[tuple]:
        docs_df = table.read("2023-04-04 06:00", "2023-04-05")
        return to_rows(
            search.filter_within_radius(
                docs_df, lat=40.7005, lon=-73.8, radius=1, unit="km"
            )
        )

    hits_before = collect_hits()
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(tables, "_arranged", lambda *_: None)
        patched.setattr(Folder, "write_text", lambda *_: 1 / 0)
        table.compact()
    table.compact()
    assert table.remove_superseded() == [] and count_rows_on_disk(tmp_path) == 12_000
    assert hits_before
    assert_same_rows(collect_hits(), hits_before)

    day_df = table.read("2023-04-04", "2023-04-05")
    assert all("event_date=2023-04-04" in path for path in day_df.inputFiles())
    assert count_scanned_rows(day_df) == 11_995
    for predicate in (
        "lat BETWEEN 40.70010 AND 40.70011",
        "lon BETWEEN -73.81 AND -73.80",
    ):
        assert (
            0
            < count_scanned_rows(day_df.filter(f"pick_location.{predicate}"))
            <= 11_995 / 4
        )
    max_block_size_df = (
        table.read_compacted()
        .groupBy("event_date", "block_no")
        .count()
        .agg(F.max("count"))
    )
    assert max_block_size_df.first()[0] <= 1.1 * 11_995 / 64


def test_compaction_and_expiry_modify_only_affected_date_partitions(spark, tmp_path):
    table_dir = tmp_path / "cars"
    table = indexes.open_document_table(spark, str(table_dir))
    table.replace(cars(spark, range(10), 1, "nullif(id % 5, 0)")).compact()
    table.remove_superseded()

    def get_days_changed_by(job) -> set[str]:
        files_before = list_data_files(table_dir / "days")
        job()
        table.remove_superseded()
        return {
            path.parts[-3][-2:]
            for path in files_before ^ list_data_files(table_dir / "days")
        }

    # Move car 3 from the April 3 partition to the April 4 partition.
    indexes.upsert_documents(cars(spark, range(3, 4), 2, "4"), table)
    assert get_days_changed_by(table.compact) == {"03", "04"}
    assert get_days_changed_by(table.compact) == set()
    expiry_args = (
        spark,
        str(tmp_path),
        str(tmp_path / "summary"),
        "2023-04-02 05:00",
        ["cars"],
    )
    assert get_days_changed_by(lambda: retention.expire_documents(*expiry_args)) == {
        "01",
        "02",
    }
    assert_same_rows(
        table.read().select("doc_id"), [(n,) for n in (0, 3, 4, 5, 7, 8, 9)]
    )
    assert count_rows_on_disk(table_dir) == 7


def test_superseded_files_from_another_run_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), TableLayout(["id"], buckets=1))
    table.replace(create_small_dataframe(spark, [(1, 1, "old")], ROW_SCHEMA))
    table.upsert(create_small_dataframe(spark, [(1, 2, "new")], ROW_SCHEMA))
    previous_run_files = list_data_files(tmp_path)
    monkeypatch.setattr(tables, "_written_in_this_run", set())
    table.compact()
    assert set(map(Path, table.remove_superseded())) == {
        path.parent for path in previous_run_files
    }
    assert previous_run_files < list_data_files(tmp_path)
    assert_same_rows(table.read(), [(1, 2, "new")])
