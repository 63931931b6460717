"""Tests for file sources, topics, keyed tables and scratch storage, using synthetic files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.compare import to_rows, assert_matches_sql, assert_same_rows, write_csv_files
from tripwright import schemas
from tripwright.operators import search
from tripwright.plans import ingest_sql
from tripwright.scratch import (
    materialize,
    get_shared_dir,
    create_small_dataframe,
    temporary_scratch,
)
from tripwright.session import default_settings
from tripwright.sources import indexes, trip_files
from tripwright.sources.folders import Folder
from tripwright.sources.tables import KeyedTable, TableLayout
from tripwright.sources.topics import FileTopics, KafkaTopics, open_topics

ROW_SCHEMA = "id int, version long, value string"


@pytest.fixture
def delivered(tmp_path, awkward_tables) -> str:
    return write_csv_files(awkward_tables["trip_lines"], tmp_path / "delivered")


def test_line_numbers_are_continuous_across_file_splits(
    spark, delivered, awkward_tables
):
    expected = [
        (file_name, line_no, text or "")
        for file_name, line_no, _, text in to_rows(awkward_tables["trip_lines"])
    ]
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        assert spark.read.text(delivered).rdd.getNumPartitions() > 10
        lines_df = trip_files.CsvFolder(spark, delivered).read()
        assert_same_rows(lines_df.drop("folder", "read_at"), expected)
        assert any(path.endswith(".csv") for path in lines_df.inputFiles())


def test_read_csv_tolerant_pads_short_lines_and_skips_long_lines(spark, tmp_path):
    (tmp_path / "x.csv").write_bytes(b'a,b\r\n1,"2\r\n3\r\n4,5,\r\n\r\na,b\r\n,6')
    records_df = trip_files.read_csv_tolerant(spark, str(tmp_path), ["a", "b"])
    assert_same_rows(
        records_df.select("line_no", "a", "b"),
        [(2, "1", '"2'), (3, "3", None), (7, None, "6")],
    )


def test_load_is_idempotent_and_completes_partial_load(
    spark, tmp_path, delivered, awkward_dir
):
    table_path = str(tmp_path / "history")
    quarantine_path = str(tmp_path / "set_aside")
    trip_files.load_trip_files(
        trip_files.CsvFolder(spark, f"{delivered}/a.csv"), table_path, quarantine_path
    )
    next((tmp_path / "history" / "pickup_date=2023-04-04").glob("*.parquet")).unlink()
    for _ in range(2):
        loaded_df = trip_files.load_trip_files(
            trip_files.CsvFolder(spark, delivered), table_path, quarantine_path
        )
    assert loaded_df.select("trip_id").distinct().count() == loaded_df.count()
    assert_matches_sql(
        loaded_df.drop("folder", "trip_id"), ingest_sql.LOAD_TRIP_FILES, awkward_dir
    )
    long_lines_df = spark.read.parquet(quarantine_path)
    assert (
        long_lines_df.count()
        == long_lines_df.select("file_name", "line_no").distinct().count()
        == 3
    )


def test_same_file_name_in_different_folders_loads_each_file_once(spark, tmp_path):
    for month in ("01", "02"):
        (tmp_path / month).mkdir()
        (tmp_path / month / "trips.csv").write_text(f"vendor_id,\nfleet-{month}\n")
    for month in ("01", "02", "01", "02"):
        source = trip_files.CsvFolder(spark, str(tmp_path / month))
        loaded_df = trip_files.load_trip_files(
            source, f"{tmp_path}/history", f"{tmp_path}/set_aside"
        )
    assert_same_rows(
        loaded_df.select("file_name", "line_no", "vendor_id"),
        [("trips.csv", 2, "fleet-01"), ("trips.csv", 2, "fleet-02")],
    )
    assert loaded_df.select("trip_id").distinct().count() == 2


def test_duplicate_csv_rows_get_unique_deterministic_ids(spark, tmp_path):
    for name in "ab":
        (tmp_path / f"{name}.csv").write_text(
            "vendor_id\n" + "same\n" * 3_000 + f"{name}\n"
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        history_df = trip_files.read_history(spark, str(tmp_path)).select(
            "trip_id", "vendor_id"
        )
        first_scan = to_rows(history_df)
        second_scan = to_rows(history_df)
    assert_same_rows(first_scan, second_scan)
    assert len({trip_id for trip_id, _ in first_scan}) == 6_002


def test_concurrent_publishers_need_no_shuffle_or_coordination(spark, tmp_path):
    batch_df = spark.range(50, numPartitions=3).selectExpr(
        "if(id % 4 = 0, 'users', 'cars') AS topic",
        "'x' AS payload",
        "string(id) AS origin",
    )

    def publish(batch_name: str) -> None:
        spark.sparkContext.setJobGroup(tmp_path.name, batch_name)
        FileTopics(spark, str(tmp_path)).publish(batch_df, batch_name)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(publish, "abcd"))
    tracker = spark.sparkContext.statusTracker()
    job_ids = tracker.getJobIdsForGroup(tmp_path.name)
    assert [len(tracker.getJobInfo(job_id).stageIds) for job_id in job_ids] == [1] * 4
    offsets_df = (
        FileTopics(spark, str(tmp_path)).read().select("msg_partition", "msg_offset")
    )
    assert len(set(to_rows(offsets_df))) == 200


def test_kafka_stream_starts_at_earliest_offset_with_bounded_batches(spark):
    topics = KafkaTopics(spark, "a:1", ("x", "y"))
    common_options = {
        "kafka.bootstrap.servers": "a:1",
        "includeHeaders": "true",
        "startingOffsets": "earliest",
    }
    assert topics.read_settings(["z"], streaming=False) == {
        **common_options,
        "subscribe": "z",
    }
    stream_options = topics.read_settings(None, streaming=True)
    assert int(stream_options.pop("maxOffsetsPerTrigger")) > 0
    assert stream_options == {**common_options, "subscribe": "x,y"}
    custom_topics = KafkaTopics(spark, "a:1", ("x",), {"maxOffsetsPerTrigger": "5"})
    assert (
        custom_topics.read_settings(None, streaming=True)["maxOffsetsPerTrigger"] == "5"
    )


def test_publish_is_idempotent_and_assigns_unique_offsets(spark, tmp_path):
    topics = FileTopics(spark, str(tmp_path))
    batch_df = spark.range(50, numPartitions=3).selectExpr(
        "'cars' AS topic", "'x' AS payload", "string(id) AS origin"
    )
    for batch_name in ("one", "one", "two"):
        topics.publish(batch_df, batch_name)
    topics.publish(batch_df.limit(0), "empty")
    assert (
        topics.read().count()
        == topics.read().select("msg_partition", "msg_offset").distinct().count()
        == 100
    )
    assert topics.read(["users"]).count() == 0
    assert list((tmp_path / "empty").rglob("*.parquet")) == []


def test_open_topics_selects_backend_from_uri(spark):
    assert open_topics(spark, "kafka://a:1,b:2/x,y") == KafkaTopics(
        spark, "a:1,b:2", ("x", "y")
    )
    with pytest.raises(ValueError, match="name the topics"):
        open_topics(spark, "kafka://a:1").read()
    assert open_topics(spark, "/topics") == FileTopics(spark, "/topics")


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    def write_then_fail(path):
        spark.range(3).write.parquet(path)
        raise RuntimeError("lost")

    folder = Folder(spark, str(tmp_path))
    with pytest.raises(RuntimeError):
        folder.add_once("batch", write_then_fail)
    folder.add_once("batch", spark.range(2).write.parquet)
    assert (
        spark.read.option("recursiveFileLookup", True).parquet(folder.path).count() == 2
    )


def test_upsert_keeps_highest_version_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), TableLayout(["id"]))
    table.replace(
        create_small_dataframe(
            spark, [(1, None, "stored"), (2, 5, "stored"), (3, 5, "stored")], ROW_SCHEMA
        )
    )
    updates_df = create_small_dataframe(
        spark,
        [(1, -9, None), (2, 4, "stale"), (3, 6, "new"), (4, 2, "new"), (4, 1, "old")],
        ROW_SCHEMA,
    )
    expected = [(1, -9, None), (2, 5, "stored"), (3, 6, "new"), (4, 2, "new")]
    for _ in range(2):
        table.upsert(updates_df)
        assert_same_rows(KeyedTable(spark, str(tmp_path)).read(), expected)
        KeyedTable(spark, str(tmp_path)).compact()
    assert_same_rows(table.read(), expected)


def test_index_persists_until_reset_and_search_reads_latest_version(spark, tmp_path):
    def make_car_df(version, lat):
        location = F.struct(F.lit(lat).alias("lat"), F.lit(-73.98).alias("lon"))
        return spark.range(1).select(
            F.lit("7").alias("doc_id"),
            F.lit(version).alias("version"),
            location.alias("pick_location"),
        )

    def count_hits():
        return search.nearby_vehicles(
            indexes.scan_documents(spark, root, [schemas.CAR_INDEX])
        ).count()

    root = str(tmp_path)
    indexes.upsert_documents(
        make_car_df(1, 40.75), indexes.ensure_table(spark, root, schemas.CAR_INDEX)
    )
    table = indexes.ensure_table(spark, root, schemas.CAR_INDEX)
    assert count_hits() == 1
    table.compact()
    indexes.upsert_documents(make_car_df(2, 10.0), table)
    assert (count_hits(), table.read().count()) == (0, 1)
    assert (
        indexes.ensure_table(spark, root, schemas.CAR_INDEX, reset=True).read().count()
        == 0
    )


def test_reindex_overwrites_target(spark, tmp_path, awkward_dir):
    source_df = spark.read.parquet(f"{awkward_dir}/prediction_docs.parquet")
    target, quarantine = (
        indexes.open_document_table(spark, str(tmp_path / name)) for name in "ab"
    )
    indexes.reindex_predictions(
        source_df.withColumn("doc_id", F.col("doc_id") + 10**6), target, quarantine
    )
    indexes.reindex_predictions(source_df, target, quarantine)
    assert_same_rows(
        target.read().union(quarantine.read()).select("doc_id"),
        to_rows(source_df.select("doc_id")),
    )


def test_temporary_scratch_removes_only_files_created_in_context(spark):
    def get_data_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    retained_dir = get_data_dir(materialize(spark.range(3)))
    with temporary_scratch(spark):
        temp_dir = get_data_dir(materialize(spark.range(3)))
    assert retained_dir.exists() and not temp_dir.exists()
    assert retained_dir.parent == Path(urlparse(get_shared_dir(spark)).path)
