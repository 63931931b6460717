"""Physical plan tests for predicate pushdown, column pruning, shuffles and redundant computation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import to_rows, assert_same_rows, write_csv_files
from tripwright.operators import explore, search
from tripwright.operators.cleaning import prepare_training_set
from tripwright.operators.lines import LINE_KEY, parse_line_records
from tripwright.plans import history
from tripwright.plans import search as searches
from tripwright.session import default_settings
from tripwright.sources import trip_files
from tripwright.sources.dataset import Dataset
from tripwright.streaming.cleaning import clean_messages


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with default_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_batch_cleaning_prunes_columns_and_parses_once_without_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(history.prepare_training_set(spark, sample_dir))
    assert "Exchange" not in plan and "Python" not in plan
    assert "fare_amount" not in plan and "trip_distance" not in plan
    filters = [line for line in plan.splitlines() if " Filter " in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_csv_cleaning_uses_single_scan_with_column_pruning(
    spark, tmp_path, awkward_tables, plan_of
):
    csv_dir = write_csv_files(awkward_tables["trip_lines"], tmp_path / "delivered")
    plan = plan_of(prepare_training_set(trip_files.read_history(spark, csv_dir)))
    assert "Exchange" not in plan and "fare_amount" not in plan
    assert plan.count("FileScan csv") == 1


def test_loaded_table_is_readable_as_history_with_geofence_pushdown(
    spark, awkward_dir, tmp_path, plan_of
):
    source = Dataset(spark, awkward_dir).trip_lines()
    table_path = str(tmp_path / "history")
    trip_files.load_trip_files(source, table_path, str(tmp_path / "set_aside"))
    loaded = prepare_training_set(trip_files.read_history(spark, table_path, "parquet"))
    assert "GreaterThan(pickup_latitude,40.0)" in plan_of(loaded)
    parsed = prepare_training_set(
        parse_line_records(source.read()).drop("read_at"), keep=LINE_KEY
    )
    assert_same_rows(loaded.drop("trip_id"), to_rows(parsed.drop(*LINE_KEY)))


def test_stream_cleaning_parses_json_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        clean_messages(Dataset(spark, sample_dir).topics("raw_messages").read(["cars"]))
    )
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan and "EqualTo(topic,cars)" in plan


def test_search_pushes_down_bounding_box_and_shuffles_only_partial_aggregates(
    spark, sample_dir, plan_of
):
    plan = plan_of(searches.nearby_vehicles(spark, sample_dir))
    assert (
        "GreaterThanOrEqual(pick_location.lat,40.60" in plan
        and "LessThanOrEqual(pick_location.lon,-73.79" in plan
    )
    assert plan.count("FileScan") == 1 and "rangepartitioning" not in plan
    nodes = plan.splitlines()
    assert all(
        "partial_" in child
        for node, child in zip(nodes, nodes[1:])
        if "Exchange" in node
    )


@pytest.mark.parametrize("size", [0, 5, 2_000])
def test_top_hits_and_total_are_independent_of_partitioning(spark, size):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "id", "nullif(id * 37 % 10, 3) AS score"
    )
    top_rows = to_rows(df.orderBy("score", "id").limit(size))
    assert_same_rows(
        search.get_top_hits(df, size, ["score", "id"]),
        [(rank, *row, 1_000) for rank, row in enumerate(top_rows, 1)],
    )


def test_unmerged_upserts_do_not_block_bounding_box_pushdown(
    spark, sample_dir, plan_of
):
    plan_lines = plan_of(searches.search_after_upserts(spark, sample_dir)).splitlines()
    assert all(
        "pick_location.lat,40.60" in line
        for line in plan_lines
        if "FileScan" in line and "car_docs" in line
    )


@pytest.mark.parametrize(
    "query",
    [
        searches.saved_search_hits,
        searches.geofence_trip_counts,
        searches.nearest_cars_per_user,
    ],
)
def test_spatial_joins_are_equi_joins(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan and "Python" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(
        explore.sample_per_cell(Dataset(spark, sample_dir).table("car_docs"))
    )
    assert "row_number(), 20, Partial" in plan


def test_non_broadcast_lookup_uses_skew_join_for_hot_route(spark, awkward_dir, plan_of):
    dataset = Dataset(spark, awkward_dir)
    requests = dataset.table("user_docs")
    hot_route_requests = requests.filter(
        "pick_location.lat = 40.646913 AND drop_location.lat = 40.646913"
    )
    skewed = requests.union(
        hot_route_requests.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(300))))
        .withColumn("doc_id", F.xxhash64("doc_id", "n"))
        .drop("n")
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with default_settings(spark, settings):
        estimates = explore.estimate_from_predictions(
            skewed, dataset.table("prediction_docs")
        )
        estimates.collect()
        assert "skew=true" in plan_of(estimates)
