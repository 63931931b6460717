"""Tests for multi-output batch jobs: failure recovery, idempotent reruns and empty input."""

from __future__ import annotations

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import to_rows, assert_same_rows
from tripwright import schemas, workflows
from tripwright.operators import search
from tripwright.plans.catalog import get_all_queries
from tripwright.scratch import create_small_dataframe
from tripwright.sources import indexes, retention, trip_files
from tripwright.sources.dataset import Dataset
from tripwright.sources.folders import Folder
from tripwright.sources.topics import FileTopics

CAR_INDEX = schemas.CAR_INDEX


def stop(*_):
    raise InterruptedError("a stop that is made up for the test")


def write_cars(spark, table, *cars: tuple[str, int | None]) -> None:
    """Upsert car documents at the city centre from ``(doc_id, day of April)`` tuples."""
    centre = dict(zip(("lat", "lon"), search.CITY_CENTRE))
    rows = [
        (doc_id, 1, centre, 2.0, day and datetime(2023, 4, day, 8, 30))
        for doc_id, day in cars
    ]
    schema = (
        "doc_id string, version long, pick_location struct<lat double, lon double>, "
        "trip_distance double, event_time timestamp_ntz"
    )
    indexes.upsert_documents(create_small_dataframe(spark, rows, schema), table)


@pytest.mark.parametrize("stopped_at", ["_snapshot=", "expired-"])
def test_expiry_recovers_from_failure_and_counts_late_documents(
    spark, tmp_path, monkeypatch, stopped_at
):
    root = str(tmp_path / "indexes")
    summary_path = str(tmp_path / "summary")
    table = indexes.ensure_table(spark, root, CAR_INDEX)
    write_cars(
        spark,
        table,
        ("old", 3),
        ("older", 2),
        ("new", 4),
        ("newer", 5),
        ("timeless", None),
    )
    original_add_once = Folder.add_once

    def failing_add_once(folder, name, write):
        should_fail = name.startswith(stopped_at)
        return original_add_once(
            folder, name, lambda path: (write(path), should_fail and stop())
        )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "add_once", failing_add_once)
        retention.expire_documents(spark, root, summary_path, "2023-04-04", [CAR_INDEX])

    write_cars(spark, table, ("late", 3))
    table.compact()
    for _ in range(2):
        retention.expire_documents(spark, root, summary_path, "2023-04-05", [CAR_INDEX])
    summary_df = retention.read_summaries(spark, summary_path)
    assert_same_rows(
        summary_df.select(F.day("hour_start"), "docs", "total_distance"),
        [(2, 1, 2.0), (3, 2, 4.0), (4, 1, 2.0)],
    )
    hits_df = search.nearby_vehicles(
        indexes.read_documents(spark, f"{root}/{CAR_INDEX}"), size=10
    )
    assert_same_rows(hits_df.select("doc_id"), [("newer",), ("timeless",)])


def test_archive_round_trip_preserves_all_fields(spark, tmp_path):
    # Synthetic values that require CSV quoting.
    values = [
        "two\nlines",
        "cr\rlf\r\n",
        'a "quote"',
        " padded ",
        "a,b",
        "back\\",
        "#",
        None,
    ]
    rows = [(value,) * len(schemas.TRIP_COLUMNS) for value in values]
    trips_df = create_small_dataframe(
        spark, rows, ", ".join(f"{name} string" for name in schemas.TRIP_COLUMNS)
    )
    trip_files.write_archive(trips_df, str(tmp_path / "csv"))
    assert_same_rows(
        trip_files.read_trips_csv(spark, str(tmp_path / "csv"), archive=True), rows
    )


def test_feedback_pipeline_publishes_each_trip_exactly_once(
    spark, tmp_path, monkeypatch, awkward_dir
):
    dataset = Dataset(spark, awkward_dir)
    sink = FileTopics(spark, str(tmp_path / "topics"))
    inputs = (
        dataset.topics("raw_messages"),
        dataset.history(),
        str(tmp_path / "archive"),
    )

    def run_pipeline() -> list[tuple]:
        return to_rows(
            workflows.run_feedback_pipeline(*inputs, sink, str(tmp_path / "work"))
        )

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(FileTopics, "publish", stop)
        run_pipeline()
    trips = run_pipeline()
    assert_same_rows(run_pipeline(), trips)
    published = to_rows(
        sink.read([schemas.PREDICTION_INDEX]).select("origin", "payload")
    )
    assert len(published) == len(dict(published)) == len(trips)
    predicted_minutes = sorted(
        json.loads(payload)["prediction_mins"] for _, payload in published
    )
    assert predicted_minutes == pytest.approx(sorted(trip[-1] for trip in trips))
    assert {trip[0] for trip in trips} == {"live", "history"}

    inputs = inputs[0], dataset.history().union(dataset.history()), inputs[2]
    rerun_trips = run_pipeline()
    historical_trips = [trip for trip in trips if trip[0] == "history"]
    assert_same_rows(
        [trip[:-1] for trip in rerun_trips],
        [trip[:-1] for trip in trips + historical_trips],
    )
    origins_df = sink.read([schemas.PREDICTION_INDEX]).select("origin").distinct()
    assert origins_df.count() == len(rerun_trips)


@pytest.mark.parametrize(
    "name",
    [
        "archived_events_to_model",
        "compact_car_table",
        "expire_old_documents",
        "fleet_rebalancing_plan",
        "index_evolving_fields",
        "service_zones",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, awkward_tables, name):
    empty_tables = {
        table_name: table.slice(0, 0) for table_name, table in awkward_tables.items()
    }
    assert (
        get_all_queries()[name](spark, awkward.write(tmp_path, empty_tables)).count()
        == 0
    )
