"""Validate every built-in query against its reference SQL or its property checks."""

from __future__ import annotations

import importlib
import inspect

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.laws import PROPERTY_CHECKS
from tripwright.plans import sql_fragments as sql
from tripwright.plans.catalog import get_all_queries

QUERIES = get_all_queries()

# Model accuracy can only be measured on trips with a learnable pattern.
REQUIRES_REGULAR_HISTORY = {
    "forecast_cell_demand",
    "staging_points",
    "shared_ride_routes",
    *(
        name
        for name in PROPERTY_CHECKS
        if QUERIES[name].__module__.endswith("prediction")
    ),
}

# These checks can skip accuracy assertions; their row and tree-leaf invariants hold on any data.
SUPPORTS_UNLEARNABLE_DATA = {
    name
    for name, check in PROPERTY_CHECKS.items()
    if "learnable" in inspect.signature(check).parameters
}

CORE_QUERIES = {
    "prepare_training_set",
    "validate_trip_time_model",
    "clean_event_stream",
    "index_event_stream",
    "nearby_vehicles",
    "forecast_cell_demand",
    "predict_trip_history",
    "predict_ride_requests",
    "stream_prediction_error",
    "trip_time_backtest",
    "trip_time_intervals",
    "archived_events_to_model",
    "fleet_rebalancing_plan",
    "service_zones",
    "compact_car_table",
    "index_evolving_fields",
}


def get_reference_sql(name: str) -> str | None:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


def assert_query_correct(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir).toArrow()
    assert result.num_rows > 0
    if name in PROPERTY_CHECKS:
        PROPERTY_CHECKS[name](result, data_dir)
    else:
        assert_matches_sql(result, get_reference_sql(name), data_dir)


def test_every_query_has_either_reference_sql_or_property_checks():
    assert [
        name
        for name in QUERIES
        if (name in PROPERTY_CHECKS) == bool(get_reference_sql(name))
    ] == []


@pytest.mark.parametrize("name", sorted(set(QUERIES) - REQUIRES_REGULAR_HISTORY))
def test_query_on_edge_case_data(spark, awkward_dir, name):
    assert_query_correct(spark, name, awkward_dir)


@pytest.mark.parametrize("name", sorted(SUPPORTS_UNLEARNABLE_DATA))
def test_model_query_on_edge_case_data(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir).toArrow()
    assert result.num_rows > 0
    PROPERTY_CHECKS[name](result, awkward_dir, learnable=False)


@pytest.mark.parametrize(
    ("lat", "lon", "km"),
    [(89.97, 100.0, 12), (10.0, -179.995, 4), (-90.0, 0.0, 0), (0.0, 9.0, 25_000)],
)
def test_radius_search_across_pole_or_antimeridian(spark, awkward_dir, lat, lon, km):
    search_params = {
        "field": "drop_location",
        "lat": lat,
        "lon": lon,
        "radius": km,
        "unit": "km",
    }
    result = QUERIES["documents_within_radius"](spark, awkward_dir, **search_params)
    expected = (
        connect_duckdb(awkward_dir)
        .sql(
            f"""WITH {sql.DOCUMENTS_CTE} SELECT index_name, doc_id FROM points
            WHERE index_name <> 'predictions' AND geo_field = 'drop_location'
              AND round({sql.metres("lat", "lon", f"({lat})", f"({lon})")}, 3) <= {km} * 1000"""
        )
        .fetchall()
    )
    assert expected
    assert_same_rows(result.select("index_name", "doc_id"), expected)


@pytest.mark.parametrize("name", sorted(REQUIRES_REGULAR_HISTORY))
def test_query_on_regular_history(spark, regular_dir, name):
    assert_query_correct(spark, name, regular_dir)


def pytest_generate_tests(metafunc):
    if "sampled" in metafunc.fixturenames:
        run_all_queries = metafunc.config.getoption("--whole-sample", False)
        metafunc.parametrize(
            "sampled", sorted(QUERIES if run_all_queries else CORE_QUERIES)
        )


def test_query_on_sample_data(spark, sample_dir, sampled):
    assert_query_correct(spark, sampled, sample_dir)
