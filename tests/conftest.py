"""Spark session and dataset fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests import awkward
from tripwright.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--whole-sample",
        action="store_true",
        help="run every query on the sample dataset too",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Disable isolation so the many short streaming queries can share compiled code.
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a time zone with DST to verify that no result depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the realistic sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward.tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables) -> str:
    """Write the dense, skewed and dirty edge-case dataset and return its path."""
    return awkward.write(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def regular_dir(tmp_path_factory, awkward_tables) -> str:
    """Write the edge-case dataset with a seasonal trip history for training and return its path."""
    tables_by_name = awkward.with_regular_history(awkward_tables)
    return awkward.write(tmp_path_factory.mktemp("regular"), tables_by_name)
