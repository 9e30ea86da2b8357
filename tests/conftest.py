"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from roadflow.session import build_session
from roadflow.settings import BROADCAST_BYTES, GROUP_ROWS
from tests import sample_tables
from tests.support import session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    # A time zone with daylight saving exposes unintended conversions of wall-clock timestamps.
    settings = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Lower size thresholds to force file splits, shuffle joins and splitting of large groups."""
    overrides = {
        BROADCAST_BYTES.key: 0,
        GROUP_ROWS.key: 20,
        "spark.sql.files.minPartitionNum": 3,
        "spark.sql.files.openCostInBytes": 1,
    }
    with session_settings(spark, overrides):
        yield


@pytest.fixture(scope="session")
def supplied_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **sample_tables.edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("learnable"), **sample_tables.training_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
