"""Shared fixtures for the Spark session and test networks."""

import os
from pathlib import Path

import pytest

from graphweft import build_session
from graphweft.plans.settings import HOT_FAN_OUT, HOT_KEY_ROWS
from tests.support.networks import Network, generate_dirty_tables, write_network
from tests.support.settings import sql_settings


@pytest.fixture(scope="session")
def spark():
    settings = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    session = build_session("graphweft-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def large_table_settings():
    """Force large-table code paths by lowering hot-key thresholds and disabling auto-broadcast."""
    return {
        HOT_KEY_ROWS: "12",
        HOT_FAN_OUT: "12",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }


@pytest.fixture
def as_if_large(spark, large_table_settings):
    with sql_settings(spark, large_table_settings):
        yield


@pytest.fixture(scope="session")
def sample_data():
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def small(sample_data):
    return Network(sample_data / "sf0.001")


@pytest.fixture(scope="session")
def medium(sample_data):
    return Network(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def untidy(tmp_path_factory):
    return write_network(tmp_path_factory.mktemp("untidy"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_network(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def network_of(tmp_path_factory):
    """Return a factory that writes a data directory from row lists. Omitted tables are empty."""
    return lambda **tables: write_network(tmp_path_factory.mktemp("network"), **tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")
