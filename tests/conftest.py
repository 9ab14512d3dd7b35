"""Shared fixtures: a local Spark session and test warehouses."""

import pytest

from cohortlab.session import build_session, overridden
from cohortlab.sources.schemas import TABLE_SCHEMAS
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, to_arrow_table, sample_dir, write_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    session = build_session("local[8]", conf)
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame with the schema of a warehouse table."""
    return lambda name, rows: spark.createDataFrame(
        to_arrow_table(name, rows), TABLE_SCHEMAS[name]
    )


@pytest.fixture
def large_data_paths(spark):
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_warehouse(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")
