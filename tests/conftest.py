"""Shared fixtures for the Spark session, scratch warehouses and test data directory."""

import pytest

from terrace.session import get_spark_session
from terrace.sources.warehouse import Warehouse
from tests.support import get_data_dir, settings


def pytest_addoption(parser):
    parser.addoption(
        "--data-set", default="sf0.01", help="the folder under TEST_DATA_DIR to use"
    )


@pytest.fixture(scope="session")
def spark():
    return get_spark_session(
        "terrace tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "3g",
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )


@pytest.fixture(scope="session")
def data_dir(request):
    return get_data_dir(request.config.getoption("--data-set"))


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def many_blocks(spark, monkeypatch):
    """Disable partition coalescing and shrink blocks and Arrow batches so small inputs span many of them."""
    monkeypatch.setattr("terrace.operators.ordered.BLOCK_ROWS", 16)
    conf_overrides = {
        "spark.sql.shuffle.partitions": 13,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, conf_overrides):
        yield
