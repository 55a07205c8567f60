"""Shared fixtures for the Spark session and landing directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

from tests.markets import make_edge_case_market, write_landing
from tickerloom.session import build_session
from tickerloom.warehouse.store import Warehouse

# Each Hypothesis example runs a Spark job, so limit the examples and disable the deadline.
settings.register_profile(
    "spark", max_examples=8, deadline=None, derandomize=True, database=None
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a local session in a daylight saving time zone, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_generated_data_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of generated market data for ten stocks."""
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the directory of generated market data for seventy stocks."""
    return get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Create a landing directory of handcrafted market data covering edge cases."""
    return write_landing(tmp_path_factory.mktemp("awkward"), **make_edge_case_market())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Create a landing directory of empty tables."""
    return write_landing(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Create an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))
