"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from garimpo.session import build_session
from garimpo.sources.scratch import SHARED_FOLDER_SETTING
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            # Use a large UTC offset to catch jobs that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_registry() -> Path:
    """Sample registry with about 8,000 establishments."""
    return _get_sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_registry() -> Path:
    """Sample registry with about 80,000 establishments, enough for model training and estimation."""
    return _get_sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_registry(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Registry of a few hundred rows in which every kind of data quality issue is common."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_registry(tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Registry in which every table exists but is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"), municipios_dim=[])


def _get_sample_path(name: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"]) / name
