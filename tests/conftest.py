"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_dataset
from tests.support.folders import DataFolder
from tillcast.session import build_session
from tillcast.sources.store import Store

# End-to-end query tests use these folders in TEST_DATA_DIR; "awkward" is generated edge-case data.
TEST_FOLDERS = os.environ.get("TEST_FOLDERS", "sf0.01,awkward").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillcast-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> DataFolder:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=TEST_FOLDERS)
def data(request) -> DataFolder:
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return DataFolder(Path(os.environ["TEST_DATA_DIR"]) / request.param)
