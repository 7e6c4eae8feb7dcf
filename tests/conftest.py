"""Fixtures for the shared Spark session and the test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from awkward import generate_edge_case_tables
from support import add_rows

from panelwatch.runtime import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a fractional-hour UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.hadoop.fs.viewfs.mounttable.remote.link./tests": tmp_path_factory.getbasetemp().as_uri(),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample folders sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample() -> str:
    """Path to a dataset of about 200 stocks over 47 weeks."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    """Path to a dataset of about 2,000 stocks over 47 weeks."""
    return sample_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Path to a small dataset covering the edge cases and malformed values that the schemas allow."""
    return add_rows(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return add_rows(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def remote(tmp_path) -> str:
    """``tmp_path`` as a Hadoop-only URI, to simulate cluster storage."""
    return f"viewfs://remote/tests/{tmp_path.name}"


@pytest.fixture
def data_dir(tmp_path) -> str:
    return str(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
