"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

REPO_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def data_folder(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository.
    os.environ["PYTHONPATH"] = os.pathsep.join(
        p for p in [REPO_ROOT, os.environ.get("PYTHONPATH", "")] if p
    )
    session = (
        SparkSession.builder.master("local[*]")
        .appName("cartlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartlens-tests-"))
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return data_folder("odd")
