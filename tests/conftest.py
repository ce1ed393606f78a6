"""Shared fixtures: a local Spark session and the folders of test tables.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rivulet-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("rivulet-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> str:
    """The sf0.01 tables: small enough for quick runs, dirty enough to hit every rule."""
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> str:
    """The small copy of the tables with extra nulls, repeats and repeated keys."""
    path = os.path.join(data_root(), "..", "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the test data")
    return os.path.normpath(path)
