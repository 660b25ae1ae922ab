"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="costbook-tests-")
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("costbook-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_small() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def tables_mid() -> str:
    return f"{_data_root()}/sf0.01"


@pytest.fixture(scope="session")
def tables_odd() -> str:
    root = _data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(f"{root}/odd"):
        return f"{root}/odd"
    if os.path.isdir(odd):
        return odd
    pytest.skip("no table folder with odd rows")


@pytest.fixture()
def database() -> str:
    """Name of a catalog database that doesn't exist yet."""
    return f"test_{uuid.uuid4().hex[:12]}"


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="costbook-run-")
