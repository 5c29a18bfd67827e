"""Shared fixtures: one local Spark session and the test table folders.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="meadow-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("meadow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", f"{scratch}/shared")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{DATA_ROOT}/sf0.001"


@pytest.fixture(scope="session")
def small_dir():
    return f"{DATA_ROOT}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{DATA_ROOT}/odd"


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="meadow-case-")
