"""Shared fixtures: one local Spark session and the sample dataset folders.

``TEST_DATA_DIR`` names the folder holding the sf0.001, sf0.01 and sf0.1
datasets; it has no default.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

# Collected timestamps are rendered in the process zone; pin it to the session zone.
os.environ["TZ"] = "UTC"
time.tzset()

from tidewater.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tidewater-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
    }
    session = build_session("local[*]", app="tidewater-tests", conf=conf)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(conf["spark.checkpoint.dir"])
    yield session
    session.stop()
