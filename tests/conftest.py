"""Shared fixtures: one local Spark session, the test-data folder, and small handmade tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from handmade import Tables
from threadlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="threadlens-tests-")
    session = build_session(
        "local[8]", "threadlens-tests", 8,
        {"spark.checkpoint.dir": checkpoints, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture
def tables(tmp_path) -> Tables:
    return Tables(str(tmp_path))
