"""Shared fixtures: one local Spark session and the small test tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` tables comes
from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from auditflow.session import build_session

    session = build_session(app_name="auditflow-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small() -> str:
    return f"{_data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with nulls, repeated rows and repeated keys; falls back
    to the smallest scale when the folder has no such copy."""
    root = _data_root()
    path = f"{root}/odd"
    return path if os.path.isdir(path) else f"{root}/sf0.001"


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's checkpoint directory."""
    from auditflow.session import run_folder

    return run_folder(spark, "test")
