"""Shared fixtures: one local SparkSession and the folder of test tables."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
os.environ["PYTHONPATH"] = os.pathsep.join(
    p for p in (REPO, os.environ.get("PYTHONPATH", "")) if p)


@pytest.fixture(scope="session")
def spark():
    from eventflow.session import get_spark

    scratch = tempfile.mkdtemp(prefix="eventflow-tests-")
    session = get_spark("local[4]", app_name="eventflow-tests",
                        **{"spark.sql.shuffle.partitions": "8",
                           "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")
