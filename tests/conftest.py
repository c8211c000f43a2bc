"""Shared fixtures: one local Spark session and the sample-table folders."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

os.environ.setdefault("TZ", "UTC")
sys.path.insert(0, str(Path(__file__).resolve().parent.parent))


def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table sets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from gymledger.session import build_session

    session = build_session(
        "gymledger-tests", master="local[8]",
        conf={"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="gymledger-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return str(data_root().parent / "odd") if not (data_root() / "odd").exists() \
        else str(data_root() / "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gymledger-test-")
