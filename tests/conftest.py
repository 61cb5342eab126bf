"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from postlens.session import get_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.default.parallelism": "8"}
    session = get_session("postlens-tests", master="local[*]", conf=conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf("sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return sf("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return sf("odd")
