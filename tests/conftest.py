"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from hallmark.session import build_session


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="hallmark-test-ckpt-")
    session = build_session("hallmark-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"})
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return f"{data_dir()}/sf0.001"


@pytest.fixture(scope="session")
def odd_root() -> str:
    return f"{data_dir()}/odd"
