"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from tiedmix.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("tiedmix-tests", master="local[*]", partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        path = tempfile.mkdtemp(prefix="tiedmix-tests-")
        session.conf.set("spark.checkpoint.dir", path)
        session.sparkContext.setCheckpointDir(path)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for one test's tables."""
    return tempfile.mkdtemp(prefix="tiedmix-test-")
