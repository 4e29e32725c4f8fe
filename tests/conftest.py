"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from aerofeat.session import local_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(TEST_DATA_DIR, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aerofeat-session-")
    session = local_session(cores=8, shuffle_partitions=8,
                            conf={"spark.sql.warehouse.dir": scratch + "/warehouse"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aerofeat-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="aerofeat-run-")
