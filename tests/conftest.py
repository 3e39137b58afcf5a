"""Shared fixtures: one local Spark session and the test-table folders.

TEST_DATA_DIR names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd`` (a small copy of the tables with NULLs, repeated
rows and repeated keys).
"""

from __future__ import annotations

import os

import pytest

from tendero.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = str(tmp_path_factory.mktemp("shared"))
    s = build_session("local[*]", "tendero-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": shared,
    })
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(shared)
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="session")
def odd(data_dir):
    return f"{data_dir}/odd"
