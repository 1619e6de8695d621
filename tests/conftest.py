"""Shared fixtures: one local Spark session and the test data folders."""

from __future__ import annotations

import os

import pytest

from wagespark.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Written tables go to the session's spark.checkpoint.dir; when it is
    # unset, a local session gets a private temporary folder.
    session = build_session(master="local[*]", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
