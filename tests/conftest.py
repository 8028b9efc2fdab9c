"""Shared fixtures: one local session and the test table folders."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from basketlens.session import build_session

    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root, small) -> str:
    """The small copy with nulls, repeats and repeated keys when present, else sf0.001."""
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else small


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")
