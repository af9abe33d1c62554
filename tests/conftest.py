"""Shared fixtures: one local Spark session for the whole test run, and the test-table folder."""

from __future__ import annotations

import os

import pytest

from promoflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="promoflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]
