"""Shared fixtures: one local Spark session and the folders of sample tables."""

from __future__ import annotations

import tempfile

import pytest
from folders import data_folder

from natalstar.session import local_session


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="natalstar-tests-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = local_session(app="natalstar-tests", cores=8, scratch=scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return data_folder("odd")
