"""Fixture: one local Spark session for the operators of language-model data."""

from __future__ import annotations

import tempfile

import pytest

from callsift.session import build_session, new_work_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=tempfile.mkdtemp(prefix="callsift-llm-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def work_dir(spark) -> str:
    return new_work_dir(spark, "test")
