"""Fixtures shared by all tests."""

import pytest

from tests.awkward_hospital import write_edge_case_dataset
from tests.support import start_session
from wardstar.operators import joins, skew
from wardstar.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Return a session that simulates large data: no broadcast joins, hot-key threshold of 20 rows."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(output_dir)
    return str(output_dir)
