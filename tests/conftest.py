import os

import pytest

from marque.jobs.workspace import Workspace
from marque.session import build_session, spark_settings
from tests.awkward import make_edge_case_tables, write_tables

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms4g -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    with build_session("local[*]", SETTINGS) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return input directories by dataset name: two provided scale factors, edge-case tables and empty tables."""
    provided_dirs = {
        scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)
        for scale in ("sf0.001", "sf0.01")
    }
    return provided_dirs | {
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def large_scale_plans(spark, monkeypatch):
    """Force large-table code paths on small inputs: many partitions and tiles, and no broadcasts."""
    monkeypatch.setattr("marque.plans.joins.BROADCAST_BYTES", -1)
    monkeypatch.setattr("marque.operators.vocabulary.BROADCAST_ENTRIES", 0)
    monkeypatch.setattr("marque.operators.conflicts.VALUES_PER_TILE", 3)
    monkeypatch.setattr("marque.operators.conflicts.PROBED_SHARE", 1.0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, settings):
        yield
