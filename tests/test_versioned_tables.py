"""Test that ``VersionedTable`` writes atomically and supports overwrites, appends, and upserts."""

import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marque.session import spark_settings
from marque.sources import versioned
from marque.sources.tables import create_local_dataframe
from marque.sources.versioned import Batch, VersionedTable
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda **options: VersionedTable(
        spark, str(tmp_path / "table"), SCHEMA, **options
    )


def test_unwritten_table_is_empty(stored):
    assert not stored().exists()
    assert stored().read().columns == ["key", "value"]
    assert stored().read().isEmpty()


def test_appends_accumulate_until_table_is_replaced(stored, rows):
    table = stored()
    table.add(rows(("a", 1)), Batch("feed", "id", 0))
    table.add(rows(("a", 1), ("b", 2)), Batch("feed", "id", 1))
    snapshot = table.read()
    table.replace(rows(("c", 3)))
    assert_same_rows(table.read(), [("c", 3)])
    assert_same_rows(snapshot, [("a", 1), ("a", 1), ("b", 2)])
    assert (
        table.last_batch("feed") == ("feed", "id", 1)
        and table.last_batch("other") is None
    )


def test_upsert_keeps_latest_row_per_key_across_compaction(stored, rows, monkeypatch):
    monkeypatch.setattr("marque.sources.versioned.COMPACT_AT", 4)
    table, expected = stored(keys=["key"]), {}
    for updates in (
        {"a": 1, None: 1, "b": 1},
        {None: 2},
        {"a": 3, None: None},
        {"c": 4},
        {"a": 5},
    ):
        table.add(rows(*updates.items()))
        expected |= updates
        assert_same_rows(table.read(), expected.items())
    assert len(table.folders()) == 2


def test_appends_are_compacted_and_read_without_directory_listing(
    stored, rows, monkeypatch
):
    table = stored()
    original_exists = versioned.exists
    exists_calls = []
    monkeypatch.setattr(versioned, "COMPACT_AT", 3)
    monkeypatch.delattr(versioned, "glob")
    for value in range(29):
        table.add(rows(("a", value)))
    monkeypatch.setattr(
        versioned,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert_same_rows(table.read(), [("a", value) for value in range(29)])
    assert len(exists_calls) <= 10
    assert len(table.folders()) == 3


def test_key_filter_is_applied_before_versions_are_merged(spark, stored, rows):
    table = stored(keys=["key"])
    for updates in ({"a": 1, "b": 1, None: 1}, {"a": 2, "b": 2}, {"a": 3}):
        table.add(rows(*updates.items()))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filtered = table.read(
            only=rows(("a", 0), (None, 0), ("absent", 0)).select("key")
        )
        plan_nodes = re.findall(
            r"\bExchange|LeftSemi|FileScan", get_physical_plan(filtered)
        )
        assert_same_rows(filtered, [("a", 3), (None, 1)])
    assert {
        ancestor for ancestor, node in pairwise(plan_nodes) if node == "FileScan"
    } == {"LeftSemi"}


def test_failed_write_leaves_table_unchanged(spark, stored, rows):
    table = stored()
    table.replace(rows(("a", 1)))
    failing_expr = F.when(F.col("id") < 7, 1).otherwise(
        F.raise_error("made to fail for the test")
    )
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).select(F.lit("b").alias("key"), failing_expr.alias("value"))
        )
    assert_same_rows(table.read(), [("a", 1)])
    table.replace(rows(("c", 3)))
    assert_same_rows(table.read(), [("c", 3)])


def test_declared_empty_partitions_remain_readable_after_compaction(
    spark, stored, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "COMPACT_AT", 2)
    table = stored(partition_by=["key"])
    table.replace(rows(("a", 1)), partitions=[("a",), ("b",)])
    table.add(rows(("a", 2)))
    table.add(rows(("a", 3)))
    assert table.partition_values() == {"a", "b"}
    assert spark.read.parquet(str(Path(table.folders()[0], "key=b"))).columns == [
        "value"
    ]
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("a", 3)])
