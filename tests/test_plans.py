"""Test that the plan helpers return complete results and balanced partitions when one key holds half the rows."""

from collections import Counter
from itertools import accumulate
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from marque.plans.joins import (
    build_key_filter,
    lookup_join,
    salted_join,
    salt_join_sides,
    with_group_aggregates,
)
from marque.plans.ordering import (
    with_hot_key_blocks,
    with_row_index,
    with_exclusive_prefix_sum,
)
from marque.plans.sizing import BYTES_PER_TASK, ROWS_PER_TASK, limit_task_size
from marque.plans.staging import (
    materialize,
    get_checkpoint_dir,
    get_shuffle_partitions,
    materialize_to_parquet,
)
from marque.session import spark_settings
from marque.sources.tables import create_local_dataframe
from tests.support import (
    assert_same_rows,
    grouped,
    max_partition_fraction,
    get_physical_plan,
)

SKEWED_ROWS = [
    (n, "hot" if n % 2 else None if n % 50 == 0 else f"key{n % 997}")
    for n in range(6000)
]
LOOKUP_ENTRIES = {"hot": 1, None: 2, "key7": 3, "unused": 4}


@pytest.fixture
def rows(spark):
    return create_local_dataframe(spark, SKEWED_ROWS, "id bigint, key string")


@pytest.fixture
def entries(spark):
    return create_local_dataframe(
        spark, LOOKUP_ENTRIES.items(), "key string, value int"
    )


@pytest.mark.parametrize("join", [salted_join, lookup_join])
def test_joins_distribute_hot_key_across_partitions(
    large_scale_plans, rows, entries, join
):
    joined = join(rows, entries, ["key"], salt_by=["id"])
    assert_same_rows(
        joined, [(n, key, LOOKUP_ENTRIES.get(key)) for n, key in SKEWED_ROWS]
    )
    assert "Broadcast" not in get_physical_plan(joined)
    assert max_partition_fraction(joined) < 0.25


def test_salting_replicates_lookup_rows_only_for_hot_keys(rows):
    _, replicated, _ = salt_join_sides(
        rows, rows.select("key").distinct(), ["key"], salt_by=["id"]
    )
    replica_counts = Counter(row.key for row in replicated.collect())
    assert replica_counts.pop("hot") >= 8
    assert set(replica_counts.values()) == {1}


def test_salted_join_matches_hot_key_across_numeric_types(spark):
    df = spark.range(3000).withColumn("key", F.lit(7).cast("int"))
    joined = salted_join(
        df,
        create_local_dataframe(spark, [(7, 1)], "key bigint, value int"),
        ["key"],
        salt_by=["id"],
    )
    assert (
        "_salt" in get_physical_plan(joined)
        and joined.filter("value = 1").count() == 3000
    )


def test_join_skips_salting_without_hot_keys(rows, entries):
    assert "_salt" not in get_physical_plan(
        salted_join(rows.filter("key <> 'hot'"), entries, ["key"], salt_by=["id"])
    )


def test_lookup_join_broadcasts_only_below_size_threshold(rows, entries, monkeypatch):
    monkeypatch.setattr("marque.plans.joins.BROADCAST_BYTES", 1000)
    assert "_salt" not in get_physical_plan(
        lookup_join(rows, entries, ["key"], salt_by=["id"])
    )
    padded = entries.withColumn("padding", F.lit("x" * 300))
    assert "_salt" in get_physical_plan(
        lookup_join(rows, padded, ["key"], salt_by=["id"])
    )


def test_group_aggregates_are_joined_to_every_row_in_group(large_scale_plans, rows):
    sizes = Counter(key for _, key in SKEWED_ROWS)
    result = with_group_aggregates(
        rows,
        ["key"],
        [F.count("*").alias("size")],
        salt_by=["id"],
        having=F.col("size") > 3,
    )
    assert_same_rows(
        result,
        [(n, key, sizes[key] if sizes[key] > 3 else None) for n, key in SKEWED_ROWS],
    )
    assert max_partition_fraction(result) < 0.25


def test_key_filter_is_null_safe_and_does_not_duplicate_rows(rows, entries):
    keys = entries.select("key")
    assert_same_rows(
        build_key_filter(keys.union(keys))(rows),
        [row for row in SKEWED_ROWS if row[1] in LOOKUP_ENTRIES],
    )


def test_row_index_is_contiguous_across_partitions(large_scale_plans, rows):
    indexed = with_row_index(rows, [F.col("key").asc_nulls_last(), "id"])
    sorted_rows = sorted(SKEWED_ROWS, key=lambda row: (row[1] is None, row[1], row[0]))
    assert_same_rows(indexed, [(*row, index) for index, row in enumerate(sorted_rows)])
    assert max_partition_fraction(indexed) < 0.25


def test_prefix_sum_accumulates_across_partitions(large_scale_plans, rows):
    totals = with_exclusive_prefix_sum(rows, ["id"], "id", "before").select(
        "id", "before"
    )
    assert_same_rows(
        totals,
        zip(range(len(SKEWED_ROWS)), accumulate(range(len(SKEWED_ROWS)), initial=0)),
    )


def test_only_hot_keys_are_split_into_blocks_with_skewed_sort_column(rows):
    result = (
        with_hot_key_blocks(
            rows.withColumn("id", F.col("id") ** 4), "key", "id", "block"
        )
        .orderBy("id")
        .collect()
    )
    blocks = grouped((row.key, row.block) for row in result)
    hot_key_blocks = blocks.pop("hot")
    assert hot_key_blocks == sorted(hot_key_blocks)
    assert max(Counter(hot_key_blocks).values()) < len(SKEWED_ROWS) / 50
    assert all(
        block is None for key, block_ids in blocks.items() if key for block in block_ids
    )


@pytest.mark.parametrize("keep", [materialize, materialize_to_parquet])
def test_materialization_writes_files_to_checkpoint_dir(spark, rows, keep):
    def list_part_files():
        return set(Path(urlparse(get_checkpoint_dir(spark)).path).rglob("part-*"))

    files_before = list_part_files()
    materialized = keep(rows)
    assert list_part_files() - files_before
    assert_same_rows(materialized, SKEWED_ROWS)


def test_row_index_survives_loss_of_shuffle_files_and_cached_blocks(
    spark, large_scale_plans, rows
):
    indexed = with_row_index(rows, ["id"])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert_same_rows(indexed, [(n, key, n) for n, key in SKEWED_ROWS])


def test_limit_task_size_keeps_stricter_settings_and_restores_config(spark):
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        original_conf = spark.conf.getAll
        with limit_task_size(spark, 0):
            assert get_shuffle_partitions(spark) == 8
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1024"
            assert spark.conf.get(
                "spark.sql.adaptive.advisoryPartitionSizeInBytes"
            ) == str(BYTES_PER_TASK)
        with limit_task_size(spark, 100 * ROWS_PER_TASK + 1):
            assert get_shuffle_partitions(spark) == 101
        assert spark.conf.getAll == original_conf


def create_cluster_session(checkpoint_dir):
    session = Mock(conf={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = create_cluster_session("hdfs:///shared/")
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(create_cluster_session(None))
