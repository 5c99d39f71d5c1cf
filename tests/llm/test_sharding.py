"""Tests that consistent-hash sharding is balanced, complete, follows the hash ring and reassigns few rows."""

from bisect import bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marque.llm.sharding import assign_shards, build_ring, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import assert_same_rows, grouped

TEXTS = [f"text {n}" for n in range(4003)]


@pytest.fixture(scope="module")
def assigned(spark):
    return assign_shards(documents(spark, TEXTS), 16)


def get_shard_sizes(assignments):
    slots_by_shard = grouped(assignments)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return {shard: len(slots) for shard, slots in slots_by_shard.items()}


def test_shard_sizes_differ_by_at_most_one_with_hot_key(spark, large_scale_plans):
    texts = [*TEXTS, *["hot"] * 2000, *EDGE_CASE_TEXTS]
    shard_sizes = get_shard_sizes(
        collect_by_doc_id(assign_shards(documents(spark, texts), 16), "shard", "slot")
    )
    assert sorted(shard_sizes) == list(range(16))
    assert sum(shard_sizes.values()) == len(texts)
    assert max(shard_sizes.values()) - min(shard_sizes.values()) == 1


def test_assignment_skips_only_full_shards_on_hash_ring(spark):
    ring, capacity = build_ring(16, 4), 276
    sharded_df = assign_shards(documents(spark, TEXTS), 16, slack=0.1, virtual_nodes=4)
    rows = sharded_df.withColumn(
        "point", F.shiftrightunsigned(F.xxhash64("text"), 12)
    ).collect()
    shard_sizes = get_shard_sizes((row.shard, row.slot) for row in rows)
    n_skipped = 0
    assert max(shard_sizes.values()) == capacity
    for row in rows:
        node = bisect_right([point for point, _ in ring], row.point)
        while (shard := ring[node % len(ring)][1]) != row.shard:
            assert shard_sizes[shard] == capacity
            node, n_skipped = node + 1, n_skipped + 1
    assert n_skipped


def test_adding_a_shard_reassigns_few_rows(spark, assigned):
    resharded_df = assign_shards(documents(spark, TEXTS), 17)
    assert sum(
        old != new
        for old, new in zip(
            collect_by_doc_id(assigned, "shard"),
            collect_by_doc_id(resharded_df, "shard"),
        )
    ) < 0.15 * len(TEXTS)


def test_duplicate_texts_share_a_shard(spark):
    texts = TEXTS + TEXTS[:600] + TEXTS[:100]
    shards_by_text = grouped(
        collect_by_doc_id(assign_shards(documents(spark, texts), 16), "text", "shard")
    )
    assert all(len(set(shards)) == 1 for shards in shards_by_text.values())


def test_assignments_are_independent_of_partitioning(
    spark, assigned, large_scale_plans
):
    assert_same_rows(
        assign_shards(documents(spark, TEXTS).repartition(3), 16), assigned
    )


def test_fewer_rows_than_shards(spark):
    assert set(
        Counter(
            collect_by_doc_id(
                assign_shards(documents(spark, ["a", "a", None]), 16), "shard"
            )
        ).values()
    ) == {1}


def test_shard_files_are_written_in_slot_order(
    spark, assigned, tmp_path, large_scale_plans
):
    write_shards(assigned, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(*assigned.columns), assigned
    )
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for path in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(path)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
