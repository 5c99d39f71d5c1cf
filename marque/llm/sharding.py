"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam).

Each shard has many virtual nodes on the hash ring. A row maps to the first node clockwise from its key's hash, and
overflows to the following nodes while their shards are full. This bounds each shard's load, and most rows keep their
shard when a shard or more rows are added.

All rows in an arc between two nodes share the same probe sequence. Allocation is therefore planned from per-arc row
counts, and a range sort gives each row its position within its arc.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence

import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.llm.columns import left_join_results
from marque.plans.joins import unique_column_name, with_group_aggregates
from marque.plans.ordering import with_row_index
from marque.plans.staging import materialize_to_parquet
from marque.sources.tables import create_local_dataframe

# Ring points use 52 bits so that they are exactly representable as doubles.
_SPARE_BITS = 12


def build_ring(n_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return each node's ``(point, shard)`` in clockwise order. A shard's points do not depend on the shard count."""
    nodes = (
        (shard, f"{shard}/{node}".encode())
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    return sorted(
        {
            xxhash.xxh64_intdigest(name) >> _SPARE_BITS: shard for shard, name in nodes
        }.items()
    )


def _compute_shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * n_rows / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _allocate_ranges_on_ring(
    arc_counts: Sequence[Sequence], ring: list[tuple[int, int]], capacities: list[int]
) -> Iterator[tuple]:
    """Allocate ``(alone, arc, count)`` groups to position ranges ``(alone, arc, first, end, shard, first_slot)``.

    Rows with duplicate keys are allocated before rows with unique keys (``alone``). Groups advance one node at a time,
    so each node takes its own arc before any overflow. A group is split only when a shard reaches capacity.
    """
    loads, position = [0] * len(capacities), 0
    queues = {False: deque(), True: deque()}
    for is_unique, arc, n_rows in sorted(arc_counts):
        queues[is_unique].append((arc, position, position + n_rows, arc))
        position += n_rows
    for is_unique, queue in queues.items():
        while queue:
            arc, start, end, node = queue.popleft()
            shard = ring[node % len(ring)][1]
            n_assigned = min(end - start, capacities[shard] - loads[shard])
            if n_assigned:
                yield is_unique, arc, start, start + n_assigned, shard, loads[shard]
                loads[shard] += n_assigned
            if start + n_assigned < end:
                queue.append((arc, start + n_assigned, end, node + 1))


def _assign_shard_slots(
    keys: DataFrame, n_shards: int, virtual_nodes: int, slack: float
) -> DataFrame:
    """Return ``(row, shard, slot)`` assignments for materialized ``(row, hash, rank)`` rows."""
    ring = build_ring(n_shards, virtual_nodes)
    bucketizer = Bucketizer(
        splits=[-math.inf, *(point for point, _ in ring), math.inf],
        inputCol="point",
        outputCol="arc",
    )
    keys = with_group_aggregates(
        keys, ["hash"], [(F.count("*") == 1).alias("alone")], salt_by=["row"]
    )
    keys = materialize_to_parquet(
        bucketizer.transform(
            keys.withColumn("point", F.shiftrightunsigned("hash", _SPARE_BITS))
        )
    )
    indexed = with_row_index(
        keys.withColumn("arc", F.col("arc").cast("int")),
        ["alone", "arc", "hash", "rank", "row"],
    )

    # Safe to collect and broadcast: there are at most two groups per arc, and each shard adds at most one extra range.
    arc_counts = indexed.groupBy("alone", "arc").count().collect()
    ranges = _allocate_ranges_on_ring(
        arc_counts,
        ring,
        _compute_shard_capacities(
            sum(n_rows for _, _, n_rows in arc_counts), n_shards, slack
        ),
    )
    schema = (
        "alone boolean, arc int, first bigint, end bigint, shard int, first_slot bigint"
    )
    position = F.col("position")
    return (
        indexed.join(
            F.broadcast(create_local_dataframe(keys.sparkSession, ranges, schema)),
            ["alone", "arc"],
        )
        .filter((position >= F.col("first")) & (position < F.col("end")))
        .select(
            "row",
            "shard",
            (F.col("first_slot") + position - F.col("first")).alias("slot"),
        )
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: str = "text",
    slack: float = 0.0,
    virtual_nodes: int = 128,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its zero-based, contiguous ``slot`` within that shard.

    Without ``slack``, shard row counts differ by at most one. With it, no shard exceeds the mean by more than that
    fraction, and fewer rows move on rebalancing. Rows with the same ``key`` hash to the same point and are allocated
    first, so they are co-located unless such groups alone exceed a shard's capacity. Null is treated as a regular key.
    Every row, including duplicates, gets its own slot, and ``doc_id`` breaks ties. Wide columns are materialized once
    and shuffled once.
    """
    if min(n_shards, virtual_nodes) < 1 or slack < 0:
        raise ValueError(
            "There must be a shard with a node, and the slack cannot be negative."
        )
    row_id_col = unique_column_name(docs, "row")
    staged = materialize_to_parquet(
        docs.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    keys = staged.select(
        F.col(row_id_col).alias("row"),
        F.xxhash64(key).alias("hash"),
        F.col("doc_id").alias("rank"),
    )
    return left_join_results(
        staged,
        _assign_shard_slots(
            materialize_to_parquet(keys), n_shards, virtual_nodes, slack
        ),
        {"row": F.col(row_id_col)},
    ).drop(row_id_col)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet directory partitioned by shard. Multiple tasks can write a shard, one slot range each."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
