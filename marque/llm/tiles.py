"""Tiled all-pairs comparison within groups, with bounded task size and without materializing a row per pair.

Each query row (``visitor`` is true) is compared with each candidate row (``visitor`` is false) in its group. Both
sides are hash-partitioned into blocks of limited weight. A tile pairs one query block with one candidate block.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.aggregates import total
from marque.plans.joins import salted_join, with_group_aggregates
from marque.plans.staging import materialize_to_parquet


def _assign_tiles(memberships: DataFrame, weight: Column, max_weight: int) -> DataFrame:
    """Replicate each membership row once for every tile that contains its block."""
    is_query = F.col("visitor")
    n_rows = F.col("visitor_parts")
    n_cols = F.col("host_parts")
    block_counts = [
        F.ceil(total(weight, where=is_query) / max_weight).alias("visitor_parts"),
        F.ceil(total(weight, where=~is_query) / max_weight).alias("host_parts"),
    ]
    with_counts = with_group_aggregates(
        memberships, ["group"], block_counts, salt_by=["doc_id"]
    ).filter((n_rows > 0) & (n_cols > 0))
    block = F.pmod(F.xxhash64("doc_id"), F.when(is_query, n_rows).otherwise(n_cols))
    other_block = F.col("tile")
    return (
        with_counts.withColumn(
            "tile",
            F.explode(
                F.sequence(F.lit(0), F.when(is_query, n_cols).otherwise(n_rows) - 1)
            ),
        )
        .withColumn(
            "tile",
            F.when(is_query, block * n_cols + other_block).otherwise(
                other_block * n_cols + block
            ),
        )
        .drop("visitor_parts", "host_parts")
    )


def _tile_bounds(table: pa.Table) -> np.ndarray:
    group = table["group"].to_numpy()
    tile = table["tile"].to_numpy()
    return np.flatnonzero(
        np.concatenate(
            [[True], (group[1:] != group[:-1]) | (tile[1:] != tile[:-1]), [True]]
        )
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Realign sorted batches to tile boundaries so that no tile is split across batches."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        offsets = _tile_bounds(table)[:-1]
        pending = table.slice(offsets[-1]).to_batches()
        if len(offsets) > 1:
            yield table.slice(0, offsets[-1]), offsets
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, len(table)])


def compare_in_tiles(
    memberships: DataFrame,
    payloads: DataFrame,
    weight: Column,
    max_weight: int,
    compare: Callable[[pa.Table, np.ndarray], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to all tiles, limiting each side of a tile to approximately ``max_weight``.

    ``memberships`` is a materialized table of ``(group, doc_id, visitor, ...)``, and ``payloads`` holds the data to
    compare for each ``doc_id``. ``compare`` receives a table of complete tiles, each with its candidate rows first,
    and the tile offsets.
    """
    # Replicate the rows before attaching payloads. Salting the join avoids skew from documents that are in many tiles.
    assignments = materialize_to_parquet(
        _assign_tiles(memberships, F.least(weight, F.lit(max_weight)), max_weight)
    )
    return (
        salted_join(
            assignments, payloads, ["doc_id"], salt_by=["group", "tile"], how="inner"
        )
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "visitor", "doc_id")
        .mapInArrow(
            lambda batches: (
                out for tiles in _rebatch_by_tile(batches) for out in compare(*tiles)
            ),
            schema,
        )
    )
