"""Best-fit bin packing of pieces into training sequences, in bulk-synchronous steps.

Each step range-sorts the unplaced pieces together with the gaps (remaining capacity) of the open sequences, longest
first. A prefix sum over that order counts the free gaps, and a piece's best fit, the smallest free gap that holds it,
is the preceding gap at the same level of that sum. Pieces competing for the same gap fall on different levels, so
their rank resolves the conflict. The gaps are then updated for the next step.

The client collects only size histograms of the pieces and gaps, whose row count is at most twice the capacity.
It uses them to decide how many sequences to open, never more than any packing would need from the current state.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marque.functions.arrays import array_literal
from marque.llm.columns import left_join_results
from marque.plans.joins import unique_column_name
from marque.plans.ordering import with_row_index, with_exclusive_prefix_sum
from marque.plans.staging import materialize_to_parquet

# A step's state has one row per unplaced piece (item, size), per gap (sequence_id, size), and per piece placed in
# that step (item, sequence_id, offset).
_STATE_COLUMNS = ("item", "sequence_id", "size", "offset")

# Gaps are split into at most this many slots per unplaced piece, with a minimum of one slot per gap.
_SLOTS_PER_PIECE = 4


def _select_state_columns(rows: DataFrame) -> DataFrame:
    return rows.select(
        *(
            (F.col(c) if c in rows.columns else F.lit(None)).cast("bigint").alias(c)
            for c in _STATE_COLUMNS
        )
    )


def _compute_size_histograms(
    state: DataFrame, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the unplaced pieces and the gaps by size."""
    counts = np.zeros((2, capacity + 1), np.int64)
    histogram = (
        state.filter(F.col("size").isNotNull())
        .groupBy("size")
        .agg(F.count("item"), F.count("sequence_id"))
    )
    for size, *size_counts in histogram.collect():
        counts[:, size] = size_counts
    return counts[0], counts[1]


def _reverse_cumsum(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts[::-1])[::-1]


def min_sequences_needed(pieces: np.ndarray, gaps: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts for each size up to the capacity.

    For every size, pieces of at least that size must fit in gaps of at least that size, by total length and by count.
    """
    capacity = len(pieces) - 1
    sizes = np.arange(len(pieces))
    lower_bound = max(0, -(-_reverse_cumsum((pieces - gaps) * sizes).max() // capacity))
    cum_pieces = _reverse_cumsum(pieces)
    cum_gaps = _reverse_cumsum(gaps)
    for size in np.flatnonzero(pieces):
        lower_bound = max(
            lower_bound,
            -((cum_gaps[size::size].sum() - cum_pieces[size]) // (capacity // size)),
        )
    return int(lower_bound)


def _plan_slots(pieces: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot size (the longest unplaced piece that fits) and slot count for each gap size.

    Slots let a large gap accept many short pieces in one step.
    """
    sizes = np.arange(len(pieces))
    slot_sizes = np.maximum.accumulate(np.where(pieces > 0, sizes, 0))
    max_slots = -(-_SLOTS_PER_PIECE * pieces.sum() // gaps[slot_sizes > 0].sum())
    return slot_sizes, np.minimum(sizes // np.maximum(slot_sizes, 1), max_slots)


def _split_gaps_into_slots(
    gaps: DataFrame, slot_sizes: np.ndarray, counts: np.ndarray
) -> DataFrame:
    """Split gaps into slots. Slot 0 also takes the remainder."""
    gap = F.col("gap")
    slot_size, count = (
        array_literal(values.tolist(), "bigint")[gap.cast("int")]
        for values in (slot_sizes, counts)
    )
    return (
        gaps.select("sequence_id", F.col("size").alias("gap"))
        .withColumn("slot", F.explode(F.sequence(F.lit(0), count - 1)))
        .withColumn(
            "size",
            F.when(F.col("slot") == 0, gap - (count - 1) * slot_size).otherwise(
                slot_size
            ),
        )
    )


def _sweep(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """Assign each piece the ``sequence_id`` and ``gap`` of its best-fit slot, if any. Also keep one row per gap."""
    is_piece = F.col("item").isNotNull()
    events = pieces.select("item", "size").unionByName(slots, allowMissingColumns=True)
    order = [
        F.desc("size"),
        F.asc_nulls_first("item"),
        F.desc("slot"),
        F.desc("sequence_id"),
    ]
    prefix_sums = with_exclusive_prefix_sum(
        events.withColumn("change", F.when(is_piece, -1).otherwise(1)),
        order,
        "change",
        "free",
    )
    # Each level has at most one slot and one piece per size, so window partitions do not grow with the data.
    level_window = Window.partitionBy(F.col("free") - is_piece.cast("int")).orderBy(
        *order
    )
    match_columns = {
        name: F.when(is_piece, F.lag(name).over(level_window)).otherwise(F.col(name))
        for name in ("sequence_id", "gap")
    }
    return (
        prefix_sums.withColumns(match_columns)
        .filter(is_piece | (F.col("slot") == 0))
        .select("item", "size", "sequence_id", "gap")
    )


def _update_state(assignments: DataFrame, capacity: int) -> DataFrame:
    """Place matched pieces at consecutive offsets in their gaps and reduce the gap sizes accordingly."""
    is_piece = F.col("item").isNotNull()
    is_unmatched = F.col("sequence_id").isNull()
    sequence_window = Window.partitionBy(
        "sequence_id", F.when(is_unmatched, F.col("item"))
    ).orderBy(F.asc_nulls_last("item"))
    used = F.sum(F.when(is_piece, F.col("size"))).over(
        sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = F.col("gap") - F.coalesce(used, F.lit(0))
    size = F.when(is_unmatched, F.col("size")).when(~is_piece, remaining)
    return _select_state_columns(
        assignments.withColumns(
            {"size": size, "offset": F.when(is_piece, capacity - remaining)}
        )
    )


def _initialize_state(items: DataFrame, capacity: int) -> DataFrame:
    """Open a sequence for each piece over half the capacity, as no two fit together. Its id is the item index."""
    is_long = F.col("size") * 2 > capacity
    long_items = items.filter(is_long).withColumn("sequence_id", F.col("item"))
    placements = long_items.select("item", "sequence_id", F.lit(0).alias("offset"))
    gaps = long_items.select("sequence_id", (capacity - F.col("size")).alias("size"))
    return reduce(
        DataFrame.union,
        map(_select_state_columns, (placements, gaps, items.filter(~is_long))),
    )


def _place(items: DataFrame, capacity: int) -> DataFrame:
    """Return ``(item, sequence_id, offset)`` for materialized ``(item, size)`` rows indexed from 0, longest first."""
    states = [_initialize_state(items, capacity)]
    piece_counts, gap_counts = _compute_size_histograms(states[-1], capacity)
    n_open = int(gap_counts.sum())
    while piece_counts.any():
        n_new = min_sequences_needed(piece_counts, gap_counts)
        new_gaps = _select_state_columns(
            items.sparkSession.range(n_open, n_open + n_new).toDF("sequence_id")
        ).fillna(capacity, ["size"])
        n_open, gap_counts[capacity] = n_open + n_new, gap_counts[capacity] + n_new
        active = (
            states[-1]
            .union(new_gaps)
            .filter(F.col("size") >= int(np.flatnonzero(piece_counts)[0]))
        )
        slots = _split_gaps_into_slots(
            active.filter(F.col("item").isNull()),
            *_plan_slots(piece_counts, gap_counts),
        )
        states.append(
            materialize_to_parquet(
                _update_state(
                    _sweep(active.filter(F.col("item").isNotNull()), slots), capacity
                )
            )
        )
        piece_counts, gap_counts = _compute_size_histograms(states[-1], capacity)
    return (
        reduce(DataFrame.union, states).filter(F.col("offset").isNotNull()).drop("size")
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within it. Sequences are filled contiguously from offset 0.

    Every row is a piece, including duplicates. A ``length`` that is not between 1 and ``capacity`` raises an
    error. ``order`` breaks ties between pieces of equal length, so the result does not depend on physical row order.
    The other columns are materialized once and shuffled once, regardless of the number of steps.
    """
    row_id_col = unique_column_name(pieces, "row")
    materialized = materialize_to_parquet(
        pieces.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    length_error = F.raise_error(
        F.lit(f"Every piece must have a length from 1 to {capacity}.")
    )
    size = (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(length_error)
        .cast("bigint")
    )
    sort_keys = materialized.select(
        F.col(row_id_col).alias("row"),
        size.alias("size"),
        F.struct(*order).alias("rank"),
    )
    items = with_row_index(sort_keys, [F.desc("size"), "rank", "row"], "item")
    placements = (
        _place(items.select("item", "size"), capacity)
        .join(items.select("item", "row"), "item")
        .drop("item")
    )
    return left_join_results(materialized, placements, {"row": F.col(row_id_col)}).drop(
        row_id_col
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    columns = (
        token_ids.alias("token_ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
    return packed.groupBy("sequence_id").agg(parts).select("sequence_id", *columns)
