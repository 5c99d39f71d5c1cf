"""Order-dependent operations that avoid sorting a whole table or a hot key in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marque.functions.arrays import array_literal
from marque.plans.staging import materialize, get_shuffle_partitions

_PART, _ROW = "_part", "_row"
_BLOCKS_PER_PARTITION = 16
_SAMPLES_PER_BLOCK = 16
_HOT_KEY_MIN_BLOCKS = 4

# monotonically_increasing_id stores the row's index within its partition in the low 33 bits.
_ROW_MASK = (1 << 33) - 1


def row_index_in_partition() -> Column:
    """Return each row's zero-based index within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)


def _range_partition_and_sort(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort. Range bounds are sampled, so materialize to give all readers the same partitions."""
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {_PART: F.spark_partition_id(), _ROW: row_index_in_partition()}
    return materialize(sorted_rows.withColumns(position_cols))


def _partition_offset(partitioned: DataFrame, weight: Column) -> Column:
    """Return the sum of ``weight`` over all preceding partitions. Collects one total per partition to the driver."""
    totals = dict(partitioned.groupBy(_PART).agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    return array_literal(list(offsets), "bigint")[F.col(_PART)]


def with_row_index(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive, zero-based row index in the given order."""
    partitioned = _range_partition_and_sort(rows, order_by)
    return partitioned.withColumn(
        output_col, _partition_offset(partitioned, F.lit(1)) + F.col(_ROW)
    ).drop(_PART, _ROW)


def with_exclusive_prefix_sum(
    rows: DataFrame, order_by: Sequence[Column | str], weight: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer column ``weight`` over all preceding rows in the given order."""
    partitioned = _range_partition_and_sort(rows, order_by)
    window = (
        Window.partitionBy(_PART)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_sum = F.sum(weight).over(window) - F.col(weight)
    return partitioned.withColumn(
        output_col, _partition_offset(partitioned, F.col(weight)) + local_sum
    ).drop(_PART, _ROW)


def with_hot_key_blocks(
    rows: DataFrame, key: str, order_col: str, output_col: str
) -> DataFrame:
    """Add a block ID that splits each hot key into contiguous ranges of ``order_col``, a unique numeric column.

    Block boundaries are quantiles of ``order_col``, so each block is a small fraction of a shuffle partition for any
    distribution of values. Keys smaller than a quarter of a partition are not split and get a null block ID.
    Boundaries and hot keys are estimated from a sample whose size depends only on the shuffle partition count. The
    sample affects how work is distributed, never the result.
    """
    num_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_BLOCK * num_blocks / max(rows.count(), 1))
    sample = (
        rows.sample(fraction, seed=1)
        .select(F.xxhash64(key), F.col(order_col).cast("double"))
        .toArrow()
    )
    fingerprints, counts = np.unique(sample[0], return_counts=True)
    hot_keys = fingerprints[counts >= _HOT_KEY_MIN_BLOCKS * _SAMPLES_PER_BLOCK].tolist()
    if not hot_keys:
        return rows.withColumn(output_col, F.lit(None).cast("int"))

    splits = np.unique(sample[1])[::_SAMPLES_PER_BLOCK].tolist()
    binned = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol=order_col, outputCol=output_col
    ).transform(rows)
    return binned.withColumn(
        output_col,
        F.when(F.xxhash64(key).isin(hot_keys), F.col(output_col).cast("int")),
    )
