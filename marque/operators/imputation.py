"""Impute missing labels from other records with the same key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marque.plans.joins import lookup_join
from marque.plans.ordering import with_hot_key_blocks
from marque.schemas import LABELS

_BLOCK = "_block"
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def _get_block_fill_values(
    df: DataFrame, labels: Sequence[str], key: str, order_by: str
) -> DataFrame:
    """Return fill values for each hot key block's leading nulls: the last preceding value, else the key's first."""

    def boundary_values(label: str) -> Column:
        non_null_order = F.when(F.col(label).isNotNull(), F.col(order_by))
        return F.struct(
            F.min_by(label, non_null_order).alias("first"),
            F.max_by(label, non_null_order).alias("last"),
        ).alias(label)

    def fill_value(label: str) -> Column:
        key_window = Window.partitionBy(key).orderBy(_BLOCK)
        return F.coalesce(
            F.last(F.col(label)["last"], ignorenulls=True).over(
                key_window.rowsBetween(_START, -1)
            ),
            F.first(F.col(label)["first"], ignorenulls=True).over(
                key_window.rowsBetween(_START, _END)
            ),
        ).alias(f"_opening_{label}")

    per_block = (
        df.filter(F.col(_BLOCK).isNotNull())
        .groupBy(key, _BLOCK)
        .agg(*map(boundary_values, labels))
    )
    return per_block.select(key, _BLOCK, *map(fill_value, labels))


def fill_in_order(
    records: DataFrame,
    labels: Sequence[str] = LABELS,
    key: str = "vin",
    order_by: str = "record_id",
) -> DataFrame:
    """Forward-fill null labels within each key, then backfill leading nulls. Records with a null key are dropped.

    A window partitioned by key alone would sort a hot key in a single task. Instead, hot keys are split into blocks,
    each block is joined to its initial fill values, and the window runs per block. The records are shuffled once.
    """

    def fill_label(label: str) -> Column:
        block_window = Window.partitionBy(key, _BLOCK).orderBy(order_by)
        return F.coalesce(
            F.last(label, ignorenulls=True).over(block_window.rowsBetween(_START, 0)),
            F.col(f"_opening_{label}"),
            F.first(label, ignorenulls=True).over(
                block_window.rowsBetween(_START, _END)
            ),
        )

    df = with_hot_key_blocks(records, key, order_by, _BLOCK).filter(
        F.col(key).isNotNull()
    )
    df = lookup_join(
        df,
        _get_block_fill_values(df, labels, key, order_by),
        [key, _BLOCK],
        salt_by=[order_by],
    )
    return df.withColumns({label: fill_label(label) for label in labels}).select(
        *records.columns
    )
