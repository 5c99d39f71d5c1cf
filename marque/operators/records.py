"""Basic operations on labelled records: deduplicate, sort, filter by key, and unpivot labels."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marque.plans.ordering import with_row_index
from marque.schemas import RECORD_COLUMNS


def distinct_records(
    records: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    """Deduplicate on ``columns``, treating nulls as equal, and add each group's row count and lowest record ID."""
    return records.groupBy(*columns).agg(
        F.count("*").alias("copies"), F.min("record_id").alias("first_record_id")
    )


def _key_order(key: str) -> list[Column]:
    return [F.col(key).asc_nulls_last(), F.col("first_record_id")]


def with_sort_position(deduplicated: DataFrame, key: str = "vin") -> DataFrame:
    """Add a 1-based ``sort_position`` to deduplicated records, ordered by key with nulls last."""
    indexed = with_row_index(deduplicated, _key_order(key))
    return indexed.select(
        (F.col("position") + 1).alias("sort_position"), *deduplicated.columns
    )


def get_first_records(
    deduplicated: DataFrame, limit: int, key: str = "vin"
) -> DataFrame:
    """Return the first ``limit`` deduplicated records in key order. A per-partition top-N avoids a full sort."""
    head = deduplicated.orderBy(*_key_order(key)).limit(limit)
    return head.select(
        F.row_number().over(Window.orderBy(*_key_order(key))).alias("sort_position"),
        "*",
    )


def get_records_for_keys(
    records: DataFrame, key_values: Sequence[str], key: str = "vin"
) -> DataFrame:
    """Return the distinct records for the given keys. The filter is pushed down to the scan."""
    return distinct_records(records.filter(F.col(key).isin(list(key_values))))


def get_non_null_labels(records: DataFrame, label: str, key: str = "vin") -> DataFrame:
    """Select the key and label from records where both are non-null."""
    return records.select(key, label).filter(
        F.col(key).isNotNull() & F.col(label).isNotNull()
    )


def explode_labels(
    labels: Sequence[str], build_fields: Callable[[str], dict[str, Column]]
) -> Column:
    """Return a generator column that emits one row per label, with ``label_name`` and the ``build_fields`` columns."""

    def build_row(label: str) -> Column:
        columns = (value.alias(name) for name, value in build_fields(label).items())
        return F.struct(F.lit(label).alias("label_name"), *columns)

    return F.inline(F.array(*map(build_row, labels)))


def label_values(
    records: DataFrame, labels: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null labels into ``label_name`` and a string ``label_value``, retaining the ``keep`` columns."""
    values = [F.col(label).cast("string").alias(label) for label in labels]
    return records.unpivot(list(keep), values, "label_name", "label_value").filter(
        F.col("label_value").isNotNull()
    )
