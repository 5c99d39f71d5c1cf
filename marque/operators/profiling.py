"""Profiling statistics for supplier deliveries and training tables."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.aggregates import is_conflicting, is_labelled, total
from marque.functions.vins import wmi
from marque.operators.records import label_values, explode_labels
from marque.schemas import LABELS

# 2^14 registers give a standard error of 0.8%.
_HLL_BITS = 14

# Per-partition sketches are first merged into this many groups to keep the final merge small.
_SKETCH_GROUPS = 512


def value_counts(
    records: DataFrame,
    profiled_labels: Sequence[str],
    labels: Sequence[str] = LABELS,
    key: str = "vin",
) -> DataFrame:
    """Count distinct records and distinct keys per value of ``profiled_labels``. Null keys are not counted."""
    return (
        label_values(
            records.select(key, *labels).distinct(), profiled_labels, keep=[key]
        )
        .groupBy("label_name", "label_value")
        .agg(F.count(key).alias("records"), F.count_distinct(key).alias(f"{key}s"))
    )


def sketch_value_counts(
    records: DataFrame, profiled_labels: Sequence[str], key: str = "vin"
) -> DataFrame:
    """Count records and estimate distinct keys per value of ``profiled_labels``. Only sketches are shuffled."""
    # Hash the keys because the HLL sketch skips empty strings, which are valid keys here.
    hashed_records = records.filter(F.col(key).isNotNull()).withColumn(
        key, F.xxhash64(key)
    )
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(key, _HLL_BITS))
    return (
        label_values(hashed_records, profiled_labels, keep=[key])
        .groupBy("label_name", "label_value")
        .agg(F.count("*").alias("records"), estimate.alias(f"approx_{key}s"))
    )


def find_frequent_keys(
    records: DataFrame, min_share: float = 0.005, key: str = "vin"
) -> DataFrame:
    """Find all keys with at least ``min_share`` of the records, and none with under half of that, in a single pass.

    A frequent-items sketch tracking m items has an error of at most 3.5 / m of the rows. With m = 20 / min_share this
    is less than a quarter of ``min_share``, so a threshold of three quarters guarantees both bounds.
    """
    max_tracked = F.lit(math.ceil(20 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    sketch = F.call_function("approx_top_k_accumulate", F.col(key), max_tracked)
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        records.filter(F.col(key).isNotNull())
        .groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        # Group by a constant so that empty input yields no group. Spark cannot merge an empty set of sketches.
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("rows"))
        .select(
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= F.col("rows") * (0.75 * min_share))
        .select(F.col("item").alias(key), F.col("count").alias("approx_records"))
    )


def profile_missing_labels(
    records: DataFrame, labels: Sequence[str] = LABELS, key: str = "vin"
) -> DataFrame:
    """Count each label's nulls in the distinct records, split by whether they can be imputed from the same key."""

    def null_stats(label: str) -> Column:
        return F.struct(
            F.count_if(F.col(label).isNull()).alias("missing"),
            is_labelled(label, key).alias("known"),
            is_conflicting(label, key).alias("contested"),
        ).alias(label)

    def summary_metrics(label: str) -> dict[str, Column]:
        null_count, has_label, has_conflict = (
            F.col(label)[field] for field in ("missing", "known", "contested")
        )
        return {
            "records": total("records"),
            "missing": total(null_count),
            "inferable": total(null_count, has_label & ~has_conflict),
            "ambiguous": total(null_count, has_conflict),
            "unfillable": total(null_count, ~has_label),
        }

    per_key = records.select(key, *labels).distinct().groupBy(key)
    return per_key.agg(F.count("*").alias("records"), *map(null_stats, labels)).agg(
        explode_labels(labels, summary_metrics)
    )


def compute_training_funnel(
    records: DataFrame,
    label: str = "model",
    labels: Sequence[str] = LABELS,
    key: str = "vin",
) -> DataFrame:
    """Count the rows and keys remaining after each step from raw records to the training table.

    A key's row count at each step depends only on its own records, so all five steps are computed in one scan.
    """
    is_conflict_free = ~is_conflicting(label, key)
    pair_count = F.count("*")
    rows_by_step = {
        "raw": F.sum("copies"),
        "distinct": F.sum("records"),
        "good": F.when(is_conflict_free, F.sum("records")),
        "pairs": F.when(is_conflict_free, pair_count),
        "labelled": F.when(is_conflict_free & is_labelled(label, key), pair_count),
    }
    per_key = (
        records.groupBy(key, *labels)
        .count()
        .groupBy(key, label)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("records"))
        .groupBy(key)
        .agg(*(row_count.alias(step) for step, row_count in rows_by_step.items()))
    )
    steps = (
        F.struct(
            F.lit(step_no).alias("step_no"),
            F.lit(step).alias("step"),
            total(step).alias("row_count"),
            F.count_if(F.col(step).isNotNull() & F.col(key).isNotNull()).alias(
                f"{key}s"
            ),
        )
        for step_no, step in enumerate(rows_by_step, 1)
    )
    return per_key.agg(F.inline(F.array(*steps)))


def profile_manufacturer_prefixes(
    pairs: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Return the row count, distinct key count and sorted distinct labels for each manufacturer prefix."""
    return pairs.groupBy(wmi(key).alias("wmi")).agg(
        F.count("*").alias("pairs"),
        F.count_distinct(key).alias(f"{key}s"),
        F.sort_array(F.collect_set(label)).alias(f"{label}s"),
    )


def compute_daily_label_counts(records: DataFrame) -> DataFrame:
    """Count records per report date and make, along with the nulls in each other label. Supports streaming input."""
    null_counts = (
        F.count_if(F.col(label).isNull()).alias(f"missing_{label}")
        for label in LABELS
        if label != "make"
    )
    return (
        records.filter(F.col("reported_at").isNotNull())
        .groupBy(F.col("reported_at").cast("date").alias("report_date"), "make")
        .agg(F.count("*").alias("records"), *null_counts)
    )
