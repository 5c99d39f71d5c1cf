"""Build training examples from records: one mapped label per key, with missing labels imputed.

The training table holds the distinct (key, label) pairs of all conflict-free keys, with null labels imputed from
the same key. It can be derived from three label statistics per key, so it needs only one aggregation and no window
or join on the key. New records can be merged incrementally without rereading earlier ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.operators.mapping import map_labels

_LABEL_STATS_COLUMNS = ("lowest", "highest", "has_gap")


def aggregate_label_stats(
    records: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Compute each key's minimum and maximum label, and whether any of its labels is null. Supports streaming input."""
    return (
        records.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.min(label).alias("lowest"),
            F.max(label).alias("highest"),
            F.bool_or(F.isnull(label)).alias("has_gap"),
        )
    )


def get_changed_label_stats(
    existing_stats: DataFrame, new_stats: DataFrame, key: str = "vin"
) -> DataFrame:
    """Return the merged label statistics for keys that ``new_stats`` adds or changes. The merge is idempotent."""
    previous = F.col("before")
    merged_stats = {
        "lowest": F.least("lowest", previous["lowest"]),
        "highest": F.greatest("highest", previous["highest"]),
        "has_gap": F.greatest("has_gap", previous["has_gap"]),
    }
    return (
        new_stats.join(
            existing_stats.select(key, F.struct(*_LABEL_STATS_COLUMNS).alias("before")),
            key,
            "left",
        )
        .withColumns(merged_stats)
        .filter(~F.struct(*_LABEL_STATS_COLUMNS).eqNullSafe(previous))
        .drop("before")
    )


def with_training_label(
    label_stats: DataFrame, mappings: DataFrame | None, label: str = "model"
) -> DataFrame:
    """Add each key's mapped label and training weight, ``copies``. Both are null unless it has exactly one value.

    An imputed (key, label) pair is kept alongside the observed pair, so a key with a missing label has a weight of 2.
    """
    is_trainable = F.col("lowest") == F.col("highest")
    copies = F.col("has_gap").cast("int") + 1
    labelled = label_stats.withColumns(
        {
            label: F.when(is_trainable, F.col("lowest")),
            "copies": F.when(is_trainable, copies),
        }
    )
    return labelled if mappings is None else map_labels(labelled, mappings, label)


def get_trainable_keys(
    labelled: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Return the keys eligible for training, with their label and number of ``copies``."""
    return labelled.filter(F.col("copies").isNotNull()).select(key, label, "copies")


def expand_training_rows(
    labelled: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Explode each trainable key into one row per copy. ``copy`` distinguishes a key's rows for fold assignment."""
    return labelled.select(
        key, label, F.explode(F.sequence(F.lit(1), "copies")).alias("copy")
    )


def compute_merge_actions(
    target: DataFrame, changes: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Compute each key's ``action`` when merging ``changes`` into a training table: insert, update, delete or keep.

    Deleted keys are reported with their previous values. Keys that are trainable neither before nor after are omitted.
    """
    old, new = F.col("old"), F.col("new")
    is_trainable = new["copies"].isNotNull()
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull() | (new["copies"] == old["copies"]), "keep")
        .when(is_trainable, "update")
        .otherwise("delete")
    )
    weighted_label = F.struct(label, "copies")
    return (
        target.select(key, weighted_label.alias("old"))
        .join(changes.select(key, weighted_label.alias("new")), key, "full")
        .filter(old.isNotNull() | is_trainable)
        .select(
            key,
            action.alias("action"),
            F.when(is_trainable, new).otherwise(old).alias("pair"),
        )
        .select(key, "action", "pair.*")
    )
