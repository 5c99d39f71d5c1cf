"""Detect keys whose records have conflicting label values.

A key conflicts on a label if its records have two or more distinct non-null values for it. Null values never cause
a conflict, and records with a null key never conflict.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.aggregates import (
    unique_value_or_null,
    conflicting_labels,
    conflicting_labels_by_window,
    is_conflicting,
    is_labelled,
    most_frequent,
    total,
)
from marque.functions.vins import section
from marque.operators.records import (
    distinct_records,
    get_non_null_labels,
    label_values,
    explode_labels,
)
from marque.plans.joins import is_hot_key, lookup_join, with_group_aggregates
from marque.plans.staging import materialize, get_shuffle_partitions
from marque.schemas import LABELS

GOOD, BAD = "good", "bad"

# When pairing values, each key gets one slice per VALUES_PER_TILE distinct values in a PROBED_SHARE sample of its
# records. A slice therefore holds at most about 4,096 values, reaching that size when there are no duplicates.
VALUES_PER_TILE = 256
PROBED_SHARE = 1 / 16


def mark_conflicts(
    distinct_df: DataFrame, labels: Sequence[str] = LABELS, key: str = "vin"
) -> DataFrame:
    """Add a ``conflicts`` column to deduplicated records, listing the labels on which each record's key conflicts.

    Regular keys need a single shuffle, with one window checking all labels. Hot keys would skew that window, so they
    are aggregated separately and the result is joined back.
    """
    materialized = materialize(distinct_df)
    is_hot = is_hot_key(materialized, [key])
    regular_records = materialized.filter(~is_hot).withColumn(
        "conflicts", conflicting_labels_by_window(labels, key)
    )
    hot_records = with_group_aggregates(
        materialized.filter(is_hot),
        [key],
        [conflicting_labels(labels, key).alias("conflicts")],
        salt_by=distinct_df.columns,
    )
    return regular_records.unionByName(hot_records)


def status(label: str) -> Column:
    """Return a marked record's ``GOOD`` or ``BAD`` status for a label. All records of a conflicting key are bad."""
    return F.when(F.array_contains("conflicts", label), BAD).otherwise(GOOD)


def split_conflicts(
    distinct_df: DataFrame, label: str, key: str = "vin"
) -> tuple[DataFrame, DataFrame]:
    """Split records into ``(good, bad)`` for one label. To preserve duplicates, include their record ids."""
    marked = mark_conflicts(distinct_df, [label], key)
    good, bad = (
        marked.filter(status(label) == status_value).drop("conflicts")
        for status_value in (GOOD, BAD)
    )
    return good, bad


def explode_label_statuses(
    marked: DataFrame, labels: Sequence[str] = LABELS
) -> DataFrame:
    """Explode each marked record into one row per label, with its ``label_name`` and ``status``."""
    return marked.select(
        "*", explode_labels(labels, lambda label: {"status": status(label)})
    )


def conflicting_values(
    records: DataFrame, labels: Sequence[str] = LABELS, key: str = "vin"
) -> DataFrame:
    """Return each conflicting value per label and key, with its record count and first record id."""
    marked = mark_conflicts(
        distinct_records(records, [key, *labels]), labels, key
    ).filter(F.size("conflicts") > 0)
    return (
        label_values(
            marked, labels, keep=[key, "conflicts", "copies", "first_record_id"]
        )
        .filter(F.array_contains("conflicts", F.col("label_name")))
        .groupBy("label_name", key, "label_value")
        .agg(
            F.sum("copies").alias("records"),
            F.min("first_record_id").alias("first_record_id"),
        )
    )


def conflict_sets(
    records: DataFrame,
    labels: Sequence[str] = LABELS,
    key: str = "vin",
    aggregates: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Return one row per label and conflicting key, with its distinct values as a sorted array of strings.

    ``aggregates`` defines additional aggregations over the same values, such as ``{"records": F.count}``.
    """
    agg_funcs = {
        "label_values": lambda value: F.sort_array(F.collect_set(value)),
        **(aggregates or {}),
    }

    def build_aggregates(label: str) -> dict[str, Column]:
        return {
            name: agg_func(F.col(label).cast("string"))
            for name, agg_func in agg_funcs.items()
        }

    return (
        records.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(explode_labels(labels, build_aggregates))
        .filter(F.size("label_values") > 1)
        .select("label_name", key, *agg_funcs)
    )


def summarize_validation(
    records: DataFrame, labels: Sequence[str] = LABELS, key: str = "vin"
) -> DataFrame:
    """Count the labelled keys, conflicting keys, and distinct good and bad records for each label."""
    per_key = (
        records.select(key, *labels)
        .distinct()
        .groupBy(key)
        .agg(
            F.count("*").alias("records"),
            *(is_labelled(label, key).alias(f"{label}_known") for label in labels),
            *(is_conflicting(label, key).alias(f"{label}_bad") for label in labels),
        )
    )

    def build_metrics(label: str) -> dict[str, Column]:
        has_conflict = F.col(f"{label}_bad")
        return {
            "labelled_vins": F.count_if(f"{label}_known"),
            "conflicting_vins": F.count_if(has_conflict),
            "good_records": total("records", ~has_conflict),
            "bad_records": total("records", has_conflict),
            "has_conflicts": F.count_if(has_conflict) > 0,
        }

    return per_key.agg(explode_labels(labels, build_metrics))


def get_consensus_labels(
    records: DataFrame, labels: Sequence[str] = LABELS, key: str = "vin"
) -> DataFrame:
    """Return one row per key with its unambiguous label values, conflicting labels and record count."""
    return (
        records.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            *(unique_value_or_null(label).alias(label) for label in labels),
            conflicting_labels(labels, key).alias("conflicts"),
            F.count("*").alias("records"),
        )
    )


def get_unambiguous_keys(records: DataFrame, label: str, key: str = "vin") -> DataFrame:
    """Return the keys that have exactly one distinct value for the label, along with that value."""
    per_key = (
        get_non_null_labels(records, label, key)
        .groupBy(key)
        .agg(unique_value_or_null(label).alias(label))
    )
    return per_key.filter(F.col(label).isNotNull())


def find_new_conflicts(
    marked: DataFrame, is_old: Column, labels: Sequence[str] = LABELS, key: str = "vin"
) -> DataFrame:
    """Find conflicts in the marked records that are not present among the old records alone.

    Each row includes the previous value, if any, and the number of old records whose status changes to bad.
    """
    values = explode_labels(
        labels, lambda label: {"value": F.col(label).cast("string")}
    )
    old_value = F.when(F.col("old_records") > 0, F.col("value"))
    return (
        marked.filter(F.size("conflicts") > 0)
        .select(key, "conflicts", is_old.alias("is_old"), values)
        .filter(F.array_contains("conflicts", F.col("label_name")))
        .groupBy("label_name", key, "value")
        .agg(F.count_if("is_old").alias("old_records"))
        .groupBy("label_name", key)
        .agg(
            F.max(old_value).alias("old_value"),
            F.count("value").alias("value_count"),
            F.sum("old_records").alias("moved_records"),
            F.count(old_value).alias("old_value_count"),
        )
        .filter(F.col("old_value_count") <= 1)
        .drop("old_value_count")
    )


def _split_records_by_label(
    records: DataFrame, labels: Sequence[str], condition: Column
) -> DataFrame:
    """Explode each record matching ``condition`` into one row per label, with the other labels set to null."""
    only_label = F.col("only_label")
    exploded = records.withColumn(
        "only_label", F.explode_outer(F.when(condition, F.lit(list(labels))))
    )
    return exploded.withColumns(
        {
            label: F.when(only_label.isNull() | (only_label == label), F.col(label))
            for label in labels
        }
    )


def _label_observations(records: Column, labels: Sequence[str]) -> Column:
    """Extract the record id and string value for the row's ``label_name`` from an array of records, sorted by id."""

    def to_observation(record: Column) -> Column:
        value = F.coalesce(
            *(
                F.when(F.col("label_name") == label, record[label].cast("string"))
                for label in labels
            )
        )
        return F.when(
            value.isNotNull(),
            F.struct(
                record["record_id"].alias("record_id"), value.alias("label_value")
            ),
        )

    def should_keep(obs: Column) -> Column:
        """Keep an observation with a null id only if no record with an id has the same value."""
        with_ids = F.filter(observations, lambda other: other["record_id"].isNotNull())
        return obs["record_id"].isNotNull() | ~F.array_contains(
            with_ids["label_value"], obs["label_value"]
        )

    observations = F.array_compact(F.transform(records, to_observation))
    return F.sort_array(F.filter(observations, should_keep))


def find_first_conflicts(
    records: DataFrame,
    labels: Sequence[str] = LABELS,
    key: str = "vin",
    hot: Column | None = None,
) -> DataFrame:
    """For each conflict, find the key's earliest value, the first conflicting value and the record that introduced it.

    All labels of a record are shuffled together, and distinct records are collected per key. Records matching ``hot``
    are first split by label, so a placeholder key collects individual values rather than their combinations. This does
    not change the result.

    Also supports streaming input. A late record then adds an earlier observation of its value, which takes precedence
    over the existing one.
    """
    keyed_records = records.filter(F.col(key).isNotNull())
    seen = F.col("seen")
    per_key = (
        (
            keyed_records
            if hot is None
            else _split_records_by_label(keyed_records, labels, hot)
        )
        .groupBy(key, *labels)
        .agg(F.min("record_id").alias("record_id"))
        .groupBy(key)
        .agg(F.collect_set(F.struct("record_id", *labels)).alias("seen"))
    )
    conflict_markers = {
        label: F.nullif(F.array_max(seen[label]), F.array_min(seen[label]))
        for label in labels
    }
    observations = F.col("sightings")
    earliest_value = F.col("sightings")[0]["label_value"]
    first_conflict = F.get(
        F.filter(observations, lambda obs: obs["label_value"] != earliest_value), 0
    )
    return (
        label_values(per_key.withColumns(conflict_markers), labels, keep=[key, "seen"])
        .withColumn("sightings", _label_observations(seen, labels))
        .select(
            "label_name",
            key,
            F.size(F.array_distinct(observations["label_value"]))
            .cast("bigint")
            .alias("value_count"),
            earliest_value.alias("earliest_value"),
            first_conflict["label_value"].alias("rival_value"),
            first_conflict["record_id"].alias("conflict_record_id"),
        )
    )


def find_section_conflicts(
    pairs: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Find attribute sections with multiple labels. At best, a classifier gets only the most frequent one right."""
    return (
        pairs.groupBy(section(key).alias("section"), label)
        .agg(F.count("*").alias("pairs"))
        .groupBy("section")
        .agg(
            F.sort_array(F.collect_list(label)).alias(f"{label}s"),
            F.sum("pairs").alias("pairs"),
            most_frequent(label, "pairs").alias(f"top_{label}"),
            (F.sum("pairs") - F.max("pairs")).alias("outvoted_pairs"),
        )
        .filter(F.size(f"{label}s") > 1)
    )


def collect_value_slices(records: DataFrame, label: str, key: str = "vin") -> DataFrame:
    """Hash each key's distinct label values into ``slices`` buckets, with one row of sorted ``values`` per ``slice``.

    Only high-cardinality keys have multiple slices, which are collected by separate tasks. Empty slices produce no
    row. Sampling affects only the number of slices.
    """
    values = get_non_null_labels(records, label, key)
    high_cardinality_keys = (
        values.sample(PROBED_SHARE, seed=1)
        .groupBy(key)
        .agg(F.ceil(F.count_distinct(label) / VALUES_PER_TILE).alias("slices"))
        .filter(F.col("slices") > 1)
    )
    return (
        lookup_join(values, high_cardinality_keys, [key], salt_by=[label])
        .fillna(1, ["slices"])
        .groupBy(key, "slices", F.pmod(F.xxhash64(label), "slices").alias("slice"))
        .agg(F.sort_array(F.collect_set(label)).alias("values"))
    )


def count_conflicting_value_pairs(
    records: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """For each pair of label values, count the keys that have both.

    Pairs are built from distinct values rather than records, and no task holds a large value set in full: each pair
    of slices forms a tile, and tiles are exploded in separate tasks. Keys with identical tiles are pre-aggregated.
    """
    this_slice = F.col("slice")
    other_slice = F.col("other_slice")
    tiles = (
        collect_value_slices(records, label, key)
        .filter((F.col("slices") > 1) | (F.size("values") > 1))
        .withColumn("other_slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .groupBy(
            key, F.least(this_slice, other_slice), F.greatest(this_slice, other_slice)
        )
        .agg(
            F.first(
                F.when(this_slice <= other_slice, F.col("values")), ignorenulls=True
            ).alias("lefts"),
            F.first(
                F.when(this_slice >= other_slice, F.col("values")), ignorenulls=True
            ).alias("rights"),
        )
        .groupBy("lefts", "rights")
        .agg(F.count("*").alias("keys"))
        .withColumn("mirrored", F.col("lefts") == F.col("rights"))
        .repartition(get_shuffle_partitions(records.sparkSession), "lefts", "rights")
    )
    left, right = F.col("left"), F.col("right")
    return (
        tiles.withColumn("left", F.explode("lefts"))
        .withColumn("right", F.explode("rights"))
        .filter(~F.col("mirrored") | (left < right))
        .groupBy(
            F.least(left, right).alias(f"{label}_a"),
            F.greatest(left, right).alias(f"{label}_b"),
        )
        .agg(F.sum("keys").alias(f"{key}s"))
    )
