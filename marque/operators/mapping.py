"""Normalize label variants to a small set of classes using mapping tables.

A mapping table has ``stage``, ``old_label`` and ``new_label``. Each stage is an exact-match lookup that leaves
unmatched values unchanged. The joins have no hints: Spark broadcasts a mapping table if its files are under the
broadcast threshold, and otherwise shuffles both sides and splits the skewed partitions of frequent labels.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.functions.vins import wmi
from marque.operators.conflicts import get_unambiguous_keys
from marque.operators.records import get_non_null_labels, label_values
from marque.schemas import TABLE_SCHEMAS
from marque.sources.tables import create_local_dataframe

# Stage 1 maps spelling variants to models; stage 2 maps models to families.
STAGES = (1, 2)


def build_mapping_table(
    spark: SparkSession, *stage_mappings: Mapping[str, str]
) -> DataFrame:
    """Build a mapping table from one dictionary per stage."""
    entries = [
        (stage, *entry)
        for stage, mapping in enumerate(stage_mappings, 1)
        for entry in mapping.items()
    ]
    return create_local_dataframe(spark, entries, TABLE_SCHEMAS["label_mappings"])


def apply_mapping_stage(
    df: DataFrame, mappings: DataFrame, stage: int, source: str, target: str
) -> DataFrame:
    """Map the ``source`` column through one stage into ``target``, leaving unmatched values unchanged."""
    entries = (
        mappings.filter(F.col("stage") == stage)
        .select("old_label", "new_label")
        .toDF("_old", "_new")
    )
    joined = df.join(entries, F.col(source) == F.col("_old"), "left")
    return joined.withColumn(target, F.coalesce("_new", source)).drop("_old", "_new")


def map_labels(
    df: DataFrame,
    mappings: DataFrame,
    label: str = "model",
    stages: Sequence[int] = STAGES,
) -> DataFrame:
    """Apply the mapping stages to a label column in order."""
    for stage in stages:
        df = apply_mapping_stage(df, mappings, stage, label, label)
    return df


def count_keys_by_stage(
    records: DataFrame, mappings: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Count unambiguous keys per label before mapping (stage 0) and after each stage. Aggregates before joining."""
    counts = (
        get_unambiguous_keys(records, label, key)
        .groupBy(F.col(label).alias("stage_0"))
        .count()
    )
    for stage in STAGES:
        counts = apply_mapping_stage(
            counts, mappings, stage, f"stage_{stage - 1}", f"stage_{stage}"
        )
    labels = F.posexplode(F.array(*(f"stage_{stage}" for stage in (0, *STAGES)))).alias(
        "stage", "label"
    )
    return (
        counts.select("count", labels)
        .groupBy("stage", "label")
        .agg(F.sum("count").alias(f"{key}s"))
    )


def resolve_conflicts_by_mapping(
    records: DataFrame, mappings: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Return the mapped labels of each conflicting key, marked ``settled`` if they all map to the same value."""
    raw_col = f"raw_{label}s"
    mapped_col = f"mapped_{label}s"
    return (
        map_labels(
            get_non_null_labels(records, label, key).withColumn("_raw", F.col(label)),
            mappings,
            label,
        )
        .distinct()
        .groupBy(key)
        .agg(
            F.count("*").alias(raw_col),
            F.sort_array(F.collect_set(label)).alias(mapped_col),
        )
        .filter(F.col(raw_col) > 1)
        .withColumn("settled", F.size(mapped_col) == 1)
    )


def build_mappings_from_groups(groups: DataFrame) -> DataFrame:
    """Explode group members into mappings per ``label_name``. A member of several groups maps to the latest one."""
    members = F.explode(F.array_distinct(F.array_compact("members")))
    return (
        groups.withColumn("old_label", members)
        .groupBy("label_name", "old_label")
        .agg(
            F.max_by("group_label", "group_id").alias("new_label"),
            F.count("*").alias("listed_in"),
        )
    )


def with_matched_record_counts(
    mappings: DataFrame, records: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Add the number of matching records to each mapping entry."""
    grouped = label_values(records, labels).groupBy(
        "label_name", F.col("label_value").alias("old_label")
    )
    joined = mappings.join(
        grouped.agg(F.count("*").alias("records")), ["label_name", "old_label"], "left"
    )
    return joined.fillna({"records": 0})


def with_make(df: DataFrame, wmi_makes: DataFrame, key: str = "vin") -> DataFrame:
    """Add the key's manufacturer prefix as ``wmi`` and the ``make`` registered for it, if any."""
    return df.withColumn("wmi", wmi(key)).join(wmi_makes, "wmi", "left")


def check_makes(
    records: DataFrame, wmi_makes: DataFrame, key: str = "vin"
) -> DataFrame:
    """Return the make registered for each key's WMI, with counts of records whose make is missing or different."""
    reported_make = F.col("stated")
    make = F.col("make")
    keyed_records = records.filter(F.col(key).isNotNull()).select(
        key, make.alias("stated")
    )
    return (
        with_make(keyed_records, wmi_makes, key)
        .groupBy(key, "wmi", "make")
        .agg(
            F.count("*").alias("records"),
            F.count_if(make.isNotNull() & reported_make.isNull()).alias(
                "filled_records"
            ),
            F.count_if(reported_make != make).alias("differing_records"),
        )
    )
