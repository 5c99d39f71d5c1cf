"""Operations on the hierarchy of makes, families, models and versions, given as a ``(node, parent)`` adjacency list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.plans.joins import lookup_join
from marque.plans.staging import materialize


def build_lineages(tree: DataFrame) -> DataFrame:
    """Build each node's ``lineage``: the node followed by its ancestors, up to the root, a dangling parent or a cycle.

    Uses pointer jumping: each iteration extends a path with that of its next node, so depth d takes about log2(d) joins.
    """
    paths = tree.select(
        "node", F.array("node").alias("lineage"), F.col("parent").alias("next")
    )
    extended_lineage = F.array_union("lineage", F.coalesce("onward", F.array()))
    can_extend = F.size(extended_lineage) == F.size("lineage") + F.array_size("onward")
    updated_cols = [
        "node",
        extended_lineage.alias("lineage"),
        F.when(can_extend, F.col("beyond")).alias("next"),
    ]
    while not paths.filter(F.col("next").isNotNull()).isEmpty():
        paths = materialize(
            paths.join(paths.toDF("next", "onward", "beyond"), "next", "left").select(
                *updated_cols
            )
        )
    return paths.drop("next")


def roll_up_label_counts(
    records: DataFrame, tree: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """For each node, count its ancestors, the keys labelled with it, and the keys labelled with it or a descendant.

    A key with multiple labels is counted once per node. Records are joined to their nodes map-side, so only distinct
    ``(node, key)`` pairs are shuffled.
    """
    lineages = build_lineages(tree)
    labelled_records = records.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
    counts = (
        lookup_join(
            labelled_records,
            lineages.withColumnRenamed("node", label),
            [label],
            salt_by=["record_id"],
        )
        .withColumn("node", F.explode("lineage"))
        .groupBy("node", key)
        .agg(F.bool_or(F.col("node") == F.col(label)).alias("own"))
        .groupBy("node")
        .agg(
            F.count_if("own").alias(f"own_{key}s"), F.count("*").alias(f"total_{key}s")
        )
    )
    return (
        lineages.select("node", (F.size("lineage") - 1).alias("ancestors"))
        .join(counts, "node", "left")
        .fillna(0)
    )


def find_unknown_labels(
    records: DataFrame, tree: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Find labels missing from the tree, with their record count, distinct key count and first record id."""
    return (
        records.filter(F.col(label).isNotNull())
        .join(tree, F.col(label) == F.col("node"), "left_anti")
        .groupBy(F.col(label).alias("label"))
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(key).alias(f"{key}s"),
            F.min("record_id").alias("first_record_id"),
        )
    )
