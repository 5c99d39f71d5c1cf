"""Queries that normalise labels, impute missing labels and maintain the training table."""

from pyspark.sql import DataFrame, SparkSession

from marque.jobs import deliveries, preparation
from marque.operators import hierarchy, mapping
from marque.operators.conflicts import get_consensus_labels
from marque.operators.imputation import fill_in_order
from marque.operators.training_table import get_trainable_keys
from marque.queries.common import (
    IS_OLD,
    LATEST_DELIVERY_CUTOFF,
    MAPPED_RECORDS,
    RECORD_LABELS,
    new_workspace,
    split_records_by_cutoff,
    trainable_vins_sql,
)
from marque.sources.tables import read_table, stream_table
from marque.streaming.records import start_training_table

SPELLED_LABELS = ("make", "model", "body")


def _read_records_and_mappings(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "vin_records"), read_table(
        spark, sf_dir, "label_mappings"
    )


def preprocess_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate model labels and build the training table of VINs and mapped models from the valid records."""
    workspace = new_workspace(spark)
    records, mappings = _read_records_and_mappings(spark, sf_dir)
    preparation.validate_data(workspace, records, labels=["model"])
    preparation.preprocess_labels(workspace, mappings)
    return workspace.training("model").read().select("vin", "model")


PREPROCESS_LABELS_SQL = f"""
WITH {MAPPED_RECORDS},
pairs AS (SELECT DISTINCT vin, model, grouped_model FROM mapped_records WHERE vin IS NOT NULL)
SELECT vin, max(grouped_model) OVER (PARTITION BY vin) AS model
FROM pairs QUALIFY count(grouped_model) OVER (PARTITION BY vin) = 1
"""


def map_labels_chain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's raw model and its value after the spelling (stage 1) and family (stage 2) mappings."""
    records, mappings = _read_records_and_mappings(spark, sf_dir)
    updated = mapping.apply_mapping_stage(
        records.select("record_id", "vin", "model"),
        mappings,
        1,
        "model",
        "updated_model",
    )
    return mapping.apply_mapping_stage(
        updated, mappings, 2, "updated_model", "grouped_model"
    )


MAP_LABELS_CHAIN_SQL = f"""
WITH {MAPPED_RECORDS} SELECT record_id, vin, model, updated_model, grouped_model FROM mapped_records
"""


def label_counts_by_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count VINs per model before mapping and after each mapping stage, to show how classes are merged."""
    return mapping.count_keys_by_stage(*_read_records_and_mappings(spark, sf_dir))


LABEL_COUNTS_BY_STAGE_SQL = f"""
WITH {MAPPED_RECORDS},
stages AS (
    SELECT [min(model), min(updated_model), min(grouped_model)] AS labels
    FROM mapped_records WHERE vin IS NOT NULL GROUP BY vin HAVING count(DISTINCT model) = 1)
SELECT stage, labels[stage + 1] AS label, count(*) AS vins FROM stages, (VALUES (0), (1), (2)) AS s(stage) GROUP BY ALL
"""


def conflicts_after_mapping(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which model conflicts are spelling variants resolved by the mappings, and which remain unresolved."""
    return mapping.resolve_conflicts_by_mapping(
        *_read_records_and_mappings(spark, sf_dir)
    )


CONFLICTS_AFTER_MAPPING_SQL = f"""
WITH {MAPPED_RECORDS}
SELECT vin, count(DISTINCT model) AS raw_models, list_sort(list(DISTINCT grouped_model)) AS mapped_models,
    count(DISTINCT grouped_model) = 1 AS settled
FROM mapped_records WHERE vin IS NOT NULL AND model IS NOT NULL GROUP BY vin HAVING raw_models > 1
"""


def mapping_from_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build label mappings from the curated groups of spelling variants, with a matched record count per entry."""
    mappings = mapping.build_mappings_from_groups(
        read_table(spark, sf_dir, "label_groups")
    )
    return mapping.with_matched_record_counts(
        mappings, read_table(spark, sf_dir, "vin_records"), SPELLED_LABELS
    )


MAPPING_FROM_GROUPS_SQL = f"""
WITH {RECORD_LABELS},
listed AS (SELECT DISTINCT group_id, label_name, group_label, unnest(members) AS old_label FROM label_groups),
entries AS (
    SELECT label_name, old_label, arg_max(group_label, group_id) AS new_label, count(*) AS listed_in
    FROM listed WHERE old_label IS NOT NULL GROUP BY ALL)
SELECT e.*, count(r.record_id) AS records
FROM entries e LEFT JOIN record_labels r
    ON r.label_name = e.label_name AND r.label_value = e.old_label AND r.label_name IN {SPELLED_LABELS}
GROUP BY ALL
"""


def fill_labels_in_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill missing labels within each VIN in record order, then backward-fill any remaining nulls."""
    return fill_in_order(read_table(spark, sf_dir, "vin_records").drop("reported_at"))


FILL_LABELS_IN_ORDER_SQL = """
SELECT record_id, vin,
    coalesce(last_value(make IGNORE NULLS) OVER earlier, first_value(make IGNORE NULLS) OVER later) AS make,
    coalesce(last_value(model IGNORE NULLS) OVER earlier, first_value(model IGNORE NULLS) OVER later) AS model,
    coalesce(last_value(year IGNORE NULLS) OVER earlier, first_value(year IGNORE NULLS) OVER later) AS year,
    coalesce(last_value(body IGNORE NULLS) OVER earlier, first_value(body IGNORE NULLS) OVER later) AS body
FROM vin_records WHERE vin IS NOT NULL
WINDOW earlier AS (PARTITION BY vin ORDER BY record_id ROWS UNBOUNDED PRECEDING),
    later AS (PARTITION BY vin ORDER BY record_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
"""


def infer_labels_per_vin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per VIN with its consensus labels and the names of any conflicting labels."""
    return get_consensus_labels(read_table(spark, sf_dir, "vin_records"))


INFER_LABELS_PER_VIN_SQL = """
SELECT vin, if(count(DISTINCT r.make) = 1, min(r.make), NULL) AS make,
    if(count(DISTINCT r.model) = 1, min(r.model), NULL) AS model,
    if(count(DISTINCT r.year) = 1, min(r.year), NULL) AS year,
    if(count(DISTINCT r.body) = 1, min(r.body), NULL) AS body,
    list_where(['make', 'model', 'year', 'body'], [count(DISTINCT r.make) > 1, count(DISTINCT r.model) > 1,
        count(DISTINCT r.year) > 1, count(DISTINCT r.body) > 1]) AS conflicts,
    count(*) AS records
FROM vin_records r WHERE vin IS NOT NULL GROUP BY vin
"""


def make_from_wmi(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each VIN's make by manufacturer prefix (WMI), and count the records it fills in or conflicts with."""
    return mapping.check_makes(
        read_table(spark, sf_dir, "vin_records"), read_table(spark, sf_dir, "wmi_makes")
    )


MAKE_FROM_WMI_SQL = """
SELECT vin, substr(vin, 1, 3) AS wmi, w.make, count(*) AS records,
    count(*) FILTER (w.make IS NOT NULL AND r.make IS NULL) AS filled_records,
    count(*) FILTER (r.make <> w.make) AS differing_records
FROM vin_records r LEFT JOIN wmi_makes w ON w.wmi = substr(vin, 1, 3) WHERE vin IS NOT NULL GROUP BY vin, w.make
"""


def label_tree_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the VINs at each hierarchy node and in its subtree, to help choose the class granularity."""
    return hierarchy.roll_up_label_counts(
        read_table(spark, sf_dir, "vin_records"),
        read_table(spark, sf_dir, "label_tree"),
    )


LABEL_TREE_ROLLUP_SQL = """
WITH RECURSIVE reach(member, node) AS (
    SELECT node, node FROM label_tree
    UNION
    SELECT member, up.node FROM reach JOIN label_tree t USING (node) JOIN label_tree up ON up.node = t.parent)
SELECT node, (SELECT CAST(count(*) - 1 AS INTEGER) FROM reach WHERE member = t.node) AS ancestors,
    (SELECT count(DISTINCT vin) FROM vin_records WHERE model = t.node) AS own_vins,
    (SELECT count(DISTINCT vin) FROM vin_records JOIN reach ON model = member WHERE reach.node = t.node) AS total_vins
FROM label_tree t
"""


def labels_outside_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find models that are missing from the hierarchy even after mapping and would become spurious classes."""
    mapped = mapping.map_labels(*_read_records_and_mappings(spark, sf_dir))
    return hierarchy.find_unknown_labels(
        mapped, read_table(spark, sf_dir, "label_tree")
    )


LABELS_OUTSIDE_TREE_SQL = f"""
WITH {MAPPED_RECORDS}
SELECT grouped_model AS label, count(*) AS records, count(DISTINCT vin) AS vins, min(record_id) AS first_record_id
FROM mapped_records WHERE model IS NOT NULL AND grouped_model NOT IN (SELECT node FROM label_tree) GROUP BY ALL
"""


def merge_training_pairs(
    spark: SparkSession, sf_dir: str, cutoff: str = LATEST_DELIVERY_CUTOFF
) -> DataFrame:
    """Write the training table as of the cutoff, merge in the remaining records and return each VIN's merge action."""
    workspace = new_workspace(spark)
    records, mappings = _read_records_and_mappings(spark, sf_dir)
    initial_records, new_records = split_records_by_cutoff(records, cutoff)
    deliveries.merge_training(workspace, initial_records, mappings)
    return deliveries.merge_training(workspace, new_records, mappings)


MERGE_TRAINING_PAIRS_SQL = f"""
WITH {MAPPED_RECORDS}, earlier AS ({trainable_vins_sql(IS_OLD)}), later AS ({trainable_vins_sql()})
SELECT vin, CASE WHEN e.copies IS NULL THEN 'insert' WHEN l.copies IS NULL THEN 'delete'
        WHEN e.copies <> l.copies THEN 'update' ELSE 'keep' END AS action,
    coalesce(l.model, e.model) AS model, coalesce(l.copies, e.copies) AS copies
FROM earlier e FULL JOIN later l USING (vin)
"""


def stream_training_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the training table from the record stream and return its final state."""
    workspace = new_workspace(spark)
    records = stream_table(spark, sf_dir, "vin_records")
    mappings = read_table(spark, sf_dir, "label_mappings")
    start_training_table(workspace, records, mappings).awaitTermination()
    return get_trainable_keys(workspace.ledger("model", streamed=True).read())


STREAM_TRAINING_PAIRS_SQL = f"WITH {MAPPED_RECORDS} {trainable_vins_sql()}"
