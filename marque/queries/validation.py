"""Queries that detect label conflicts and use them to split records into good and bad tables."""

from pyspark.sql import DataFrame, SparkSession

from marque.jobs import deliveries, preparation
from marque.operators import conflicts
from marque.plans.staging import new_staging_path
from marque.queries.common import (
    DISTINCT_RECORDS,
    IS_OLD,
    LABEL_NAMES,
    LATEST_DELIVERY_CUTOFF,
    RECORD_LABELS,
    VALUE_COUNTS,
    new_workspace,
    split_records_by_cutoff,
)
from marque.schemas import LABELS, RECORD_SCHEMA, RECORD_COLUMNS
from marque.sources.csv_files import read_csv
from marque.sources.tables import read_table, stream_table
from marque.streaming.records import start_conflict_watch


def validate_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the good and bad tables for all four labels. Return each distinct record with its status per label."""
    workspace = new_workspace(spark)
    preparation.validate_data(workspace, read_table(spark, sf_dir, "vin_records"))
    status_columns = (
        conflicts.status(label).alias(f"{label}_status") for label in LABELS
    )
    return workspace.validated_records().select(
        "first_record_id", *RECORD_COLUMNS, *status_columns
    )


VALIDATE_DATA_SQL = f"""
WITH {DISTINCT_RECORDS},
counts AS (
    SELECT vin, count(DISTINCT make) AS makes, count(DISTINCT model) AS models, count(DISTINCT year) AS model_years,
        count(DISTINCT body) AS bodies
    FROM vin_records GROUP BY vin)
SELECT first_record_id, vin, make, model, year, body,
    if(makes > 1, 'bad', 'good') AS make_status, if(models > 1, 'bad', 'good') AS model_status,
    if(model_years > 1, 'bad', 'good') AS year_status, if(bodies > 1, 'bad', 'good') AS body_status
FROM distinct_records LEFT JOIN counts USING (vin)
"""


def export_validated_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the model label, export the good and bad records as CSV, and return the exported rows."""
    workspace = new_workspace(spark)
    export_path = new_staging_path(spark, "export")
    preparation.validate_data(
        workspace, read_table(spark, sf_dir, "vin_records"), labels=["model"]
    )
    preparation.export_validated(workspace, export_path)
    return read_csv(spark, export_path, f"{RECORD_SCHEMA}, status string").select(
        "status", *RECORD_COLUMNS
    )


EXPORT_VALIDATED_CSV_SQL = f"SELECT model_status AS status, vin, make, model, year, body FROM ({VALIDATE_DATA_SQL})"


def validation_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each label has conflicts and how many records pass and fail validation."""
    return conflicts.summarize_validation(read_table(spark, sf_dir, "vin_records"))


VALIDATION_SUMMARY_SQL = f"""
WITH {DISTINCT_RECORDS}, {RECORD_LABELS}, {VALUE_COUNTS},
cells AS (
    SELECT label_name, vin, coalesce(value_count, 0) AS known
    FROM distinct_records CROSS JOIN {LABEL_NAMES} LEFT JOIN value_counts USING (label_name, vin))
SELECT label_name, count(DISTINCT vin) FILTER (known > 0) AS labelled_vins,
    count(DISTINCT vin) FILTER (known > 1) AS conflicting_vins, count(*) FILTER (known <= 1) AS good_records,
    count(*) FILTER (known > 1) AS bad_records, count(*) FILTER (known > 1) > 0 AS has_conflicts
FROM {LABEL_NAMES} LEFT JOIN cells USING (label_name) GROUP BY label_name
"""


def conflict_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each VIN's conflicting label values with their record counts."""
    return conflicts.conflicting_values(read_table(spark, sf_dir, "vin_records"))


CONFLICT_PAIRS_SQL = f"""
WITH {RECORD_LABELS}, {VALUE_COUNTS}
SELECT label_name, vin, label_value, count(*) AS records, min(record_id) AS first_record_id
FROM record_labels JOIN value_counts USING (label_name, vin)
WHERE value_count > 1 AND label_value IS NOT NULL GROUP BY ALL
"""


def conflict_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the VINs that need manual review, with their conflicting label values."""
    return conflicts.conflict_sets(read_table(spark, sf_dir, "vin_records"))


CONFLICT_REPORT_SQL = f"""
SELECT label_name, vin, list(label_value ORDER BY label_value) AS label_values FROM ({CONFLICT_PAIRS_SQL}) GROUP BY ALL
"""


def attribute_section_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find VIN attribute sections with multiple vehicle models in the training data, which limit achievable accuracy."""
    return conflicts.find_section_conflicts(read_table(spark, sf_dir, "training_pairs"))


ATTRIBUTE_SECTION_CONFLICTS_SQL = """
WITH counts AS (SELECT lower(substr(vin, 4, 7)) AS section, model, count(*) AS n FROM training_pairs GROUP BY ALL)
SELECT section, list(model ORDER BY model) AS models, CAST(sum(n) AS BIGINT) AS pairs,
    first(model ORDER BY n DESC, model) AS top_model, CAST(sum(n) - max(n) AS BIGINT) AS outvoted_pairs
FROM counts GROUP BY section HAVING count(*) > 1
"""


def confused_model_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count VINs per pair of conflicting vehicle models, to find spelling variants the mappings should merge."""
    return conflicts.count_conflicting_value_pairs(
        read_table(spark, sf_dir, "vin_records")
    )


CONFUSED_MODEL_PAIRS_SQL = """
WITH pairs AS (SELECT DISTINCT vin, model FROM vin_records)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS vins
FROM pairs a JOIN pairs b ON a.vin = b.vin AND a.model < b.model GROUP BY ALL
"""


def revalidate_new_records(
    spark: SparkSession, sf_dir: str, cutoff: str = LATEST_DELIVERY_CUTOFF
) -> DataFrame:
    """Validate records from before the cutoff, then merge in the rest. Return the VINs with new conflicts."""
    workspace = new_workspace(spark)
    existing_records, new_records = split_records_by_cutoff(
        read_table(spark, sf_dir, "vin_records"), cutoff
    )
    preparation.validate_data(workspace, existing_records)
    return deliveries.revalidate(workspace, new_records)


REVALIDATE_NEW_RECORDS_SQL = f"""
WITH {RECORD_LABELS}, dated AS (SELECT *, {IS_OLD} AS is_old FROM record_labels WHERE vin IS NOT NULL)
SELECT label_name, vin, min(label_value) FILTER (is_old) AS old_value, count(DISTINCT label_value) AS value_count,
    count(DISTINCT (make, model, year, body)) FILTER (is_old) AS moved_records
FROM dated GROUP BY label_name, vin
HAVING value_count > 1 AND count(DISTINCT label_value) FILTER (is_old) <= 1
"""


def stream_conflict_watch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect label conflicts in the record stream. Return the flagged VINs with their first conflict per label."""
    workspace = new_workspace(spark)
    records = stream_table(spark, sf_dir, "vin_records")
    backlog = read_table(spark, sf_dir, "vin_records")
    start_conflict_watch(
        workspace, records, expected_records=backlog.count(), waiting=backlog
    ).awaitTermination()
    return workspace.flagged_vins.read()


STREAM_CONFLICT_WATCH_SQL = f"""
SELECT label_name, vin, count(*) AS value_count, list(label_value ORDER BY first_record_id)[1] AS earliest_value,
    list(label_value ORDER BY first_record_id)[2] AS rival_value,
    list(first_record_id ORDER BY first_record_id)[2] AS conflict_record_id
FROM ({CONFLICT_PAIRS_SQL}) GROUP BY label_name, vin
"""
