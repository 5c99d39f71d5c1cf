"""Shared query helpers: workspace creation, the delivery cutoff date and SQL fragments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.jobs.workspace import Workspace
from marque.plans.staging import new_staging_path

LATEST_DELIVERY_CUTOFF = "2024-06-01 00:00:00"


def new_workspace(spark: SparkSession) -> Workspace:
    """Create an empty workspace in shared storage."""
    return Workspace(spark, new_staging_path(spark, "workspace"))


def split_records_by_cutoff(
    records: DataFrame, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split records into those reported before the cutoff and the rest, including those with a null timestamp."""
    before_cutoff = F.col("reported_at") < F.lit(cutoff).cast("timestamp_ntz")
    return records.filter(before_cutoff), records.filter(
        ~before_cutoff | F.col("reported_at").isNull()
    )


IS_OLD = f"coalesce(reported_at < TIMESTAMP '{LATEST_DELIVERY_CUTOFF}', false)"

DISTINCT_RECORDS = """distinct_records AS (
    SELECT vin, make, model, year, body, count(*) AS copies, min(record_id) AS first_record_id
    FROM vin_records GROUP BY ALL)"""

LABEL_NAMES = "(VALUES ('make'), ('model'), ('year'), ('body')) AS names(label_name)"

LABEL_VALUE = """CASE label_name WHEN 'make' THEN make WHEN 'model' THEN model
    WHEN 'year' THEN CAST(year AS VARCHAR) WHEN 'body' THEN body END"""

RECORD_LABELS = f"record_labels AS (SELECT *, {LABEL_VALUE} AS label_value FROM vin_records, {LABEL_NAMES})"

VALUE_COUNTS = """value_counts AS (
    SELECT label_name, vin, count(DISTINCT label_value) AS value_count
    FROM record_labels WHERE vin IS NOT NULL GROUP BY ALL)"""

MAPPED_RECORDS = """mapped_records AS (
    SELECT r.*, coalesce(s1.new_label, model) AS updated_model,
        coalesce(s2.new_label, s1.new_label, model) AS grouped_model
    FROM vin_records r
    LEFT JOIN label_mappings s1 ON s1.stage = 1 AND s1.old_label = model
    LEFT JOIN label_mappings s2 ON s2.stage = 2 AND s2.old_label = coalesce(s1.new_label, model))"""


def trainable_vins_sql(condition: str = "true") -> str:
    """Build SQL that selects the VINs with exactly one model among the mapped records matching ``condition``."""
    return f"""
    SELECT vin, min(grouped_model) AS model, CASE WHEN count(*) > count(r.model) THEN 2 ELSE 1 END AS copies
    FROM mapped_records r WHERE vin IS NOT NULL AND {condition} GROUP BY vin HAVING count(DISTINCT r.model) = 1"""
