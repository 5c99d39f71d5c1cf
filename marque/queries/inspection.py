"""Exploratory and profiling queries for delivered records and training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marque.operators import profiling
from marque.operators.records import (
    distinct_records,
    get_first_records,
    get_records_for_keys,
    with_sort_position,
)
from marque.queries.common import (
    DISTINCT_RECORDS,
    LABEL_NAMES,
    LABEL_VALUE,
    RECORD_LABELS,
    VALUE_COUNTS,
    new_workspace,
)
from marque.schemas import RECORD_COLUMNS
from marque.sources.tables import read_table, stream_table
from marque.streaming.records import start_daily_counts, start_distinct_records

PROFILED_LABELS = ("make", "model")
PREVIEW_ROWS = 30

# One VIN with conflicting models, and one with missing labels that can be imputed from its other records.
EXAMPLE_VINS = ("QVEYYY7W5GVZXXXXX", "QKAZWA1C4KG6XXXXX")


def profile_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct records and VINs per make and per model."""
    return profiling.value_counts(
        read_table(spark, sf_dir, "vin_records"), PROFILED_LABELS
    )


PROFILE_RECORDS_SQL = f"""
WITH {DISTINCT_RECORDS}
SELECT label_name, {LABEL_VALUE} AS label_value, count(vin) AS records, count(DISTINCT vin) AS vins
FROM distinct_records, {LABEL_NAMES}
WHERE label_name IN {PROFILED_LABELS} AND label_value IS NOT NULL GROUP BY ALL
"""


def approx_distinct_vins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records and estimate distinct VINs per make and per model, without shuffling the records."""
    return profiling.sketch_value_counts(
        read_table(spark, sf_dir, "vin_records"), PROFILED_LABELS
    )


def approx_frequent_vins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find VINs that account for roughly 0.5% of records or more, as happens when serial numbers are redacted."""
    return profiling.find_frequent_keys(read_table(spark, sf_dir, "vin_records"))


def distinct_records_sorted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the records and number them in VIN order."""
    return with_sort_position(
        distinct_records(read_table(spark, sf_dir, "vin_records"))
    )


DISTINCT_RECORDS_SORTED_SQL = f"""
WITH {DISTINCT_RECORDS}
SELECT row_number() OVER (ORDER BY vin NULLS LAST, first_record_id) AS sort_position, * FROM distinct_records
"""


def first_records_by_vin(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the first 30 distinct records in VIN order."""
    return get_first_records(
        distinct_records(read_table(spark, sf_dir, "vin_records")).drop("copies"),
        PREVIEW_ROWS,
    )


FIRST_RECORDS_BY_VIN_SQL = f"""
SELECT CAST(sort_position AS INTEGER) AS sort_position, vin, make, model, year, body, first_record_id
FROM ({DISTINCT_RECORDS_SORTED_SQL}) WHERE sort_position <= {PREVIEW_ROWS}
"""


def lookup_vin_records(
    spark: SparkSession, sf_dir: str, vins: Sequence[str] = EXAMPLE_VINS
) -> DataFrame:
    """Return all distinct records for the given VINs, to investigate conflicting or missing labels."""
    matched_records = get_records_for_keys(
        read_table(spark, sf_dir, "vin_records"), vins
    )
    return matched_records.select("first_record_id", *RECORD_COLUMNS, "copies")


LOOKUP_VIN_RECORDS_SQL = f"""
WITH {DISTINCT_RECORDS}
SELECT first_record_id, vin, make, model, year, body, copies FROM distinct_records WHERE vin IN {EXAMPLE_VINS}
"""


def missing_label_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count missing values per label, and how many can be imputed from other records with the same VIN."""
    return profiling.profile_missing_labels(read_table(spark, sf_dir, "vin_records"))


MISSING_LABEL_PROFILE_SQL = f"""
WITH {DISTINCT_RECORDS}, {RECORD_LABELS}, {VALUE_COUNTS},
cells AS (
    SELECT label_name, ({LABEL_VALUE}) IS NULL AS gap, coalesce(value_count, 0) AS known
    FROM distinct_records CROSS JOIN {LABEL_NAMES} LEFT JOIN value_counts USING (label_name, vin))
SELECT label_name, count(gap) AS records, count(*) FILTER (gap) AS missing,
    count(*) FILTER (gap AND known = 1) AS inferable, count(*) FILTER (gap AND known > 1) AS ambiguous,
    count(*) FILTER (gap AND known = 0) AS unfillable
FROM {LABEL_NAMES} LEFT JOIN cells USING (label_name) GROUP BY ALL
"""


def training_set_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows and VINs remaining after each step from raw records to the training table."""
    return profiling.compute_training_funnel(read_table(spark, sf_dir, "vin_records"))


TRAINING_SET_FUNNEL_SQL = f"""
WITH {DISTINCT_RECORDS},
conflicting AS (SELECT vin FROM vin_records GROUP BY vin HAVING count(DISTINCT model) > 1),
good AS (SELECT * FROM distinct_records ANTI JOIN conflicting USING (vin)),
pairs AS (SELECT DISTINCT vin, model FROM good),
labelled AS (SELECT * FROM pairs WHERE vin IN (SELECT vin FROM pairs WHERE model IS NOT NULL))
SELECT 1 AS step_no, 'raw' AS step, count(*) AS row_count, count(DISTINCT vin) AS vins FROM vin_records
UNION ALL SELECT 2, 'distinct', count(*), count(DISTINCT vin) FROM distinct_records
UNION ALL SELECT 3, 'good', count(*), count(DISTINCT vin) FROM good
UNION ALL SELECT 4, 'pairs', count(*), count(DISTINCT vin) FROM pairs
UNION ALL SELECT 5, 'labelled', count(*), count(DISTINCT vin) FROM labelled
"""


def wmi_inventory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the manufacturer prefixes (WMIs) in the training data, with the models for each."""
    return profiling.profile_manufacturer_prefixes(
        read_table(spark, sf_dir, "training_pairs")
    )


WMI_INVENTORY_SQL = """
SELECT substr(vin, 1, 3) AS wmi, count(*) AS pairs, count(DISTINCT vin) AS vins,
    list_sort(list(DISTINCT model)) AS models
FROM training_pairs GROUP BY ALL
"""


def stream_distinct_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the record stream, append the results to a table and return that table."""
    workspace = new_workspace(spark)
    start_distinct_records(
        workspace, stream_table(spark, sf_dir, "vin_records")
    ).awaitTermination()
    return workspace.seen_records.read()


STREAM_DISTINCT_RECORDS_SQL = (
    "SELECT DISTINCT vin, make, model, year, body FROM vin_records"
)


def stream_daily_label_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stream's records and missing labels per day and make, and return the final table."""
    workspace = new_workspace(spark)
    start_daily_counts(
        workspace, stream_table(spark, sf_dir, "vin_records")
    ).awaitTermination()
    return workspace.daily_counts.read()


STREAM_DAILY_LABEL_COUNTS_SQL = """
SELECT CAST(reported_at AS DATE) AS report_date, make, count(*) AS records, count(*) - count(model) AS missing_model,
    count(*) - count(year) AS missing_year, count(*) - count(body) AS missing_body
FROM vin_records WHERE reported_at IS NOT NULL GROUP BY ALL
"""
