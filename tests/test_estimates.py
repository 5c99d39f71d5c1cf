"""Tests that sketch-based estimates match exact counts within their documented error bounds."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marque.operators.profiling import find_frequent_keys, sketch_value_counts
from marque.queries.inspection import approx_distinct_vins, approx_frequent_vins
from tests.support import grouped, read_table_rows

DATASETS = ["sf0.01", "awkward", "empty"]


def assert_frequency_estimates_within_bounds(estimates, exact_counts):
    total = exact_counts.total()
    assert {
        vin for vin, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for vin, estimate in estimates.items():
        assert exact_counts[vin] >= 0.0025 * total
        assert abs(estimate - exact_counts[vin]) <= 0.0025 * total


@pytest.mark.parametrize("tables", DATASETS)
def test_approx_distinct_vins(spark, folders, tables):
    vins_by_label = grouped(
        ((label, record[label]), record["vin"])
        for record in read_table_rows(folders[tables], "vin_records")
        for label in ("make", "model")
        if record["vin"] is not None and record[label] is not None
    )
    rows = approx_distinct_vins(spark, folders[tables]).collect()
    assert sorted(row[:2] for row in rows) == sorted(vins_by_label)
    for row in rows:
        assert row.records == len(vins_by_label[row[:2]])
        assert row.approx_vins == pytest.approx(
            len(set(vins_by_label[row[:2]])), rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", DATASETS)
def test_approx_frequent_vins(spark, folders, large_scale_plans, tables):
    vins = (record["vin"] for record in read_table_rows(folders[tables], "vin_records"))
    estimates = dict(approx_frequent_vins(spark, folders[tables]).collect())
    assert_frequency_estimates_within_bounds(
        estimates, Counter(vin for vin in vins if vin is not None)
    )


def test_estimates_stay_within_bounds_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    vin_col = (
        F.when(id_col % 200 == 0, "spread")
        .when(id_col < 1100, "")
        .when(id_col % 500 == 1, "too rare")
    )
    records_df = spark.range(0, 200_000, 1, 20).select(
        vin_col.otherwise(id_col.cast("string")).alias("vin")
    )
    exact_counts = Counter(records_df.toArrow()["vin"].to_pylist())
    estimates = dict(find_frequent_keys(records_df).collect())
    assert estimates.keys() == {"spread", ""}
    assert_frequency_estimates_within_bounds(estimates, exact_counts)
    profile = sketch_value_counts(
        records_df.withColumn("make", F.lit("any")), ["make"]
    ).first()
    assert profile.approx_vins == pytest.approx(len(exact_counts), rel=0.05)
