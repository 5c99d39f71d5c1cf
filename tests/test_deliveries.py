"""Tests that incremental delivery merges are idempotent and produce the same tables as a full run."""

import pytest
from pyspark.sql import functions as F

from marque.jobs.deliveries import (
    merge_delivery,
    merge_training,
    publish_training,
    revalidate,
)
from marque.jobs.preparation import preprocess_labels, validate_data
from marque.jobs.workspace import Workspace
from marque.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_conflicting_records,
    max_rows_per_file,
    table,
)


@pytest.fixture(scope="module")
def records(spark, folders):
    return read_table(spark, folders["awkward"], "vin_records")


@pytest.fixture(scope="module")
def mappings(spark, folders):
    return read_table(spark, folders["awkward"], "label_mappings")


@pytest.fixture(scope="module")
def deliveries(records):
    return [records.filter(F.pmod("record_id", 3) == bucket) for bucket in range(3)]


@pytest.fixture(scope="module")
def full_run(spark, tmp_path_factory, records, mappings):
    workspace = Workspace(spark, str(tmp_path_factory.mktemp("full_run")))
    validate_data(workspace, records)
    preprocess_labels(workspace, mappings)
    return workspace


def count_rows_in_last_write(stored_table):
    return (
        stored_table.spark.read.schema(stored_table.schema)
        .parquet(stored_table.folders()[-1])
        .count()
    )


def test_incremental_validation_matches_full_validation(
    workspace, deliveries, full_run
):
    for delivery_df in deliveries:
        assert not revalidate(workspace, delivery_df).isEmpty()
    assert revalidate(workspace, deliveries[1]).isEmpty()
    assert count_rows_in_last_write(workspace.validated) == 0
    assert_same_rows(workspace.validated.read(), full_run.validated.read())
    assert_same_rows(workspace.good("year"), full_run.good("year"))


def test_merge_partition_count_scales_with_delivery_and_table_size(
    spark, workspace, large_scale_plans, monkeypatch
):
    rows = make_conflicting_records(200)
    existing_rows = [
        (1000 * year + n, vin, make, None, year)
        for n, vin, make in rows[:200]
        for year in range(2010, 2021)
    ]
    validate_data(workspace, table(spark, "vin_records", existing_rows), ["make"])
    monkeypatch.setattr("marque.plans.sizing.ROWS_PER_TASK", 100)
    new_conflicts_df = revalidate(workspace, table(spark, "vin_records", rows[200:]))
    assert_same_rows(
        new_conflicts_df, [("make", vin, "Audi", 2, 11) for _, vin, _ in rows[:200]]
    )
    assert count_rows_in_last_write(workspace.validated) == 2400
    assert max_rows_per_file(workspace.validated.folders()[-1]) < 250


def test_merged_training_table_matches_full_rebuild(
    workspace, deliveries, mappings, full_run
):
    with pytest.raises(LookupError):
        publish_training(workspace)
    for delivery_df in deliveries:
        merge_training(workspace, delivery_df, mappings)
    assert {
        row.action
        for row in merge_training(workspace, deliveries[1], mappings).collect()
    } == {"keep"}
    assert count_rows_in_last_write(workspace.ledger("model")) == 0
    publish_training(workspace)
    assert_same_rows(
        workspace.training("model").read(), full_run.training("model").read()
    )


def test_merge_uses_latest_full_run_as_baseline(
    workspace, deliveries, mappings, full_run
):
    first_df, second_df, third_df = deliveries
    validate_data(workspace, first_df.union(second_df), ["model"])
    merge_delivery(workspace, third_df, mappings)
    publish_training(workspace)
    assert_same_rows(
        workspace.training("model").read(), full_run.training("model").read()
    )

    validate_data(workspace, first_df, ["model"])
    preprocess_labels(workspace, None)
    rebuilt_df = workspace.training("model").read()
    publish_training(workspace)
    assert_same_rows(workspace.training("model").read(), rebuilt_df)
