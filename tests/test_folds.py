"""Tests that cross-validation folds are balanced, complete and deterministic."""

import math
from collections import Counter

import pytest

from marque.operators.folds import StratifiedFolds, assign_hash_folds
from marque.queries import folds as queries
from marque.sources.tables import read_table
from tests.support import (
    assert_balanced,
    assert_same_rows,
    grouped,
    max_partition_fraction,
    table,
    read_table_rows,
)

DATASETS = ["sf0.01", "awkward", "empty"]
FOLD_STRATEGIES = {
    "shuffled": StratifiedFolds(3),
    "unshuffled": StratifiedFolds(4, shuffle=False),
    "grouped": StratifiedFolds(2, group="vin"),
}


def read_labelled_ids(data_dir):
    return [
        (pair["pair_id"], pair["model"])
        for pair in read_table_rows(data_dir, "training_pairs")
    ]


@pytest.mark.parametrize("tables", DATASETS)
def test_stratified_folds(spark, folders, tables):
    rows = queries.stratified_folds(spark, folders[tables]).collect()
    assert_same_rows([row[:2] for row in rows], read_labelled_ids(folders[tables]))
    assert_balanced(((row.model, row.fold) for row in rows), 5)


@pytest.mark.parametrize("tables", DATASETS)
def test_nested_folds(spark, folders, tables):
    rows = queries.nested_folds(spark, folders[tables]).collect()
    pairs = read_labelled_ids(folders[tables])
    assert_same_rows(
        [row[:3] for row in rows],
        [(pair_id, outer, model) for pair_id, model in pairs for outer in range(1, 6)],
    )

    validation_rows = [row for row in rows if row.role == "valid"]
    assert_same_rows(
        [(row.pair_id, row.model, row.inner_fold) for row in validation_rows],
        [(*pair, None) for pair in pairs],
    )
    assert_balanced(((row.model, row.outer_fold) for row in validation_rows), 5)
    for training_rows in grouped(
        (row.outer_fold, row) for row in rows if row.role == "train"
    ).values():
        assert_balanced(((row.model, row.inner_fold) for row in training_rows), 5)


@pytest.mark.parametrize("tables", DATASETS)
def test_grouped_folds(spark, folders, tables):
    rows = queries.grouped_folds(spark, folders[tables]).collect()
    assert_same_rows(
        [(row.pair_id, row.model) for row in rows], read_labelled_ids(folders[tables])
    )
    vin_assignments = []
    for vin_rows in grouped((row.vin, row) for row in rows).values():
        (fold,) = {row.fold for row in vin_rows}
        model_counts = Counter(row.model for row in vin_rows)
        vin_assignments.append((max(sorted(model_counts), key=model_counts.get), fold))
    assert_balanced(vin_assignments, 5)


def test_unshuffled_outer_and_inner_folds_are_contiguous_per_class(spark, folders):
    pairs_df = read_table(spark, folders["awkward"], "training_pairs")
    rows = (
        FOLD_STRATEGIES["unshuffled"]
        .assign(pairs_df, "model", ["pair_id"], nested=True)
        .orderBy("pair_id")
        .collect()
    )
    outer_folds = [(row.model, row.fold) for row in rows]
    inner_folds = (
        [(row.model, row.inner_folds[fold - 1]) for row in rows if row.fold != fold]
        for fold in range(1, 5)
    )
    for assignments in (outer_folds, *inner_folds):
        assert_balanced(assignments, 4)
        assert all(folds == sorted(folds) for folds in grouped(assignments).values())


@pytest.mark.parametrize("scheme", FOLD_STRATEGIES)
def test_folds_are_independent_of_partitioning(spark, folders, request, scheme):
    pairs_df = read_table(spark, folders["awkward"], "training_pairs")
    expected = (
        FOLD_STRATEGIES[scheme]
        .assign(pairs_df, "model", ["pair_id"], nested=True)
        .collect()
    )
    request.getfixturevalue("large_scale_plans")
    assert_same_rows(
        FOLD_STRATEGIES[scheme].assign(
            pairs_df.repartition(7, "vin"), "model", ["pair_id"], nested=True
        ),
        expected,
    )


def test_large_class_is_shuffled_by_seed_without_partition_skew(
    spark, large_scale_plans
):
    pairs_df = table(spark, "training_pairs", [(n, "V", "only") for n in range(2000)])
    seed1_df, seed2_df = (
        StratifiedFolds(seed=seed).assign(pairs_df, "model", ["pair_id"])
        for seed in (1, 2)
    )
    assert max_partition_fraction(seed1_df) < 0.25
    seed1_folds, seed2_folds = (
        [row.fold for row in df.orderBy("pair_id").collect()]
        for df in (seed1_df, seed2_df)
    )
    assert seed1_folds != seed2_folds
    delta_counts = Counter(
        (current - previous) % 5
        for previous, current in zip(seed1_folds, seed1_folds[1:])
    )
    assert max(delta_counts.values()) < 0.3 * len(seed1_folds)


def test_logs_warning_for_small_classes(spark, folders, caplog):
    queries.stratified_folds(spark, folders["sf0.01"])
    assert not caplog.messages
    queries.stratified_folds(spark, folders["awkward"])
    assert "Rare" in caplog.text


def test_warning_counts_all_small_classes(spark, caplog):
    StratifiedFolds().warn_of_small_classes(spark.range(33), "id")
    assert caplog.messages[0].startswith("33 values of id")


def test_requires_at_least_two_folds():
    with pytest.raises(ValueError):
        StratifiedFolds(1)


def assert_folds_balanced(folds):
    assert all(
        abs(folds.count(fold) - len(folds) / 5) <= 2 * math.sqrt(len(folds)) + 2
        for fold in range(1, 6)
    )


@pytest.mark.parametrize("tables", DATASETS)
def test_approx_stratified_folds(spark, folders, tables):
    rows = queries.approx_stratified_folds(spark, folders[tables]).collect()
    assert_same_rows([row[:2] for row in rows], read_labelled_ids(folders[tables]))
    assert_folds_balanced([row.fold for row in rows])
    for folds in grouped((row.model, row.fold) for row in rows).values():
        assert_folds_balanced(folds)


def test_hash_folds_are_stable_and_balanced_for_evenly_spaced_ids(spark):
    folds_before, folds_after = (
        dict(assign_hash_folds(spark.range(0, end, 5), ["id"]).collect())
        for end in (20_000, 50_000)
    )
    assert folds_before.items() <= folds_after.items()
    assert_folds_balanced(list(folds_after.values()))
