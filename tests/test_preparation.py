"""Test validation and label preparation on small synthetic datasets with hand-verifiable results."""

import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marque import model_names
from marque.jobs.preparation import preprocess_labels, validate_data
from marque.operators.conflicts import (
    conflict_sets,
    count_conflicting_value_pairs,
    mark_conflicts,
    split_conflicts,
    collect_value_slices,
)
from marque.operators.imputation import fill_in_order
from marque.operators.mapping import map_labels, build_mapping_table
from marque.sources.tables import create_local_dataframe
from marque.sources.versioned import VersionedTable
from tests.support import (
    assert_same_rows,
    make_conflicting_records,
    max_rows_per_file,
    max_partition_fraction,
    get_physical_plan,
    table,
)

RECORDS = [
    (1, "V1", "BMW", "335"),
    (2, "V1", "BMW", None),
    (3, "V2", None, None, 2014),
    (4, "V2", "BMW", "X5"),
    (5, "V3", "Audi", "S5"),
    (6, "V3", "Audi", "A5"),
    (7, "V3", "Audi", None),
    (8, "V4", "Audi", None),
    (9, None, "Audi", "A1"),
    (10, None, "BMW", "X1"),
    (11, "V5", "Audi", "Q9"),
    (12, "V5", "Audi", "Q9"),
]


@pytest.fixture
def records(spark):
    return table(spark, "vin_records", RECORDS)


@pytest.fixture
def mappings(spark):
    return build_mapping_table(spark, model_names.SPELLINGS, model_names.FAMILIES)


def ids(records):
    return sorted(row.first_record_id for row in records.collect())


def test_validation_quarantines_all_records_of_conflicting_vin(workspace, records):
    assert validate_data(workspace, records) == {
        "make": False,
        "model": True,
        "year": False,
        "body": False,
    }
    assert ids(workspace.bad("model")) == [5, 6, 7]
    assert ids(workspace.good("model")) == [1, 2, 3, 4, 8, 9, 10, 11]
    assert ids(workspace.bad("make")) == []
    assert (
        len(list(Path(workspace.validated.folders()[0]).glob("label_name=*/status=*")))
        == 8
    )

    validate_data(workspace, records.filter("record_id <= 5"), ["model"])
    assert workspace.validated_labels() == ["model"]
    assert ids(workspace.good("model")) == [1, 2, 3, 4, 5]


def test_training_table_has_mapped_and_imputed_labels(workspace, records, mappings):
    validate_data(workspace, records, ["model", "year"])
    imputed = [("V1", "3 Series"), ("V2", "X Series")]

    preprocess_labels(workspace, mappings)
    assert_same_rows(
        workspace.training("model").read().drop("copy"),
        [*imputed, *imputed, ("V5", "Q9")],
    )
    preprocess_labels(workspace, mappings, keep_repeats=False)
    assert_same_rows(
        workspace.training("model").read().drop("copy"), [*imputed, ("V5", "Q9")]
    )
    preprocess_labels(workspace, None, "year")
    assert_same_rows(
        workspace.training("year").read(), [("V2", 2014, 1), ("V2", 2014, 2)]
    )
    with pytest.raises(LookupError, match="body"):
        preprocess_labels(workspace, None, "body")


def test_validation_and_preprocessing_each_shuffle_once_by_vin(
    workspace, records, large_scale_plans, monkeypatch
):
    original_replace = VersionedTable.replace
    shuffle_keys = []

    def replace_spy(target, df, **options):
        shuffle_keys.append(re.findall(r"\bExchange \w+\((\w+)", get_physical_plan(df)))
        original_replace(target, df, **options)

    monkeypatch.setattr(VersionedTable, "replace", replace_spy)
    validate_data(workspace, records, ["model"])
    preprocess_labels(workspace, None)
    assert shuffle_keys == [["vin"], ["vin"]]


def test_preprocessing_handles_nulls_empty_strings_and_duplicate_ids(
    spark, workspace, mappings
):
    # Synthetic test data.
    rows = [
        (1, None, "A", "335"),
        (2, "", "A", ""),
        (2, "", "B"),
        (3, "V1"),
        (4, "V2", "A", ""),
        (4, "V2", "A", " "),
    ]
    validate_data(workspace, table(spark, "vin_records", rows * 2), ["model"])
    preprocess_labels(workspace, mappings)
    assert_same_rows(workspace.training("model").read(), [("", "", 1), ("", "", 2)])


def test_split_conflicts_supports_custom_key_without_workspace(records):
    valid, conflicting = split_conflicts(
        records.withColumnRenamed("vin", "plate"), "model", key="plate"
    )
    assert_same_rows(conflicting, records.filter("vin = 'V3'"))
    assert_same_rows(valid.union(conflicting), records)


def test_mark_conflicts_uses_one_shuffle_and_no_join(records, large_scale_plans):
    plan = get_physical_plan(mark_conflicts(records))
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert "Join" not in plan


def test_mark_conflicts_preserves_nulls_empty_strings_and_duplicates(spark):
    # Synthetic test data. The last field of each row lists its expected conflicts.
    rows = 2 * [
        (1, None, "A", "X", []),
        (2, None, "B", "Y", []),
        (3, "", "", "X", ["make"]),
        (3, "", " ", None, ["make"]),
        (None, "", None, None, ["make"]),
        (4, "V1", None, None, []),
    ]
    records = table(spark, "vin_records", [row[:-1] for row in rows]).select(
        "record_id", "vin", "make", "model"
    )
    assert_same_rows(mark_conflicts(records, ["make", "model"]), rows)
    assert mark_conflicts(records.limit(0), ["make", "model"]).isEmpty()


@pytest.mark.parametrize(("hot", "conflicts"), [("UNKNOWN", ["model"]), (None, [])])
def test_mark_conflicts_distributes_hot_vin_across_partitions(
    spark, large_scale_plans, hot, conflicts
):
    rows = [
        (n, hot if n % 2 else f"V{n // 4}", "Audi", f"model {n}") for n in range(6000)
    ]
    marked = mark_conflicts(table(spark, "vin_records", rows)).select(
        "record_id", "conflicts"
    )
    assert_same_rows(
        marked, [(n, conflicts if n % 2 else ["model"]) for n in range(6000)]
    )
    assert max_partition_fraction(marked) < 0.25


def test_conflict_sets_supports_custom_key_and_extra_aggregates(records):
    conflicts = conflict_sets(
        records, ["model"], key="make", aggregates={"records": F.count}
    )
    expected = [
        ("model", "Audi", ["A1", "A5", "Q9", "S5"], 5),
        ("model", "BMW", ["335", "X1", "X5"], 3),
    ]
    assert_same_rows(conflicts, expected)


def test_map_labels_applies_each_stage_once(spark):
    models = create_local_dataframe(
        spark, [("a",), ("b",), ("A",), (None,)], "model string"
    )
    mappings = build_mapping_table(spark, {"a": "b", "b": "c"}, {"c": "a"})
    assert_same_rows(map_labels(models, mappings), [("b",), ("a",), ("A",), (None,)])


def test_imputation_propagates_sparse_values_across_hot_vin_blocks(
    spark, large_scale_plans
):
    known_models = {1500: "first", 4000: "second"}
    records = [
        (n, "other" if n % 1000 == 1 else "hot", None, known_models.get(n))
        for n in range(6000)
    ]
    imputed = fill_in_order(table(spark, "vin_records", records)).select(
        "record_id", "make", "model"
    )
    expected = [
        (n, None, None if vin == "other" else "first" if n < 4000 else "second")
        for n, vin, _, _ in records
    ]
    assert_same_rows(imputed, expected)
    assert max_partition_fraction(imputed) < 0.25


def test_placeholder_vin_models_are_collected_in_bounded_slices(spark):
    vin = F.when(F.col("id") % 3 == 0, "UNKNOWN").otherwise(F.col("id").cast("string"))
    records = spark.range(300_000).select(
        vin.alias("vin"), F.concat(F.lit("m"), "id").alias("model")
    )
    slices = (
        collect_value_slices(records, "model")
        .filter("slices > 1")
        .select("vin", F.size("values"))
        .collect()
    )
    assert {vin for vin, _ in slices} == {"UNKNOWN"}
    assert sum(size for _, size in slices) == 100_000
    assert max(size for _, size in slices) < 5_000


def test_model_pairs_are_counted_once_within_and_across_slices(
    spark, large_scale_plans, monkeypatch
):
    monkeypatch.setattr("marque.operators.conflicts.VALUES_PER_TILE", 1)
    models_by_vin = {
        "A": "abcdefghijklmnop",
        "B": "abcdefghijklmnop",
        "C": "acexyz",
        "D": "ab",
        "E": "a",
    }
    rows = [
        (vin, model) for vin, models in models_by_vin.items() for model in models * 2
    ]
    expected = Counter(
        pair for models in models_by_vin.values() for pair in combinations(models, 2)
    )
    pair_counts = count_conflicting_value_pairs(
        spark.createDataFrame(rows, "vin string, model string")
    )
    assert_same_rows(
        pair_counts, [(*pair, vin_count) for pair, vin_count in expected.items()]
    )


def test_validation_splits_large_input_into_small_tasks(
    spark, workspace, large_scale_plans, monkeypatch
):
    monkeypatch.setattr("marque.plans.sizing.ROWS_PER_TASK", 100)
    has_conflicts = validate_data(
        workspace,
        table(spark, "vin_records", make_conflicting_records(1200)),
        ["make", "year"],
    )
    assert has_conflicts == {"make": True, "year": False}
    assert workspace.bad("make").count() == workspace.good("year").count() == 2400
    assert max_rows_per_file(workspace.validated.path) < 200
