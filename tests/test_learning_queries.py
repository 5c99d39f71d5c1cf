"""Test the classifier training queries for complete output, consistent metrics, and held-out accuracy."""

from collections import Counter
from itertools import product
from statistics import fmean, multimode, pstdev

import pytest

from marque.learning.vectorizers import VECTORIZERS
from marque.queries import serving, training
from marque.queries.intake import EXTRACT_DATA_SQL
from tests.support import (
    assert_balanced,
    assert_same_rows,
    grouped,
    run_sql,
    read_table_rows,
    values_by_vin,
)

# The supplied labels are learnable. The "awkward" dataset has random labels, so only output structure is checked.
MIN_ACCURACY = {"sf0.01": 0.85, "awkward": 0.0}


@pytest.fixture(params=MIN_ACCURACY)
def tables(request):
    return request.param


@pytest.fixture
def folder(folders, tables):
    return folders[tables]


def get_unambiguous_labels(rows, label):
    return {
        vin: min(values)
        for vin, values in values_by_vin(rows, label).items()
        if len(values) == 1
    }


def build_model_mapper(folder):
    mappings = {
        (row["stage"], row["old_label"]): row["new_label"]
        for row in read_table_rows(folder, "label_mappings")
    }

    def map_model(label):
        for stage in (1, 2):
            label = mappings.get((stage, label), label)
        return label

    return map_model


def read_makes_by_wmi(folder):
    return {row["wmi"]: row["make"] for row in read_table_rows(folder, "wmi_makes")}


def assert_one_prediction_per_section(predictions):
    assert all(
        len(set(labels)) == 1
        for labels in grouped((vin[3:10].lower(), p) for vin, p in predictions).values()
    )


def assert_model_accuracy(folder, tables, predictions):
    """Check ``(vin, prediction)`` pairs against ``vin_records``, which was not used for training."""
    classes = {pair["model"] for pair in read_table_rows(folder, "training_pairs")}
    true_models = get_unambiguous_labels(
        read_table_rows(folder, "vin_records"), "model"
    )
    assert {prediction for _, prediction in predictions} <= classes
    matches = [
        true_models[vin] == prediction
        for vin, prediction in set(predictions)
        if true_models.get(vin) in classes
    ]
    assert fmean(matches) >= MIN_ACCURACY[tables]


def assert_valid_search_results(rows, trials):
    def get_candidate(row):
        return row.vectorizer, row.learning_rate, row.depth, row.iterations

    folds = grouped((row.outer_fold, row) for row in rows)
    best_candidates = []
    assert folds.keys() == {1, 2}
    for fold_rows in folds.values():
        assert len(fold_rows) == len(set(map(get_candidate, fold_rows))) == trials
        best = min(
            fold_rows,
            key=lambda row: (-round(row.inner_accuracy, 9), get_candidate(row)),
        )
        assert (
            [row for row in fold_rows if row.winner]
            == [row for row in fold_rows if row.outer_accuracy]
            == [best]
        )
        assert best.outer_accuracy >= MIN_ACCURACY["sf0.01"]
        best_candidates.append(get_candidate(best))
    assert all(
        row.chosen == (get_candidate(row) == min(best_candidates)) for row in rows
    )


def test_optimize_train_model(spark, folder, tables):
    first, second = rows = sorted(
        training.optimize_train_model(spark, folder).collect()
    )
    accuracies = [first.accuracy, second.accuracy]
    assert [row[:5] for row in rows] == [
        (fold, "Bigrams", 0.15, 10, 10) for fold in (1, 2)
    ]
    assert first.valid_rows + second.valid_rows == len(
        read_table_rows(folder, "training_pairs")
    )
    assert abs(first.valid_rows - second.valid_rows) <= 1
    assert min(accuracies) >= MIN_ACCURACY[tables]
    assert_same_rows(
        [row[-2:] for row in rows], [(fmean(accuracies), pstdev(accuracies))] * 2
    )


def test_nested_cv_grid_search(spark, folders):
    assert_valid_search_results(
        training.nested_cv_grid_search(spark, folders["sf0.01"]).collect(), trials=12
    )


def test_adaptive_parameter_search(spark, folders):
    assert_valid_search_results(
        training.adaptive_parameter_search(spark, folders["sf0.01"]).collect(), trials=9
    )


def test_out_of_fold_predictions(spark, folder, tables):
    pairs = {
        pair["pair_id"]: pair for pair in read_table_rows(folder, "training_pairs")
    }
    rows = training.out_of_fold_predictions(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, n % 2 + 1, pair["model"]) for n, pair in pairs.items()],
    )
    for fold, fold_rows in grouped((row.fold, row) for row in rows).items():
        assert {row.prediction for row in fold_rows} <= {
            row.model for row in rows if row.fold != fold
        }
        assert_one_prediction_per_section(
            (pairs[row.pair_id]["vin"], row.prediction) for row in fold_rows
        )
    assert fmean(row.model == row.prediction for row in rows) >= MIN_ACCURACY[tables]


def test_cross_validate_vectorizers(spark, folder, tables):
    parities = [
        pair["pair_id"] % 2 for pair in read_table_rows(folder, "training_pairs")
    ]
    split_sizes = [
        (1, parities.count(1), parities.count(0)),
        (2, parities.count(0), parities.count(1)),
    ]
    rows = training.cross_validate_vectorizers(spark, folder).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [(name, *split) for name, split in product(VECTORIZERS, split_sizes)],
    )
    assert min(row.accuracy for row in rows) >= MIN_ACCURACY[tables]


def test_accuracy_by_iteration(spark, folder, tables):
    held_out = [
        pair["pair_id"] % 5 == 0 for pair in read_table_rows(folder, "training_pairs")
    ]
    rows = sorted(training.accuracy_by_iteration(spark, folder).collect())
    assert [row[:3] for row in rows] == [
        (n, held_out.count(False), held_out.count(True)) for n in range(1, 11)
    ]
    assert min(rows[-1].train_accuracy, rows[-1].valid_accuracy) >= MIN_ACCURACY[tables]
    assert rows[-1].train_accuracy > rows[0].train_accuracy


def test_train_year_body_classifiers(spark, folder, tables):
    by_label = grouped(
        (row.label_name, row)
        for row in training.train_year_body_classifiers(spark, folder).collect()
    )
    assert by_label.keys() == {"year", "body"}
    for label, rows in by_label.items():
        examples = get_unambiguous_labels(read_table_rows(folder, "vin_records"), label)
        assert_same_rows(
            [row[1:3] for row in rows],
            [(vin, str(value)) for vin, value in examples.items()],
        )
        assert_balanced(((row.label_value, row.fold) for row in rows), 2)
        for fold, fold_rows in grouped((row.fold, row) for row in rows).items():
            assert {row.prediction for row in fold_rows} <= {
                row.label_value for row in rows if row.fold != fold
            }
        if tables == "sf0.01":
            assert fmean(row.label_value == row.prediction for row in rows) >= 0.7


def test_predict_vehicle_model(spark, folder, tables):
    rows = serving.predict_vehicle_model(spark, folder).collect()
    vins = {
        record["vin"]
        for record in read_table_rows(folder, "vin_records")
        if record["vin"]
    }
    assert sorted(row.vin for row in rows) == sorted(vins)
    assert_one_prediction_per_section(rows)
    assert_model_accuracy(folder, tables, rows)


def test_per_make_classifiers(spark, folder, tables):
    makes = read_makes_by_wmi(folder)
    models = grouped(
        (makes.get(pair["vin"][:3]), pair["model"])
        for pair in read_table_rows(folder, "training_pairs")
    )
    rows = serving.per_make_classifiers(spark, folder).collect()
    vins = values_by_vin(read_table_rows(folder, "vin_records"), "model")
    assert_same_rows(
        [row[:2] for row in rows], [(vin, makes.get(vin[:3])) for vin in vins]
    )
    for make, predictions in grouped(
        (row.make, row.prediction) for row in rows
    ).items():
        assert set(predictions) <= set(
            models[make] if make and make in models else [None]
        )
    assert_model_accuracy(
        folder,
        tables,
        [(row.vin, row.prediction) for row in rows if row.prediction is not None],
    )


def test_answer_predict_requests(spark, folder, tables):
    _, validated = run_sql(folder, serving.VALIDATE_PREDICT_REQUESTS_SQL)
    rows = serving.answer_predict_requests(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(n, 200 if vins else 422, vins) for n, _, vins in validated],
    )
    assert all((row.vins is None) == (row.predictions is None) for row in rows)
    predictions = [
        pair
        for row in rows
        if row.vins
        for pair in zip(row.vins, row.predictions, strict=True)
    ]
    assert_one_prediction_per_section(predictions)
    assert_model_accuracy(folder, tables, predictions)


def test_stream_score_requests(spark, folder, tables):
    _, validated = run_sql(folder, serving.VALIDATE_PREDICT_REQUESTS_SQL)
    rows = serving.stream_score_requests(spark, folder).collect()
    items = [
        (request_id, *item)
        for request_id, _, vins in validated
        for item in enumerate(vins or [], 1)
    ]
    assert_same_rows([row[:3] for row in rows], items)
    assert_model_accuracy(folder, tables, [row[2:] for row in rows])


def test_vehicle_report(spark, folder, tables):
    records = read_table_rows(folder, "vin_records")
    makes = read_makes_by_wmi(folder)
    map_model = build_model_mapper(folder)
    known_labels = {
        label: get_unambiguous_labels(records, label)
        for label in ("model", "year", "body")
    }
    known_labels["model"] = {
        vin: map_model(model) for vin, model in known_labels["model"].items()
    }
    models = values_by_vin(records, "model")

    rows = serving.vehicle_report(spark, folder).collect()
    expected = [
        (
            vin,
            makes.get(vin[:3]),
            *(values.get(vin) for values in known_labels.values()),
        )
        for vin in models
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    for label, values in known_labels.items():
        assert {
            row[f"predicted_{label}"] for row in rows if row[label] is not None
        } == {None}
        assert {row[f"predicted_{label}"] for row in rows if row[label] is None} <= set(
            values.values()
        )
    conflict_matches = [
        row.predicted_model in map(map_model, models[row.vin])
        for row in rows
        if len(models[row.vin]) > 1
    ]
    assert fmean(conflict_matches) >= MIN_ACCURACY[tables]


def test_grouped_nested_cv_does_not_leak_vins_across_folds(spark, folder, tables):
    rows = training.grouped_nested_cv(spark, folder).collect()
    pairs = read_table_rows(folder, "training_pairs")
    assert_same_rows([row[:3] for row in rows], [pair.values() for pair in pairs])
    by_vin = grouped((row.vin, row) for row in rows)
    assert max(map(len, by_vin.values())) > 1
    assert all(
        len({(row.outer_fold, row.inner_fold) for row in vin_rows}) == 1
        for vin_rows in by_vin.values()
    )
    vins = [
        (min(multimode(row.model for row in vin_rows)), vin_rows[0])
        for vin_rows in by_vin.values()
    ]
    assert_balanced([(model, row.outer_fold) for model, row in vins], 2)

    accuracies = []
    for fold, held_out in grouped((row.outer_fold, row) for row in rows).items():
        assert_balanced(
            [(model, row.inner_fold) for model, row in vins if row.outer_fold == fold],
            2,
        )
        assert_one_prediction_per_section((row.vin, row.prediction) for row in held_out)
        accuracies.append(fmean(row.model == row.prediction for row in held_out))
        assert {row.accuracy for row in held_out} == {accuracies[-1]}
    assert_same_rows(
        {row[-2:] for row in rows}, [(fmean(accuracies), pstdev(accuracies))]
    )
    assert min(accuracies) >= MIN_ACCURACY[tables]


def test_prepare_and_train_labels(spark, folder, tables):
    records = read_table_rows(folder, "vin_records")
    map_model = build_model_mapper(folder)
    results = grouped(
        (row.label_name, row)
        for row in training.prepare_and_train_labels(spark, folder).collect()
    )
    assert results.keys() == {"model", "year", "body"}
    for label, rows in results.items():
        known_labels = get_unambiguous_labels(records, label)
        distinct_pairs = {
            (record["vin"], record[label])
            for record in records
            if record["vin"] in known_labels
        }
        sizes = Counter(str(map_model(known_labels[vin])) for vin, _ in distinct_pairs)
        assert_same_rows(
            [row[1:4] for row in rows],
            [(v, fold, size) for v, size in sizes.items() for fold in (1, 2)],
        )
        held_out = [
            (row.label_value, row.outer_fold)
            for row in rows
            for _ in range(row.valid_rows)
        ]
        assert Counter(value for value, _ in held_out) == sizes
        assert_balanced(held_out, 2)
        folds = grouped((row.outer_fold, row) for row in rows).values()
        mean = fmean(
            sum(row.correct_rows for row in fold) / sum(row.valid_rows for row in fold)
            for fold in folds
        )
        assert_same_rows({(row.mean_accuracy,) for row in rows}, [(mean,)])
        assert mean >= 0.8 * MIN_ACCURACY[tables]


def test_rescore_served_answers(spark, folder, tables):
    map_model, served_rows = build_model_mapper(folder), set()
    true_models = {
        vin: map_model(model)
        for vin, model in get_unambiguous_labels(
            read_table_rows(folder, "vin_records"), "model"
        ).items()
    }
    for response in read_table_rows(folder, "served_responses"):
        arrays = (
            (response["reply"] or {}).get(name) or []
            for name in ("vins", "predictions")
        )
        served_rows |= {
            (response["response_id"], n, response["run_id"], *item)
            for n, item in enumerate(zip(*arrays), 1)
        }

    rows = serving.rescore_served_answers(spark, folder).collect()
    assert_same_rows(
        [row[:5] for row in rows],
        [served_row for served_row in served_rows if None not in served_row],
    )
    for *_, vin, old, new, true_model, effect in rows:
        assert true_model == true_models.get(vin)
        assert effect == (
            "same"
            if old == new
            else {new: "fixed", old: "broken"}.get(true_model, "changed")
        )
    assert_model_accuracy(
        folder, tables, [(row.vin, row.new_prediction) for row in rows]
    )


def test_files_to_predictions(spark, folder, tables):
    columns, records = run_sql(folder, EXTRACT_DATA_SQL)
    models = values_by_vin([dict(zip(columns, record)) for record in records], "model")
    map_model = build_model_mapper(folder)

    def resolve_label(values):
        return (
            ("labelled", map_model(min(values)))
            if len(values) == 1
            else ("conflict" if values else "unlabelled", None)
        )

    rows = serving.files_to_predictions(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(vin, *resolve_label(values)) for vin, values in models.items()],
    )
    labelled = [row for row in rows if row.label is not None]
    assert {row.prediction for row in rows} <= {row.label for row in labelled}
    assert_one_prediction_per_section((row.vin, row.prediction) for row in rows)
    assert (
        fmean(row.label == row.prediction for row in labelled) >= MIN_ACCURACY[tables]
    )


@pytest.mark.parametrize(
    "query",
    [
        training.out_of_fold_predictions,
        training.train_year_body_classifiers,
        training.prepare_and_train_labels,
        serving.per_make_classifiers,
        serving.vehicle_report,
    ],
)
def test_empty_input_returns_no_predictions(spark, folders, query):
    assert query(spark, folders["empty"]).isEmpty()
