"""Test that nested cross-validation avoids data leakage and hyperparameter searches propose the right candidates."""

from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from marque.learning import trainer
from marque.learning.candidates import AdaptiveSearch, Candidate, Grid, GridSearch
from marque.learning.examples import FULL_SPLIT
from marque.learning.nested import NestedCrossValidation, build_nested_examples
from marque.learning.validation import (
    cross_validate,
    learning_curve,
    predict_out_of_fold,
)
from marque.operators.folds import StratifiedFolds, round_robin_fold
from tests.support import assert_same_rows, grouped, make_learnable_pairs, table

FAST_CANDIDATE = Candidate(depth=2, iterations=2)
WIDE_GRID = Grid(
    ("Bigrams", "Ngrams", "TF-IDF"),
    (0.05, 0.1, 0.2, 0.3, 0.4),
    (2, 4, 6, 8, 10),
    (5, 10),
)


@pytest.mark.parametrize("options", [{}, {"shuffle": False}, {"group": "vin"}])
def test_inner_splits_partition_outer_training_rows(spark, options):
    folds = StratifiedFolds(3, **options)
    pairs = table(
        spark,
        "training_pairs",
        [(n, f"QVE{n:07d}", f"model {n % 4}") for n in range(100)],
    )
    examples = build_nested_examples(
        folds.assign(pairs, "model", ["pair_id"], nested=True), "model", "vin", folds
    )
    texts = grouped(
        ((row["split"], row.held_out), row.text) for row in examples.collect()
    )

    def assert_partitioned(all_texts, splits):
        assert sorted(
            text for split in splits for text in texts[split, True]
        ) == sorted(all_texts)
        assert all(
            sorted(texts[split, False] + texts[split, True]) == sorted(all_texts)
            for split in splits
        )

    assert len(set(texts[FULL_SPLIT, False])) == 100 and (FULL_SPLIT, True) not in texts
    assert_partitioned(texts[FULL_SPLIT, False], ["1", "2", "3"])
    for outer in "123":
        assert_partitioned(texts[outer, False], [f"{outer}.{inner}" for inner in "123"])


def test_selects_most_accurate_candidate(spark):
    # The class is encoded in one character whose neighbours are unique to each row, so only unigrams are predictive.
    pairs = [
        (n, f"QVE{chr(0x4E00 + n)}{'ab'[n % 2]}{chr(0x5E00 + n)}", "ab"[n % 2])
        for n in range(90)
    ]
    reported_scores = {}
    validation = NestedCrossValidation(
        table(spark, "training_pairs", pairs),
        "model",
        ["pair_id"],
        StratifiedFolds(3),
        on_scores=reported_scores.update,
    )
    result = validation.run(
        GridSearch(Grid(("Bigrams", "Ngrams"), (0.3, 0.15), (1,), (1,)))
    )

    assert result.classifier.candidate == Candidate("Ngrams", 0.15, 1, 1)
    assert_same_rows(
        result.outer_scores(),
        [(fold, "Ngrams", 0.15, 1, 1, 30, 1.0) for fold in (1, 2, 3)],
    )
    assert Counter(
        (fit.candidate.vectorizer, score) for fit, score in reported_scores.items()
    ) == {
        ("Bigrams", 0.5): 18,
        ("Ngrams", 1.0): 18,
    }
    assert result.held_out_predictions().filter("model = prediction").count() == len(
        pairs
    )


def test_adaptive_search_trials_are_independent_of_block_size(spark, monkeypatch):
    pairs = table(spark, "training_pairs", make_learnable_pairs(200))
    original_boost = trainer.boost
    max_block_sizes = []
    search = AdaptiveSearch(
        Grid(("Bigrams", "Ngrams"), (0.1, 0.3), (1, 2), (1,)), trials=2, batch_size=1
    )

    def run_trials():
        return (
            NestedCrossValidation(pairs, "model", ["pair_id"], StratifiedFolds(2))
            .run(search)
            .trials()
            .collect()
        )

    def boost_spy(blocks, *args):
        max_block_sizes.append(blocks.agg(F.max(F.size("rows"))).first()[0])
        original_boost(blocks, *args)

    expected = run_trials()
    monkeypatch.setattr("marque.learning.examples.MAX_BLOCK_ENTRIES", 100)
    monkeypatch.setattr(trainer, "boost", boost_spy)
    assert_same_rows(run_trials(), expected)
    assert len(max_block_sizes) >= 3 and max(max_block_sizes) < 120


def test_single_example_trains_classifier_without_accuracy_estimate(spark):
    pairs = table(spark, "training_pairs", [(1, "QVEYYY6P1", "Anvo")])
    search = GridSearch(Grid(depth=(2, 1), iterations=(1,)))
    result = NestedCrossValidation(pairs, "model", ["pair_id"], StratifiedFolds(2)).run(
        search
    )
    assert [(fold.valid_rows, fold.accuracy) for fold in result.folds.values()] == [
        (1, None),
        (0, None),
    ]
    assert result.held_out_predictions().first().prediction is None
    assert result.classifier.predict(pairs).first().prediction == "Anvo"


def test_out_of_fold_predictions_do_not_leak_labels(spark):
    pairs = table(spark, "training_pairs", make_learnable_pairs(200)).withColumn(
        "fold", round_robin_fold("pair_id", 2)
    )
    relabelled = pairs.withColumn(
        "model", F.when(F.col("fold") == 1, "Other").otherwise(F.col("model"))
    )
    before, after = (
        predict_out_of_fold(df, "model", 2, FAST_CANDIDATE).drop("model")
        for df in (pairs, relabelled)
    )
    assert_same_rows(after.filter("fold = 1"), before.filter("fold = 1"))
    assert {row.prediction for row in after.filter("fold = 2").collect()} == {"Other"}


def test_empty_train_or_validation_set_yields_null_metrics_and_predictions(spark):
    pairs = table(spark, "training_pairs", make_learnable_pairs(10)).withColumn(
        "fold", F.lit(1)
    )
    assert_same_rows(
        cross_validate(pairs, "model", 2, [FAST_CANDIDATE]),
        [(*FAST_CANDIDATE, 1, 0, 10, None), (*FAST_CANDIDATE, 2, 10, 0, None)],
    )
    assert_same_rows(
        learning_curve(pairs, "model", F.lit(True), FAST_CANDIDATE),
        [(n, 0, 10, None, None) for n in (1, 2)],
    )
    assert_same_rows(
        predict_out_of_fold(pairs, "model", 2, FAST_CANDIDATE).select("prediction"),
        [(None,)] * 10,
    )


def fake_accuracy(candidate):
    return (
        (candidate.vectorizer == "TF-IDF") / 4
        + candidate.depth / 20
        + candidate.learning_rate / 2
    )


def run_search(search):
    scores = {}
    while proposals := search.propose(scores):
        assert not scores.keys() & proposals
        scores |= {candidate: fake_accuracy(candidate) for candidate in proposals}
    return scores


def test_grid_search_evaluates_each_combination_once():
    scores = run_search(
        GridSearch(Grid(learning_rate=(0.15, 0.1, 0.15), depth=(10, 8)))
    )
    assert [candidate[1:3] for candidate in scores] == [
        (0.1, 8),
        (0.1, 10),
        (0.15, 8),
        (0.15, 10),
    ]


def test_adaptive_search_respects_trial_budget_and_grid():
    search = AdaptiveSearch(WIDE_GRID, trials=10, batch_size=4)
    assert len(run_search(search)) == 10
    assert run_search(search) == run_search(search)
    assert run_search(AdaptiveSearch(Grid(depth=(1, 2)))).keys() == set(
        Grid(depth=(1, 2)).candidates()
    )


def test_adaptive_search_improves_over_trials():
    runs = [
        list(run_search(AdaptiveSearch(WIDE_GRID, trials=12, seed=seed)).values())
        for seed in range(30)
    ]
    first_batch_mean, last_batch_mean = (
        fmean(fmean(run[batch]) for run in runs) for batch in (slice(3), slice(9, None))
    )
    assert last_batch_mean > first_batch_mean + 0.15
