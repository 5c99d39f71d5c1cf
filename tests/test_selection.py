"""Test candidate selection, voting, and accuracy estimation on hand-verifiable scores."""

from marque.operators.selection import (
    estimate_accuracy,
    select_best_candidates,
    select_candidate_by_vote,
)
from tests.support import assert_same_rows, table

SHALLOW = ("Bigrams", 0.1, 8, 10)
DEEP = ("Bigrams", 0.1, 10, 10)


def test_ties_are_broken_by_numerically_lowest_hyperparameters(spark):
    accuracies = {
        (1, SHALLOW): (0.1, 0.7),
        (1, DEEP): (0.4, 0.4),
        (2, SHALLOW): (0.4, 0.4),
        (2, DEEP): (0.9, 0.7),
    }
    scores = [
        ("run", outer, inner, *candidate, accuracy)
        for (outer, candidate), inner_accuracies in accuracies.items()
        for inner, accuracy in enumerate(inner_accuracies, 1)
    ]
    best_candidates = select_best_candidates(table(spark, "inner_scores", scores))
    assert_same_rows(
        best_candidates, [("run", 1, *SHALLOW, 0.4, 2), ("run", 2, *DEEP, 0.8, 1)]
    )
    assert_same_rows(
        select_candidate_by_vote(best_candidates), [("run", *SHALLOW, 1, 2)]
    )


def test_duplicate_fold_scores_count_as_one_vote(spark):
    scores = [("run", 1, *SHALLOW, 0.9)] * 3 + [
        ("run", 2, *DEEP, 0.1),
        ("run", 3, *DEEP, None),
    ]
    assert_same_rows(
        select_candidate_by_vote(table(spark, "outer_scores", scores)),
        [("run", *DEEP, 2, 3)],
    )


def test_std_accuracy_is_population_stddev_and_exactly_zero_for_equal_scores(spark):
    scores = [
        ("spread", 1, *DEEP, 0.6),
        ("spread", 2, *DEEP, 0.8),
        *(("flat", fold, *DEEP, 0.1) for fold in range(7)),
    ]
    estimates = estimate_accuracy(table(spark, "outer_scores", scores))
    assert_same_rows(estimates, [("spread", 2, 0.7, 0.1), ("flat", 7, 0.1, 0.0)])
    assert estimates.filter("std_accuracy = 0").count() == 1
