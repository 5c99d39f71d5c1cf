"""Stratified nested cross-validation: tune on inner folds, evaluate on outer folds, and select by plurality vote.

Tuning hyperparameters on the evaluation rows would bias the score upward. Each outer fold therefore runs its own
search on inner folds of its training rows, and only its best candidate is evaluated on the held-out rows.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from statistics import fmean, multimode
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.functions.vins import section
from marque.learning.candidates import Candidate, GridSearch
from marque.learning.classifier import Classifier
from marque.learning.examples import FULL_SPLIT, Examples
from marque.learning.trainer import Fit, Outcome, train_in_batches
from marque.operators.folds import StratifiedFolds
from marque.operators.selection import TIE_TOLERANCE
from marque.schemas import CANDIDATE_SCHEMA
from marque.sources.tables import create_local_dataframe


class InnerFit(NamedTuple):
    """A candidate to evaluate on one inner fold of an outer fold."""

    outer_fold: int
    inner_fold: int
    candidate: Candidate


InnerScores = dict[InnerFit, float | None]

# Mean inner-fold accuracy of each candidate tried in an outer fold, in trial order.
Trials = dict[Candidate, float | None]


def build_inner_score_table(spark: SparkSession, scores: InnerScores) -> DataFrame:
    """Return a DataFrame of accuracies with one row per inner fit."""
    rows = [
        (fit.outer_fold, fit.inner_fold, *fit.candidate, accuracy)
        for fit, accuracy in scores.items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        f"outer_fold int, inner_fold int, {CANDIDATE_SCHEMA}, accuracy double",
    )


@dataclass(frozen=True)
class OuterFold:
    """An outer fold's trials, its best classifier, and that classifier's accuracy on the held-out rows."""

    trials: Trials
    winner: Classifier
    valid_rows: int
    accuracy: float | None


@dataclass(frozen=True)
class NestedResult:
    """The examples with ``fold`` and ``inner_folds``, per-fold results, and the final classifier fitted on all rows."""

    rows: DataFrame
    folds: dict[int, OuterFold]
    classifier: Classifier

    def outer_scores(self) -> DataFrame:
        """Return one row per outer fold with its best candidate and held-out accuracy."""
        rows = [
            (fold_id, *fold.winner.candidate, fold.valid_rows, fold.accuracy)
            for fold_id, fold in self.folds.items()
        ]
        schema = (
            f"outer_fold int, {CANDIDATE_SCHEMA}, valid_rows bigint, accuracy double"
        )
        return create_local_dataframe(self.rows.sparkSession, rows, schema)

    def trials(self) -> DataFrame:
        """Return one row per outer fold and trial, flagging the fold's best candidate and the final selection."""
        rows = []
        for fold_id, fold in self.folds.items():
            for trial, (candidate, mean) in enumerate(fold.trials.items(), 1):
                is_best = candidate == fold.winner.candidate
                is_selected = candidate == self.classifier.candidate
                rows.append(
                    (
                        fold_id,
                        trial,
                        *candidate,
                        mean,
                        is_best,
                        fold.accuracy if is_best else None,
                        is_selected,
                    )
                )
        result_fields = "inner_accuracy double, winner boolean, outer_accuracy double, chosen boolean"
        return create_local_dataframe(
            self.rows.sparkSession,
            rows,
            f"outer_fold int, trial int, {CANDIDATE_SCHEMA}, {result_fields}",
        )

    def held_out_predictions(self, key: str = "vin") -> DataFrame:
        """Return every example with an out-of-fold ``prediction`` from its outer fold's best classifier."""
        fold_predictions = (
            fold.winner.predict(
                self.rows.filter(F.col("fold") == fold_id), key, F.col("fold")
            )
            for fold_id, fold in self.folds.items()
        )
        return reduce(DataFrame.union, fold_predictions)

    def scores_by_class(self, label: str, key: str = "vin") -> DataFrame:
        """Return held-out and correct row counts per class and outer fold, with the class total as ``pairs``."""
        label_value = F.col(label).cast("string")
        fold = F.col("fold")
        fold_counts = (
            F.struct(
                F.lit(fold_id).alias("outer_fold"),
                F.count("*").alias("pairs"),
                F.count_if(fold == fold_id).alias("valid_rows"),
                F.count_if(
                    (fold == fold_id) & (F.col("prediction") == label_value)
                ).alias("correct_rows"),
            )
            for fold_id in self.folds
        )
        return (
            self.held_out_predictions(key)
            .groupBy(label_value.alias("label_value"))
            .agg(F.inline(F.array(*fold_counts)))
        )


def build_nested_examples(
    rows: DataFrame, label: str, key: str, folds: StratifiedFolds
) -> DataFrame:
    """Expand rows with ``inner_folds`` into examples for outer splits ``o``, inner splits ``o.i`` and ``FULL_SPLIT``.

    Rows with the same text, label and fold assignments are aggregated before being replicated across splits.
    """

    def build_membership(split: str, held_out: Column) -> Column:
        return F.struct(F.lit(split).alias("split"), held_out.alias("held_out"))

    memberships = [build_membership(FULL_SPLIT, F.lit(False))]
    for outer in folds.numbers:
        inner_fold = F.col("inner_folds")[outer - 1]
        memberships.append(build_membership(str(outer), inner_fold.isNull()))
        # These comparisons are null for the outer fold's held-out rows, which excludes them from its inner splits.
        memberships += [
            build_membership(f"{outer}.{inner}", inner_fold == inner)
            for inner in folds.numbers
        ]
    return (
        rows.groupBy(
            section(key).alias("text"),
            F.col(label).cast("string").alias("label"),
            "inner_folds",
        )
        .agg(F.count("*").alias("weight"))
        .select(F.inline(F.array(*memberships)), "text", "label", "weight")
        .filter(F.col("held_out").isNotNull())
    )


def _select_best_candidate(trials: Trials) -> Candidate:
    """Return the candidate with the highest mean accuracy, breaking ties by ascending sort order.

    All candidates tie if the fold is too small to produce any scores.
    """
    means = {
        candidate: -1.0 if mean is None else mean for candidate, mean in trials.items()
    }
    best_mean = max(means.values())
    return min(
        candidate
        for candidate, mean in means.items()
        if best_mean - mean <= TIE_TOLERANCE
    )


def _select_by_fold_vote(
    trials: Mapping[int, Trials],
) -> tuple[dict[int, Candidate], Candidate]:
    """Return each outer fold's best candidate and the plurality winner, following ``marque.operators.selection``."""
    best_by_fold = {
        outer: _select_best_candidate(fold_trials)
        for outer, fold_trials in trials.items()
    }
    return best_by_fold, min(multimode(best_by_fold.values()))


class NestedCrossValidation:
    """Nested cross-validation over ``rows``. The ``ids`` columns identify each row and determine its folds.

    ``on_scores`` is called as new inner scores become available. Fits already scored in ``known`` are skipped.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: str,
        ids: Sequence[str],
        folds: StratifiedFolds = StratifiedFolds(),
        key: str = "vin",
        known: InnerScores | None = None,
        on_scores: Callable[[InnerScores], None] | None = None,
    ):
        assigned_df = folds.assign(
            rows.dropna(subset=[key, label]), label, ids, nested=True
        )
        folds.warn_of_small_classes(assigned_df, label)
        self._examples = Examples(build_nested_examples(assigned_df, label, key, folds))
        if not self._examples.splits:
            raise ValueError(f"There are no examples of {label} to learn from.")
        self._rows = assigned_df
        self._folds = folds
        self._on_scores = on_scores
        self._scores: InnerScores = dict(known or {})
        self._refits: dict[Fit, Outcome] = {}

    def run(self, search: GridSearch) -> NestedResult:
        """Search all outer folds together, refit each fold's best candidate, and fit the selected one on all rows."""
        candidates = search.grid.candidates()
        if not candidates:
            raise ValueError("The grid offers no candidate.")
        if len(candidates) == 1:
            # A single candidate is always selected, so its refits can run in the same passes as its inner fits.
            refits = self._plan_refits(
                dict.fromkeys(self._folds.numbers, candidates[0]), candidates[0]
            )
            trials = self._search(search, alongside=refits.values())
        else:
            trials = self._search(search)
            refits = self._plan_refits(*_select_by_fold_vote(trials))
            self._train([], refits.values())

        def build_outer_fold(fold_id: int) -> OuterFold:
            outcome = self._refits[refits[str(fold_id)]]
            stats = self._examples.split(str(fold_id))
            return OuterFold(
                trials[fold_id], outcome.classifier, stats.valid_rows, outcome.accuracy
            )

        folds = {fold_id: build_outer_fold(fold_id) for fold_id in self._folds.numbers}
        return NestedResult(
            self._rows, folds, self._refits[refits[FULL_SPLIT]].classifier
        )

    def _search(
        self, search: GridSearch, alongside: Iterable[Fit] = ()
    ) -> dict[int, Trials]:
        """Search each outer fold using only its own trials, since other folds' trials would leak its held-out rows."""
        fold_ids = self._folds.numbers
        trials = defaultdict(dict)
        while proposals := [
            (outer, candidate)
            for outer in fold_ids
            for candidate in search.propose(trials[outer])
        ]:
            fits = [
                InnerFit(outer, inner, candidate)
                for outer, candidate in proposals
                for inner in fold_ids
            ]
            self._train(fits, alongside)
            for outer, candidate in proposals:
                scores = (
                    self._scores[InnerFit(outer, inner, candidate)]
                    for inner in fold_ids
                )
                non_null_scores = [
                    accuracy for accuracy in scores if accuracy is not None
                ]
                # Round so that floating-point error does not break ties between equal means.
                trials[outer][candidate] = (
                    round(fmean(non_null_scores), 12) if non_null_scores else None
                )
        return trials

    @staticmethod
    def _plan_refits(
        best_by_fold: Mapping[int, Candidate], selected: Candidate
    ) -> dict[str, Fit]:
        candidates = {str(outer): best for outer, best in best_by_fold.items()} | {
            FULL_SPLIT: selected
        }
        return {
            split: Fit(split, candidate, keep=True)
            for split, candidate in candidates.items()
        }

    def _train(self, inner_fits: Iterable[InnerFit], refits: Iterable[Fit]) -> None:
        """Train the fits that do not have a result yet."""
        pending_inner_fits = {
            Fit(f"{fit.outer_fold}.{fit.inner_fold}", fit.candidate): fit
            for fit in inner_fits
            if fit not in self._scores
        }
        pending_fits = [
            *pending_inner_fits,
            *(fit for fit in refits if fit not in self._refits),
        ]
        for batch in train_in_batches(self._examples, pending_fits, self._folds.seed):
            self._refits |= {fit: outcome for fit, outcome in batch.items() if fit.keep}
            new_scores = {
                pending_inner_fits[fit]: outcome.accuracy
                for fit, outcome in batch.items()
                if fit in pending_inner_fits
            }
            self._scores |= new_scores
            if new_scores and self._on_scores:
                self._on_scores(new_scores)
