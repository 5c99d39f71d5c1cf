"""Train candidates on example splits in batches."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.learning import forests
from marque.learning.boosting import LAYERS_PER_CHECKPOINT, Model, boost
from marque.learning.candidates import Candidate
from marque.learning.classifier import Classifier
from marque.learning.examples import Examples
from marque.learning.forests import TREE_OVERHEAD_LEAVES, TREES_SCHEMA, ForestBuilder
from marque.operators.folds import SEED
from marque.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)


class Fit(NamedTuple):
    """A candidate to train on a split. Most fits are only evaluated; set ``keep`` to also build the classifier."""

    split: str
    candidate: Candidate
    keep: bool = False


class Outcome(NamedTuple):
    """A fit's per-iteration accuracy and, if requested, its classifier.

    Accuracies are ``None`` if they were not evaluated or if the training or validation set is empty.
    """

    train_curve: list[float | None]
    valid_curve: list[float | None]
    classifier: Classifier | None

    @property
    def accuracy(self) -> float | None:
        """Validation accuracy after the final iteration."""
        return self.valid_curve[-1]


class _SharedModel(NamedTuple):
    """A model shared by fits that differ only in iteration count, since shorter runs are prefixes of the longest."""

    split: str
    model: Model
    fits: list[Fit]

    @property
    def is_kept(self) -> bool:
        return any(fit.keep for fit in self.fits)


def fit_classifier(
    examples: Examples, candidate: Candidate = Candidate(), seed: int = SEED
) -> Classifier:
    """Fit a candidate on every split and return one classifier with a forest for each split that has training rows."""
    outcomes = train(
        examples, [Fit(split, candidate, keep=True) for split in examples.splits], seed
    )
    classifiers = [outcome.classifier for outcome in outcomes.values()]
    trees_df = reduce(
        DataFrame.union,
        (clf.trees for clf in classifiers),
        create_local_dataframe(examples.spark, [], TREES_SCHEMA),
    )
    return Classifier(
        candidate,
        examples.vocabulary(candidate.vectorizer),
        trees_df,
        sum(clf.size for clf in classifiers),
    )


def train(
    examples: Examples, fits: Iterable[Fit], seed: int = SEED, both_sides: bool = False
) -> dict[Fit, Outcome]:
    """Train all fits and evaluate each on its validation rows, and also its training rows if ``both_sides`` is set."""
    return {
        fit: outcome
        for batch in train_in_batches(examples, fits, seed, both_sides)
        for fit, outcome in batch.items()
    }


def train_in_batches(
    examples: Examples, fits: Iterable[Fit], seed: int = SEED, both_sides: bool = False
) -> Iterator[dict[Fit, Outcome]]:
    """Like ``train``, but yield outcomes as each batch completes.

    A batch contains as many models as fit within the broadcast limit, and always at least one.
    """
    models = _group_fits_by_model(examples, fits)
    batch = []
    batch_leaves = 0
    max_buffered_leaves = forests.LEAVES_AT_ONCE // max(
        sum(shared.is_kept for shared in models), 1
    )
    for shared in models:
        model_leaves = _estimate_broadcast_leaves(examples, shared)
        if batch and batch_leaves + model_leaves > forests.LEAVES_AT_ONCE:
            yield _train_batch(examples, batch, seed, both_sides, max_buffered_leaves)
            batch, batch_leaves = [], 0
        batch.append(shared)
        batch_leaves += model_leaves
    if batch:
        yield _train_batch(examples, batch, seed, both_sides, max_buffered_leaves)


def _group_fits_by_model(examples: Examples, fits: Iterable[Fit]) -> list[_SharedModel]:
    groups = defaultdict(list)
    for fit in sorted(set(fits)):
        fit.candidate.check()
        groups[fit.split, fit.candidate._replace(iterations=0)].append(fit)
    shared_models = []
    for (split, _), group in groups.items():
        longest_candidate = group[-1].candidate
        num_classes = examples.split(split).classes
        shared_models.append(
            _SharedModel(split, Model(longest_candidate, num_classes), group)
        )
    return shared_models


def _estimate_broadcast_leaves(examples: Examples, shared: _SharedModel) -> int:
    """Return an upper bound on the size, in leaves, of the layers a model accumulates between checkpoints."""
    model = shared.model
    candidate = shared.model.candidate
    leaves_per_tree = min(
        1 << candidate.depth, examples.split(shared.split).distinct_train_rows
    )
    return (
        min(candidate.iterations, LAYERS_PER_CHECKPOINT)
        * model.classes
        * (TREE_OVERHEAD_LEAVES + leaves_per_tree)
    )


def _train_batch(
    examples: Examples,
    batch: Sequence[_SharedModel],
    seed: int,
    both_sides: bool,
    max_buffered_leaves: int,
) -> dict[Fit, Outcome]:
    labels = examples.labels({shared.split for shared in batch})
    for shared in batch:
        if shared.is_kept:
            shared.model.forest = ForestBuilder(
                examples.spark, shared.split, labels[shared.split], max_buffered_leaves
            )
    trainable = [shared for shared in batch if shared.model.classes]
    if trainable:
        logger.info("Training %d models side by side", len(trainable))
        blocks_df = examples.blocks(
            [(shared.split, shared.model.candidate.vectorizer) for shared in trainable],
            labels,
        )
        held_out_flags = (True, False) if both_sides else (True,)
        has_validation_rows = any(
            examples.split(shared.split).valid_rows for shared in trainable
        )
        boost(
            blocks_df,
            [shared.model for shared in trainable],
            seed,
            held_out_flags if has_validation_rows else (),
        )
    return {
        fit: _build_outcome(examples, fit, shared.model)
        for shared in batch
        for fit in shared.fits
    }


def _build_outcome(examples: Examples, fit: Fit, model: Model) -> Outcome:
    stats = examples.split(fit.split)
    iterations = fit.candidate.iterations

    def get_accuracy_curve(held_out: bool, num_rows: int) -> list[float | None]:
        if not stats.valid_rows or (held_out, 1) not in model.correct:
            return [None] * iterations
        return [
            model.correct[held_out, iteration] / num_rows
            for iteration in range(1, iterations + 1)
        ]

    classifier = None
    if fit.keep:
        trees_df = model.forest.table().filter(F.col("iteration") <= iterations)
        classifier = Classifier(
            fit.candidate,
            examples.vocabulary(fit.candidate.vectorizer),
            trees_df,
            model.forest.size,
        )
    return Outcome(
        get_accuracy_curve(False, stats.train_rows),
        get_accuracy_curve(True, stats.valid_rows),
        classifier,
    )
