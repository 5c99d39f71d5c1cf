"""Standard k-fold cross-validation using existing fold assignments in the ``fold`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.learning.candidates import Candidate
from marque.learning.examples import FULL_SPLIT, Examples, to_examples
from marque.learning.trainer import Fit, fit_classifier, train
from marque.schemas import CANDIDATE_SCHEMA
from marque.sources.tables import create_local_dataframe

_SPLIT_SIZES_SCHEMA = "train_rows bigint, valid_rows bigint"


def _build_fold_splits(df: DataFrame, label: str, n_splits: int) -> DataFrame:
    """Build one split per fold, named by fold number, with that fold's rows held out."""
    replicated_df = df.withColumn(
        "_split", F.explode(F.sequence(F.lit(1), F.lit(n_splits)))
    )
    return to_examples(
        replicated_df, label, F.col("_split"), F.col("fold") == F.col("_split")
    )


def cross_validate(
    df: DataFrame, label: str, n_splits: int, candidates: Sequence[Candidate]
) -> DataFrame:
    """Return each candidate's accuracy on each fold after training on the remaining folds."""
    examples = Examples(_build_fold_splits(df, label, n_splits))
    fits = [
        Fit(str(fold), candidate)
        for fold in range(1, n_splits + 1)
        for candidate in candidates
    ]
    scores = []
    for fit, outcome in train(examples, fits).items():
        stats = examples.split(fit.split)
        scores.append(
            (
                *fit.candidate,
                int(fit.split),
                stats.train_rows,
                stats.valid_rows,
                outcome.accuracy,
            )
        )
    return create_local_dataframe(
        df.sparkSession,
        scores,
        f"{CANDIDATE_SCHEMA}, fold int, {_SPLIT_SIZES_SCHEMA}, accuracy double",
    )


def predict_out_of_fold(
    df: DataFrame, label: str, n_splits: int, candidate: Candidate = Candidate()
) -> DataFrame:
    """Add a ``prediction`` to each row from a classifier trained on the other folds."""
    examples = Examples(_build_fold_splits(df, label, n_splits).filter("NOT held_out"))
    return fit_classifier(examples, candidate).predict(df, split=F.col("fold"))


def learning_curve(
    df: DataFrame, label: str, held_out: Column, candidate: Candidate = Candidate()
) -> DataFrame:
    """Return the accuracy on the training and ``held_out`` rows after each boosting iteration."""
    examples = Examples(to_examples(df, label, held_out=held_out))
    (outcome,) = train(examples, [Fit(FULL_SPLIT, candidate)], both_sides=True).values()
    stats = examples.split(FULL_SPLIT)
    points = [
        (iteration, stats.train_rows, stats.valid_rows, *accuracies)
        for iteration, accuracies in enumerate(
            zip(outcome.train_curve, outcome.valid_curve), 1
        )
    ]
    schema = f"iteration int, {_SPLIT_SIZES_SCHEMA}, train_accuracy double, valid_accuracy double"
    return create_local_dataframe(df.sparkSession, points, schema)
