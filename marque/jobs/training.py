"""Training jobs that evaluate, log and save classifiers."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.jobs.preparation import preprocess_labels
from marque.jobs.run_log import RunLog
from marque.jobs.workspace import Workspace
from marque.learning.candidates import Candidate, Grid, GridSearch
from marque.learning.classifier import Classifier
from marque.learning.examples import Examples, to_examples
from marque.learning.nested import (
    InnerFit,
    InnerScores,
    NestedCrossValidation,
    NestedResult,
    build_inner_score_table,
)
from marque.learning.trainer import fit_classifier
from marque.operators.conflicts import get_consensus_labels
from marque.operators.folds import StratifiedFolds
from marque.operators.selection import FINISHED, estimate_accuracy
from marque.plans.staging import materialize
from marque.schemas import CANDIDATE_SCHEMA
from marque.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

EXPERIMENT = "baseline"


@dataclass(frozen=True)
class TrainingPlan:
    """Hyperparameter search, cross-validation folds and experiment name for a run. Defaults to a quick run."""

    search: GridSearch = GridSearch()
    folds: StratifiedFolds = StratifiedFolds(n_splits=2)
    experiment: str = EXPERIMENT


class TrainedRun(NamedTuple):
    """A finished run with its expected accuracy on unseen data."""

    run_id: str
    result: NestedResult
    mean_accuracy: float | None
    std_accuracy: float | None


def optimize_train_model(
    workspace: Workspace,
    examples: DataFrame | None = None,
    id_cols: Sequence[str] = ("vin", "copy"),
    label: str = "model",
    plan: TrainingPlan = TrainingPlan(),
    resume: str | None = None,
) -> TrainedRun:
    """Estimate accuracy by nested cross-validation, select hyperparameters by vote, and train and save the final model.

    ``examples`` defaults to the workspace's training table, and ``id_cols`` must uniquely identify its rows.
    ``resume`` is the ID of an unfinished run on the same examples, whose inner-fold scores the new run reuses.
    """
    run_log = workspace.runs
    examples = workspace.training(label).read() if examples is None else examples
    fingerprint = _compute_fingerprint(
        examples.select("vin", label, F.struct(*id_cols).alias("ids"))
    )
    resumed_scores = (
        _load_resume_scores(run_log, resume, label, plan.folds, fingerprint)
        if resume
        else {}
    )
    with run_log.open(
        plan.experiment, label, plan.search.grid, plan.folds, fingerprint
    ) as run_id:

        def log_scores(scores: InnerScores) -> None:
            run_log.append(
                "inner_scores", run_id, build_inner_score_table(workspace.spark, scores)
            )
            for fit, accuracy in scores.items():
                logger.info(
                    "Outer fold %d, inner fold %d, %s: accuracy %s", *fit, accuracy
                )

        if resumed_scores:
            log_scores(resumed_scores)
        cv = NestedCrossValidation(
            examples,
            label,
            id_cols,
            plan.folds,
            known=resumed_scores,
            on_scores=log_scores,
        )
        result = cv.run(plan.search)
        outer_scores = (
            result.outer_scores().withColumn("run_id", F.lit(run_id)).coalesce(1)
        )
        run_log.append("outer_scores", run_id, outer_scores)
        mean, std = estimate_accuracy(outer_scores).select(
            "mean_accuracy", "std_accuracy"
        ).first() or (None, None)
        _finalize_run(run_log, run_id, result.classifier, mean, std)
    logger.info(
        "Expected accuracy for %s: %s +/- %s with %s",
        label,
        mean,
        std,
        result.classifier.candidate,
    )
    return TrainedRun(run_id, result, mean, std)


def train_labels(
    workspace: Workspace,
    records: DataFrame,
    labels: Sequence[str],
    plan: TrainingPlan = TrainingPlan(),
) -> dict[str, TrainedRun]:
    """Train one model per label in parallel, on the VINs whose records agree on it. Skip labels with no such VINs."""
    consensus_df = materialize(
        get_consensus_labels(records, labels).select("vin", *labels)
    )
    example_counts = consensus_df.agg(
        *(F.count(label).alias(label) for label in labels)
    ).first()
    trainable_labels = [label for label in labels if example_counts[label]]

    def train_label(label: str) -> TrainedRun:
        return optimize_train_model(
            workspace, consensus_df.select("vin", label), ["vin"], label, plan
        )

    return _run_per_label_in_parallel(workspace, train_label, trainable_labels)


def prepare_and_train(
    workspace: Workspace,
    mappings: Mapping[str, DataFrame | None],
    plan: TrainingPlan = TrainingPlan(),
) -> dict[str, TrainedRun]:
    """For each label in ``mappings``, build a training table from its good records, then train and save a model.

    The label's mapping table is applied if provided. A label without examples gets an empty training table and no run.
    """

    def train_label(label: str) -> TrainedRun | None:
        preprocess_labels(workspace, mappings[label], label)
        if workspace.training(label).read().isEmpty():
            return None
        return optimize_train_model(workspace, label=label, plan=plan)

    return {
        label: run
        for label, run in _run_per_label_in_parallel(
            workspace, train_label, list(mappings)
        ).items()
        if run
    }


def _run_per_label_in_parallel(
    workspace: Workspace,
    train_fn: Callable[[str], TrainedRun | None],
    labels: Sequence[str],
) -> dict:
    with ThreadPoolExecutor(max(len(labels), 1)) as pool:
        # Each thread gets its own copy of the caller's job group and tags.
        futures = {
            label: pool.submit(
                inheritable_thread_target(workspace.spark)(train_fn), label
            )
            for label in labels
        }
    return {label: future.result() for label, future in futures.items()}


def train_model(
    workspace: Workspace,
    examples: DataFrame | None = None,
    label: str = "model",
    candidate: Candidate = Candidate(),
    experiment: str = EXPERIMENT,
) -> str:
    """Train and save a model with fixed hyperparameters, and return the run ID."""
    run_log = workspace.runs
    examples = workspace.training(label).read() if examples is None else examples
    with run_log.open(
        experiment, label, Grid(*([value] for value in candidate))
    ) as run_id:
        classifier = fit_classifier(Examples(to_examples(examples, label)), candidate)
        if not classifier.size:
            raise ValueError(f"There are no examples of {label} to learn from.")
        _finalize_run(run_log, run_id, classifier)
    return run_id


def _finalize_run(
    run_log: RunLog,
    run_id: str,
    classifier: Classifier,
    mean: float | None = None,
    std: float | None = None,
) -> None:
    """Log the selected hyperparameters with their expected accuracy, and save the classifier."""
    schema = f"{CANDIDATE_SCHEMA}, mean_accuracy double, std_accuracy double"
    run_log.append(
        "results",
        run_id,
        create_local_dataframe(
            run_log.spark, [(*classifier.candidate, mean, std)], schema
        ),
    )
    run_log.save(run_id, classifier)


def _compute_fingerprint(examples: DataFrame) -> str:
    """Return an order-independent fingerprint made of the row count and a checksum."""
    row_count, checksum = examples.agg(
        F.count("*"), F.sum(F.xxhash64(*examples.columns).cast("decimal(38)"))
    ).first()
    return f"{row_count} rows with checksum {checksum}"


def _load_resume_scores(
    run_log: RunLog, run_id: str, label: str, folds: StratifiedFolds, fingerprint: str
) -> InnerScores:
    """Load a resumable run's scores. Collects one row per completed inner fit, regardless of dataset size."""
    run = run_log.run(run_id)
    if (
        run.status == FINISHED
        or run.label_name != label
        or not run.folds
        or StratifiedFolds(*run.folds) != folds
    ):
        raise ValueError(
            f"Run {run_id} is not an unfinished run for {label} with {folds}."
        )
    if run.examples != fingerprint:
        raise ValueError(
            f"Run {run_id} had other examples: {run.examples}, where there are now {fingerprint}."
        )
    scores = run_log.table("inner_scores", run_id).collect()
    return {
        InnerFit(row.outer_fold, row.inner_fold, Candidate.of(row)): row.accuracy
        for row in scores
    }
