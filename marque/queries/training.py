"""Queries that train classifiers and evaluate them on held-out data."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.jobs import preparation, training
from marque.learning import validation
from marque.learning.candidates import AdaptiveSearch, Candidate, Grid, GridSearch
from marque.learning.vectorizers import VECTORIZERS
from marque.operators.folds import StratifiedFolds, round_robin_fold
from marque.queries.common import new_workspace
from marque.sources.tables import read_table, create_local_dataframe

FULL_GRID = Grid(
    ("Bigrams", "Hash vectorizer", "TF-IDF"), learning_rate=(0.1, 0.15), depth=(8, 10)
)
WIDE_GRID = Grid(
    tuple(VECTORIZERS),
    (0.03, 0.05, 0.1, 0.15, 0.25, 0.4),
    depth=(2, 4, 6, 8, 10),
    iterations=(4, 7, 10),
)


def _run_training_job(
    spark: SparkSession, sf_dir: str, *plan_args: GridSearch | StratifiedFolds
) -> training.TrainedRun:
    pairs = read_table(spark, sf_dir, "training_pairs")
    return training.optimize_train_model(
        new_workspace(spark), pairs, ["pair_id"], plan=training.TrainingPlan(*plan_args)
    )


def _accuracy_columns(run: training.TrainedRun) -> dict[str, Column]:
    return {
        name: F.lit(getattr(run, name)).cast("double")
        for name in ("mean_accuracy", "std_accuracy")
    }


def _read_two_fold_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "training_pairs").withColumn(
        "fold", round_robin_fold("pair_id", 2)
    )


def optimize_train_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the training job with default settings. Return outer-fold scores with their mean and standard deviation."""
    run = _run_training_job(spark, sf_dir, GridSearch())
    return run.result.outer_scores().withColumns(_accuracy_columns(run))


def grouped_nested_cv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the training job with folds grouped by VIN, so accuracy is measured on unseen VINs.

    Return each pair with its fold assignments, held-out prediction, outer-fold accuracy and overall accuracy.
    """
    run = _run_training_job(
        spark, sf_dir, GridSearch(), StratifiedFolds(n_splits=2, group="vin")
    )
    accuracies = F.array(
        *(F.lit(fold.accuracy).cast("double") for fold in run.result.folds.values())
    )
    return (
        run.result.held_out_predictions()
        .select(
            "pair_id",
            "vin",
            "model",
            F.col("fold").alias("outer_fold"),
            F.array_max("inner_folds").alias("inner_fold"),
            "prediction",
            F.element_at(accuracies, F.col("fold")).alias("accuracy"),
        )
        .withColumns(_accuracy_columns(run))
    )


def nested_cv_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a grid search over 12 candidates. Return their scores per outer fold and the selected candidate."""
    return (
        _run_training_job(spark, sf_dir, GridSearch(FULL_GRID))
        .result.trials()
        .drop("trial")
    )


def adaptive_parameter_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the training job on 9 of 360 candidates per outer fold, choosing each batch based on earlier scores.

    Return the trials in order, with each fold's best candidate, its held-out accuracy, and the selected candidate.
    """
    return _run_training_job(spark, sf_dir, AdaptiveSearch(WIDE_GRID)).result.trials()


def out_of_fold_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each pair with a classifier trained on the other fold, to find errors and suspect labels."""
    predictions = validation.predict_out_of_fold(
        _read_two_fold_pairs(spark, sf_dir), "model", 2
    )
    return predictions.select("pair_id", "fold", "model", "prediction")


def cross_validate_vectorizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare all vectorizers on the same two folds with the same tree hyperparameters."""
    scores = validation.cross_validate(
        _read_two_fold_pairs(spark, sf_dir),
        "model",
        2,
        [Candidate(name) for name in VECTORIZERS],
    )
    return scores.select("vectorizer", "fold", "train_rows", "valid_rows", "accuracy")


def accuracy_by_iteration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy after each boosting iteration on the training set and a 20% holdout set."""
    return validation.learning_curve(
        read_table(spark, sf_dir, "training_pairs"),
        "model",
        round_robin_fold("pair_id") == 1,
    )


def train_year_body_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the year and body classifiers concurrently. Return each example with its held-out prediction."""
    runs = training.train_labels(
        new_workspace(spark), read_table(spark, sf_dir, "vin_records"), ["year", "body"]
    )
    predictions = (
        run.result.held_out_predictions().select(
            F.lit(label), "vin", F.col(label).cast("string"), "fold", "prediction"
        )
        for label, run in runs.items()
    )
    empty_df = create_local_dataframe(
        spark,
        [],
        "label_name string, vin string, label_value string, fold int, prediction string",
    )
    return reduce(DataFrame.union, predictions, empty_df)


def prepare_and_train_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate, prepare and train on model, year and body in one job. Return scores per class and outer fold."""
    workspace = new_workspace(spark)
    label_mappings = read_table(spark, sf_dir, "label_mappings")
    mappings_by_label = {"model": label_mappings, "year": None, "body": label_mappings}
    preparation.validate_data(
        workspace, read_table(spark, sf_dir, "vin_records"), list(mappings_by_label)
    )
    scores = (
        run.result.scores_by_class(label).select(
            F.lit(label), "*", _accuracy_columns(run)["mean_accuracy"]
        )
        for label, run in training.prepare_and_train(
            workspace, mappings_by_label
        ).items()
    )
    metrics_schema = (
        "pairs bigint, valid_rows bigint, correct_rows bigint, mean_accuracy double"
    )
    empty_df = create_local_dataframe(
        spark,
        [],
        f"label_name string, label_value string, outer_fold int, {metrics_schema}",
    )
    return reduce(DataFrame.union, scores, empty_df)
