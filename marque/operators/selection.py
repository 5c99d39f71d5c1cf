"""Select hyperparameter candidates and summarize training runs from logged cross-validation scores.

The training job uses the same selection rules, so reports built from the run log match what was trained.
Ties are always broken by the lowest vectorizer, then learning rate, depth and number of iterations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marque.functions.aggregates import most_frequent
from marque.plans.joins import build_key_filter, with_group_aggregates
from marque.plans.staging import materialize, get_shuffle_partitions
from marque.schemas import CANDIDATE_COLUMNS

RUNNING = "running"
FINISHED = "finished"
FAILED = "failed"
KILLED = "killed"

# Means within this tolerance are tied: they differ only because of floating-point summation order.
TIE_TOLERANCE = 1e-9

_FIT_COLUMNS = ["run_id", "outer_fold", "inner_fold", *CANDIDATE_COLUMNS]


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter(F.col("accuracy").between(0, 1))


def _is_best(best_accuracy: Column) -> Column:
    return best_accuracy - F.col("mean_accuracy") <= TIE_TOLERANCE


def compute_candidate_means(inner_scores: DataFrame) -> DataFrame:
    """Compute each candidate's mean accuracy per run and outer fold, ignoring duplicate score rows."""
    return (
        _filter_valid_scores(inner_scores)
        .distinct()
        .groupBy("run_id", "outer_fold", *CANDIDATE_COLUMNS)
        .agg(F.count("*").alias("scores"), F.avg("accuracy").alias("mean_accuracy"))
    )


def select_best_candidates(inner_scores: DataFrame) -> DataFrame:
    """Select the candidate with the highest mean accuracy per run and outer fold, with the number ``tied`` for best."""
    fold_keys = ["run_id", "outer_fold"]
    # Window partitions stay small: a fold has one mean per grid candidate, however many scores were logged.
    return (
        compute_candidate_means(inner_scores)
        .withColumn(
            "is_best",
            _is_best(F.max("mean_accuracy").over(Window.partitionBy(*fold_keys))),
        )
        .filter("is_best")
        .groupBy(*fold_keys)
        .agg(
            F.min(F.struct(*CANDIDATE_COLUMNS, "mean_accuracy")).alias("best"),
            F.count("*").alias("tied"),
        )
        .select(*fold_keys, "best.*", "tied")
    )


def select_candidate_by_vote(best_candidates: DataFrame) -> DataFrame:
    """Select the candidate that won the most outer folds per run, with its ``votes`` and the number of ``folds``."""
    fold_count = (
        F.size(F.array_distinct(F.flatten(F.collect_set("won"))))
        .cast("bigint")
        .alias("folds")
    )
    return (
        best_candidates.groupBy("run_id", *CANDIDATE_COLUMNS)
        .agg(F.collect_set("outer_fold").alias("won"))
        .withColumn("votes", F.size("won").cast("bigint"))
        .groupBy("run_id")
        .agg(
            most_frequent(F.struct(*CANDIDATE_COLUMNS), "votes").alias("best"),
            F.max("votes").alias("votes"),
            fold_count,
        )
        .select("run_id", "best.*", "votes", "folds")
    )


def estimate_accuracy(outer_scores: DataFrame) -> DataFrame:
    """Estimate each run's accuracy on unseen data: the mean and population standard deviation over its outer folds."""
    stddev = F.when(F.min("accuracy") == F.max("accuracy"), 0.0).otherwise(
        F.stddev_pop("accuracy")
    )
    return (
        _filter_valid_scores(outer_scores)
        .distinct()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("scores"),
            F.avg("accuracy").alias("mean_accuracy"),
            stddev.alias("std_accuracy"),
        )
    )


def rank_runs(outer_scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return accuracy estimates, with ``is_best`` flagging the top runs for each experiment and label."""
    group_cols = ["experiment", "label_name"]
    estimates = materialize(
        runs.select("run_id", *group_cols).join(
            estimate_accuracy(outer_scores), "run_id"
        )
    )
    with_group_max = with_group_aggregates(
        estimates, group_cols, [F.max("mean_accuracy").alias("top")], salt_by=["run_id"]
    )
    return with_group_max.withColumn("is_best", _is_best(F.col("top"))).drop("top")


def latest_runs(
    runs: DataFrame, group_cols: tuple[str, ...] = ("experiment", "label_name")
) -> DataFrame:
    """Return each group's latest run and latest finished run by start time, breaking ties by highest run ID."""
    run = F.struct("started_at", "run_id", "status")
    return runs.groupBy(*group_cols).agg(
        F.count("*").alias("runs"),
        F.max(run)["run_id"].alias("latest_run_id"),
        F.max(run)["status"].alias("latest_status"),
        F.max(F.when(F.col("status") == FINISHED, run))["run_id"].alias(
            "latest_finished_run_id"
        ),
    )


def expand_planned_fits(runs: DataFrame) -> DataFrame:
    """Expand each run into its inner fits: one row per combination of outer fold, inner fold and grid candidate."""
    folds = F.sequence(F.lit(1), "n_splits")
    dimensions = {"outer_fold": folds, "inner_fold": folds}
    dimensions |= {
        column: F.array_distinct(F.array_compact(F.col("grid")[column]))
        for column in CANDIDATE_COLUMNS
    }
    fits = runs.filter(F.col("n_splits") >= 1).select(
        "run_id", *(values.alias(c) for c, values in dimensions.items())
    )
    for column in dimensions:
        fits = fits.withColumn(column, F.explode(column))
        if column == "inner_fold":
            # Repartition by fold to spread a single run's grid expansion across many tasks.
            fits = fits.repartition(
                get_shuffle_partitions(runs.sparkSession),
                "run_id",
                "outer_fold",
                "inner_fold",
            )
    return fits


def find_pending_fits(runs: DataFrame, inner_scores: DataFrame) -> DataFrame:
    """Return the inner fits of unfinished runs that have no valid score yet.

    Uses a union and aggregation instead of a join, so a fit's duplicate scores are combined before the shuffle.
    """
    unfinished_runs = runs.filter(F.col("status") != FINISHED)
    planned_fits = expand_planned_fits(unfinished_runs).withColumn("done", F.lit(False))
    filter_unfinished = build_key_filter(unfinished_runs.select("run_id"))
    scored_fits = filter_unfinished(_filter_valid_scores(inner_scores)).select(
        *_FIT_COLUMNS, F.lit(True).alias("done")
    )
    fits = (
        planned_fits.unionByName(scored_fits)
        .groupBy(*_FIT_COLUMNS)
        .agg(F.bool_or("done").alias("done"))
    )
    return fits.filter(~F.col("done")).drop("done")
