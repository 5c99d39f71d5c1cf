"""Queries over the training run log."""

from pyspark.sql import DataFrame, SparkSession

from marque.operators import selection
from marque.sources.tables import read_table

_CANDIDATE = "vectorizer, learning_rate, depth, iterations"


def candidate_mean_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each candidate's mean inner-fold accuracy per run and outer fold."""
    return selection.compute_candidate_means(read_table(spark, sf_dir, "inner_scores"))


CANDIDATE_MEAN_ACCURACY_SQL = f"""
SELECT run_id, outer_fold, {_CANDIDATE}, count(*) AS scores, avg(accuracy) AS mean_accuracy
FROM (SELECT DISTINCT * FROM inner_scores WHERE accuracy BETWEEN 0 AND 1) GROUP BY ALL
"""


def best_inner_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the candidate with the highest mean inner-fold accuracy per run and outer fold."""
    return selection.select_best_candidates(read_table(spark, sf_dir, "inner_scores"))


BEST_INNER_CANDIDATES_SQL = f"""
WITH leaders AS (
    SELECT * FROM ({CANDIDATE_MEAN_ACCURACY_SQL})
    QUALIFY max(mean_accuracy) OVER (PARTITION BY run_id, outer_fold) - mean_accuracy <= 1e-9)
SELECT run_id, outer_fold, {_CANDIDATE}, mean_accuracy, count(*) OVER (PARTITION BY run_id, outer_fold) AS tied
FROM leaders QUALIFY row_number() OVER (PARTITION BY run_id, outer_fold ORDER BY {_CANDIDATE}) = 1
"""


def vote_best_params(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select each run's final hyperparameters: the candidate chosen in the most outer folds."""
    return selection.select_candidate_by_vote(read_table(spark, sf_dir, "outer_scores"))


VOTE_BEST_PARAMS_SQL = f"""
WITH tally AS (SELECT run_id, {_CANDIDATE}, count(DISTINCT outer_fold) AS votes FROM outer_scores GROUP BY ALL)
SELECT *, (SELECT count(DISTINCT outer_fold) FROM outer_scores WHERE run_id = tally.run_id) AS folds
FROM tally QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY votes DESC, {_CANDIDATE}) = 1
"""


def generalization_estimate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each run's accuracy on unseen data and flag the best runs per experiment and label."""
    return selection.rank_runs(
        read_table(spark, sf_dir, "outer_scores"),
        read_table(spark, sf_dir, "training_runs"),
    )


GENERALIZATION_ESTIMATE_SQL = """
WITH estimates AS (
    SELECT run_id, experiment, label_name, count(*) AS scores, avg(accuracy) AS mean_accuracy,
        stddev_pop(accuracy) AS std_accuracy
    FROM (SELECT DISTINCT * FROM outer_scores WHERE accuracy BETWEEN 0 AND 1) JOIN training_runs USING (run_id)
    GROUP BY ALL)
SELECT *, max(mean_accuracy) OVER (PARTITION BY experiment, label_name) - mean_accuracy <= 1e-9 AS is_best
FROM estimates
"""


def pending_cv_fits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the inner-fold fits that each unfinished run would still need after a restart."""
    return selection.find_pending_fits(
        read_table(spark, sf_dir, "training_runs"),
        read_table(spark, sf_dir, "inner_scores"),
    )


PENDING_CV_FITS_SQL = f"""
SELECT run_id, CAST(outer_fold AS INTEGER) AS outer_fold, CAST(inner_fold AS INTEGER) AS inner_fold, {_CANDIDATE}
FROM training_runs, unnest(range(1, n_splits + 1)) AS o(outer_fold), unnest(range(1, n_splits + 1)) AS i(inner_fold),
    unnest(grid.vectorizer) AS v(vectorizer), unnest(grid.learning_rate) AS l(learning_rate),
    unnest(grid.depth) AS d(depth), unnest(grid.iterations) AS n(iterations)
WHERE status <> 'finished' AND vectorizer IS NOT NULL AND learning_rate IS NOT NULL AND depth IS NOT NULL
    AND iterations IS NOT NULL
EXCEPT
SELECT run_id, outer_fold, inner_fold, {_CANDIDATE} FROM inner_scores WHERE accuracy BETWEEN 0 AND 1
"""


def latest_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest run and the latest finished (loadable) run per experiment and label."""
    return selection.latest_runs(read_table(spark, sf_dir, "training_runs"))


LATEST_RUNS_SQL = """
SELECT experiment, label_name, count(*) AS runs, last(run_id ORDER BY started_at, run_id) AS latest_run_id,
    last(status ORDER BY started_at, run_id) AS latest_status,
    last(run_id ORDER BY started_at, run_id) FILTER (status = 'finished') AS latest_finished_run_id
FROM training_runs GROUP BY ALL
"""
