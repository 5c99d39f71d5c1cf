"""Five-fold cross-validation splits of the training pairs, and a leakage report for row-level splits."""

from pyspark.sql import DataFrame, SparkSession

from marque.operators import folds
from marque.sources.tables import read_table


def _read_labelled_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "training_pairs").select("pair_id", "model")


def class_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the classes shared by all folds with their sizes, flagging those too small to stratify."""
    return folds.list_classes(_read_labelled_ids(spark, sf_dir), "model", "pair_id")


CLASS_LIST_SQL = """
SELECT model, CAST(row_number() OVER (ORDER BY min(pair_id)) - 1 AS INTEGER) AS class_index, count(*) AS pairs,
    count(*) / (SELECT count(*) FROM training_pairs) AS share, count(*) < 5 AS too_small
FROM training_pairs GROUP BY model
"""


def stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign folds stratified by model, using a deterministic shuffle."""
    pairs = _read_labelled_ids(spark, sf_dir)
    splitter = folds.StratifiedFolds()
    splitter.warn_of_small_classes(pairs, "model")
    return splitter.assign(pairs, "model", ["pair_id"])


def stratified_folds_unshuffled(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign stratified folds without shuffling, preserving row order within each model."""
    return folds.StratifiedFolds(shuffle=False).assign(
        _read_labelled_ids(spark, sf_dir), "model", ["pair_id"]
    )


STRATIFIED_FOLDS_UNSHUFFLED_SQL = """
WITH ranked AS (
    SELECT pair_id, model, min(pair_id) OVER (PARTITION BY model) AS first_id,
        row_number() OVER (PARTITION BY model ORDER BY pair_id) AS place
    FROM training_pairs),
dealt AS (SELECT model, (row_number() OVER (ORDER BY first_id, pair_id) - 1) % 5 + 1 AS fold FROM ranked),
seats AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY fold) AS place FROM dealt)
SELECT pair_id, model, CAST(fold AS INTEGER) AS fold FROM ranked JOIN seats USING (model, place)
"""


def nested_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return 5x5 nested cross-validation splits. Inner folds contain only outer training rows."""
    nested = folds.StratifiedFolds().assign(
        _read_labelled_ids(spark, sf_dir), "model", ["pair_id"], nested=True
    )
    return folds.explode_nested_folds(nested).select(
        "pair_id", "outer_fold", "model", "role", "inner_fold"
    )


def grouped_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign stratified folds grouped by VIN, so that no VIN appears in both training and validation."""
    return folds.StratifiedFolds(group="vin").assign(
        read_table(spark, sf_dir, "training_pairs"), "model", ["pair_id"]
    )


def approx_stratified_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign approximately stratified folds by hash, so that existing rows keep their fold as the table grows."""
    return folds.assign_hash_folds(_read_labelled_ids(spark, sf_dir), ["pair_id"])


def fold_leakage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the validation rows of a row-level split that were seen in training. Such leakage inflates accuracy."""
    return folds.measure_fold_leakage(
        read_table(spark, sf_dir, "training_pairs").withColumn(
            "fold", folds.round_robin_fold("pair_id")
        )
    )


FOLD_LEAKAGE_SQL = """
WITH pairs AS (
    SELECT *, CAST((pair_id % 5 + 5) % 5 + 1 AS INTEGER) AS fold, lower(substr(vin, 4, 7)) AS section
    FROM training_pairs),
spread AS (
    SELECT fold, count(DISTINCT fold) OVER (PARTITION BY vin) AS vin_folds,
        count(DISTINCT fold) OVER (PARTITION BY section) AS section_folds,
        count(DISTINCT fold) OVER (PARTITION BY model) AS model_folds
    FROM pairs)
SELECT fold, count(*) AS valid_rows, count(*) FILTER (vin_folds > 1) AS seen_vin,
    count(*) FILTER (section_folds > 1) AS seen_section, count(*) FILTER (model_folds = 1) AS unseen_model
FROM spread GROUP BY fold
"""
