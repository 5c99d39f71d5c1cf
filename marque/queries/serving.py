"""Queries that score VINs and requests and evaluate served predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.jobs import scoring, workflow
from marque.jobs.training import train_model
from marque.jobs.workspace import Workspace
from marque.learning import reports
from marque.operators import monitoring
from marque.operators.conflicts import get_unambiguous_keys
from marque.operators.mapping import map_labels
from marque.queries.common import MAPPED_RECORDS, new_workspace, trainable_vins_sql
from marque.sources.tables import read_table, stream_table
from marque.streaming.scoring import start_scoring


def _create_workspace_with_run(spark: SparkSession, sf_dir: str) -> Workspace:
    workspace = new_workspace(spark)
    train_model(workspace, read_table(spark, sf_dir, "training_pairs"))
    return workspace


def _read_responses_and_truth(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    labelled_vins = get_unambiguous_keys(
        read_table(spark, sf_dir, "vin_records"), "model"
    )
    ground_truth = map_labels(
        labelled_vins, read_table(spark, sf_dir, "label_mappings")
    )
    return read_table(spark, sf_dir, "served_responses"), ground_truth


def predict_vehicle_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a run, load it as the latest run, and predict the vehicle model of every known VIN."""
    workspace = _create_workspace_with_run(spark, sf_dir)
    scoring.predict_vins(workspace, read_table(spark, sf_dir, "vin_records"))
    return (
        workspace.predictions("model")
        .read()
        .filter(F.col("status") == scoring.SCORED)
        .select("vin", "prediction")
    )


def files_to_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full pipeline on the source files and return every loaded VIN with its label and prediction."""
    workspace = new_workspace(spark)
    mappings = read_table(spark, sf_dir, "label_mappings")
    workflow.run_stages(
        workspace, lambda: read_table(spark, sf_dir, "feed_lines"), mappings
    )
    return workflow.labelled_predictions(workspace)


def per_make_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Look up each known VIN's make by WMI prefix and predict its vehicle model with that make's classifier."""
    vins = read_table(spark, sf_dir, "vin_records").select("vin").dropna().distinct()
    pairs = read_table(spark, sf_dir, "training_pairs")
    wmi_makes = read_table(spark, sf_dir, "wmi_makes")
    return reports.predict_per_make(vins, pairs, wmi_makes)


def vehicle_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each VIN's make by WMI prefix and its recorded model, year and body, falling back to predictions."""
    tables = (
        read_table(spark, sf_dir, name)
        for name in ("vin_records", "label_mappings", "wmi_makes")
    )
    return reports.describe_vehicles(*tables)


def validate_predict_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and store scoring requests. Return each request's outcome and, if accepted, its VINs."""
    workspace = new_workspace(spark)
    scoring.validate_requests(workspace, read_table(spark, sf_dir, "predict_requests"))
    return workspace.requests.read().drop("payload")


VALIDATE_PREDICT_REQUESTS_SQL = """
WITH lists AS (
    SELECT request_id, json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.vins') AS list
    FROM (SELECT DISTINCT request_id, payload FROM predict_requests)),
items AS (
    SELECT *, [CASE WHEN json_type(item, '$.vin') = 'VARCHAR' THEN nullif(json_extract_string(item, '$.vin'), '') END
        FOR item IN json_extract(list, '$[*]')] AS texts
    FROM lists),
judged AS (
    SELECT *, CASE WHEN json_type(list) IS DISTINCT FROM 'ARRAY' THEN 'malformed' WHEN len(texts) = 0 THEN 'empty_list'
        WHEN list_count(texts) < len(texts) THEN 'bad_vin' ELSE 'accepted' END AS outcome
    FROM items)
SELECT request_id, outcome, CASE WHEN outcome = 'accepted' THEN texts END AS vins FROM judged
"""


def answer_predict_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a run, then respond to each request with its VINs and predictions in order, or an error."""
    workspace = _create_workspace_with_run(spark, sf_dir)
    scoring.answer_requests(workspace, read_table(spark, sf_dir, "predict_requests"))
    return workspace.responses.read().select(
        "request_id", "status_code", "vins", "predictions"
    )


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a run, then score the request stream with it. Return one prediction per requested VIN."""
    workspace = _create_workspace_with_run(spark, sf_dir)
    start_scoring(
        workspace, stream_table(spark, sf_dir, "predict_requests")
    ).awaitTermination()
    return workspace.scored_items.read().drop("run_id", "scored_at")


_PREDICTIONS_WITH_TRUTH = f"""{MAPPED_RECORDS}, truth AS ({trainable_vins_sql()}),
answers AS (
    SELECT run_id, unnest(reply.vins) AS vin, unnest(reply.predictions) AS prediction
    FROM (SELECT DISTINCT * FROM served_responses)),
judged_answers AS (
    SELECT run_id, prediction, truth.model AS true_model
    FROM answers LEFT JOIN truth USING (vin) WHERE vin IS NOT NULL AND prediction IS NOT NULL)"""


def served_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the accuracy of each deployed run's logged predictions against the validated labels."""
    return monitoring.compute_accuracy_per_run(
        *_read_responses_and_truth(spark, sf_dir)
    )


SERVED_ACCURACY_SQL = f"""
WITH {_PREDICTIONS_WITH_TRUTH}
SELECT run_id, count(prediction) AS answers, count(true_model) AS judged,
    count(*) FILTER (prediction = true_model) AS correct, correct / nullif(judged, 0) AS accuracy
FROM (SELECT DISTINCT run_id FROM served_responses) LEFT JOIN judged_answers USING (run_id) GROUP BY run_id
"""


def served_confusion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the confusion matrix of logged predictions by true and predicted vehicle model."""
    return monitoring.compute_confusion_matrix(
        *_read_responses_and_truth(spark, sf_dir)
    )


SERVED_CONFUSION_SQL = f"""
WITH {_PREDICTIONS_WITH_TRUTH}
SELECT true_model, prediction, count(*) AS answers, count(*) / sum(count(*)) OVER (PARTITION BY true_model) AS share
FROM judged_answers WHERE true_model IS NOT NULL GROUP BY true_model, prediction
"""


def rescore_served_answers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a new run, then rescore logged responses. Return both predictions and each change's impact."""
    workspace = _create_workspace_with_run(spark, sf_dir)
    scoring.rescore_responses(workspace, *_read_responses_and_truth(spark, sf_dir))
    return workspace.rescored_answers.read().drop("new_run_id")
