"""Batch inference jobs for VIN tables, small VIN lists and scoring requests.

Each job uses the classifier from ``run_id``, defaulting to the latest finished run for the label.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.jobs.workspace import Workspace
from marque.learning.classifier import Classifier
from marque.learning.examples import FULL_SPLIT
from marque.operators.monitoring import (
    explode_logged_predictions,
    with_rescoring_effects,
)
from marque.operators.requests import ACCEPTED, check_requests, deduplicate_requests
from marque.sources.tables import create_local_dataframe

SCORED, SET_ASIDE = "scored", "set_aside"

# HTTP status codes for accepted and rejected requests.
OK, UNPROCESSABLE = 200, 422


def predict_vins(
    workspace: Workspace,
    records: DataFrame | None = None,
    run_id: str | None = None,
    label: str = "model",
) -> None:
    """Write a prediction for each distinct VIN in the records or raw zone. Null and empty VINs get ``SET_ASIDE``."""
    run_id, classifier = workspace.runs.load(run_id, label)
    records = workspace.loaded_lines() if records is None else records
    vins = records.groupBy("vin").agg(F.count("*").alias("records"))
    is_valid = F.col("vin") != ""
    metadata_cols = {
        "run_id": F.lit(run_id),
        "status": F.when(is_valid, SCORED).otherwise(SET_ASIDE),
    }
    workspace.predictions(label).replace(
        classifier.predict(vins, split=F.when(is_valid, FULL_SPLIT)).withColumns(
            metadata_cols
        )
    )


def predict_list(
    workspace: Workspace,
    vins: Sequence[str],
    run_id: str | None = None,
    label: str = "model",
) -> list[str]:
    """Return predictions for a small in-memory list of VINs, in input order."""
    if isinstance(vins, str) or not vins or not all(vins):
        raise ValueError(
            "Give a list of one or more vins, each with at least one character."
        )
    _, classifier = workspace.runs.load(run_id, label)
    predictions = dict(
        classifier.predict(
            create_local_dataframe(workspace.spark, zip(vins), "vin string")
        ).collect()
    )
    return [predictions[vin] for vin in vins]


def _build_validated_requests(requests: DataFrame) -> DataFrame:
    rejected_payload = F.when(F.col("outcome") != ACCEPTED, F.col("payload"))
    return check_requests(requests).withColumn("payload", rejected_payload)


def validate_requests(workspace: Workspace, requests: DataFrame) -> None:
    """Deduplicate, validate and store requests by outcome, with the VINs if accepted or the payload if rejected."""
    workspace.requests.replace(
        _build_validated_requests(deduplicate_requests(requests))
    )


def build_responses(requests: DataFrame, classifier: Classifier) -> DataFrame:
    """Return one row per request with its ordered VINs and predictions, or its payload and rejection reason.

    Items are scored and partially aggregated in their input partition. The only shuffle merges duplicate requests.
    """
    request_cols = ["request_id", "outcome", "payload"]
    is_accepted = F.col("outcome") == ACCEPTED
    items = _build_validated_requests(requests).select(
        *request_cols, F.posexplode_outer("vins").alias("item_no", "vin")
    )
    sorted_items = F.when(
        is_accepted,
        F.sort_array(F.collect_set(F.struct("item_no", "vin", "prediction"))),
    )
    response_cols = sorted_items["vin"].alias("vins"), sorted_items["prediction"].alias(
        "predictions"
    )
    status_code = F.when(is_accepted, OK).otherwise(UNPROCESSABLE).alias("status_code")
    return (
        classifier.predict(items)
        .groupBy(*request_cols)
        .agg(status_code, *response_cols)
    )


def answer_requests(
    workspace: Workspace, requests: DataFrame, run_id: str | None = None
) -> None:
    """Validate the requests and write a response for each, with the run ID and scoring timestamp."""
    run_id, classifier = workspace.runs.load(run_id)
    metadata_cols = {"run_id": F.lit(run_id), "scored_at": F.current_timestamp()}
    workspace.responses.replace(
        build_responses(requests, classifier).withColumns(metadata_cols)
    )


def rescore_responses(
    workspace: Workspace,
    responses: DataFrame,
    ground_truth: DataFrame,
    run_id: str | None = None,
) -> None:
    """Rescore logged responses, write the old and new predictions, and count the fixes and regressions.

    ``ground_truth`` has one vehicle model per VIN. It is used only for evaluation, never for prediction.
    """
    run_id, classifier = workspace.runs.load(run_id)
    rescored = with_rescoring_effects(
        classifier.predict(
            explode_logged_predictions(responses), output="new_prediction"
        ),
        ground_truth,
    )
    workspace.rescored_answers.replace(rescored.withColumn("new_run_id", F.lit(run_id)))
    effect_counts = (
        workspace.rescored_answers.read()
        .groupBy("run_id", "effect")
        .agg(F.count("*").alias("answers"))
    )
    workspace.rescoring_effects.replace(effect_counts)
