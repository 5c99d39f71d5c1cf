"""Restartable end-to-end pipeline from source files to predictions."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.jobs.preparation import extract_data, preprocess_labels, validate_data
from marque.jobs.scoring import SCORED, predict_vins
from marque.jobs.training import TrainingPlan, optimize_train_model
from marque.jobs.workspace import Workspace
from marque.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

STAGES = ("extract", "validate", "preprocess", "train", "predict")


def run_stages(
    workspace: Workspace,
    read_lines: Callable[[], DataFrame],
    mappings: DataFrame,
    plan: TrainingPlan = TrainingPlan(),
    start: str | None = None,
    stop: str = STAGES[-1],
) -> list[str]:
    """Run the stages from ``start`` through ``stop`` and return their names. Each reads the previous stage's output.

    If ``start`` is omitted, resume after the workspace's last completed stage. Rerunning a stage invalidates all
    downstream stages. Source files are read only if the extract stage runs. Prediction uses the run created by the
    train stage, even if the workspace has newer runs.
    """
    run_ids = dict(workspace.progress.read().collect())
    stage_fns = {
        "extract": lambda: extract_data(workspace, read_lines()),
        "validate": lambda: validate_data(workspace),
        "preprocess": lambda: preprocess_labels(workspace, mappings),
        "train": lambda: run_ids.update(
            train=optimize_train_model(workspace, plan=plan).run_id
        ),
        "predict": lambda: predict_vins(workspace, run_id=run_ids["train"]),
    }
    num_completed = len(run_ids)
    start_index = num_completed if start is None else STAGES.index(start)
    if start_index > num_completed:
        raise ValueError(
            f"Cannot start at {start!r}: {STAGES[num_completed]!r} has not been completed."
        )
    stages = list(STAGES[start_index : STAGES.index(stop) + 1])
    if stages and start_index < num_completed:
        _record_progress(workspace, start_index, run_ids)
    for num_completed, stage in enumerate(stages, start_index + 1):
        logger.info("Stage %s", stage)
        stage_fns[stage]()
        _record_progress(workspace, num_completed, run_ids)
    return stages


def _record_progress(
    workspace: Workspace, num_completed: int, run_ids: Mapping[str, str | None]
) -> None:
    rows = [(stage, run_ids.get(stage)) for stage in STAGES[:num_completed]]
    workspace.progress.replace(
        create_local_dataframe(
            workspace.spark, rows, workspace.progress.schema
        ).coalesce(1)
    )


def labelled_predictions(workspace: Workspace) -> DataFrame:
    """Return each VIN's prediction, training label and label state (labelled, unlabelled or conflict).

    The three tables are unioned and aggregated rather than joined, to avoid skew from VINs with many bad records.
    """
    combined_df = (
        workspace.predictions("model")
        .read()
        .filter(F.col("status") == SCORED)
        .select("vin", "prediction")
        .unionByName(
            workspace.training("model").read().select("vin", "model"),
            allowMissingColumns=True,
        )
        .unionByName(
            workspace.bad("model").select("vin", F.lit(True).alias("bad")),
            allowMissingColumns=True,
        )
    )
    label_state = (
        F.when(F.count("bad") > 0, "conflict")
        .when(F.count("model") > 0, "labelled")
        .otherwise("unlabelled")
    )
    return combined_df.groupBy("vin").agg(
        label_state.alias("label_state"),
        F.max("model").alias("label"),
        F.max("prediction").alias("prediction"),
    )
