"""Incrementally merge a new delivery of records into stored results, avoiding a full recompute.

Only stored rows for the delivery's VINs are revalidated, and only changed rows are written. The merge is
idempotent and produces the same result as a full run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.jobs.preparation import rebuild_ledger
from marque.jobs.workspace import Workspace
from marque.operators.conflicts import (
    mark_conflicts,
    find_new_conflicts,
    explode_label_statuses,
)
from marque.operators.training_table import (
    get_changed_label_stats,
    aggregate_label_stats,
    compute_merge_actions,
    expand_training_rows,
    get_trainable_keys,
    with_training_label,
)
from marque.plans.sizing import limit_task_size
from marque.plans.staging import materialize
from marque.schemas import LABELS, RECORD_COLUMNS


def merge_delivery(
    workspace: Workspace,
    delivery: DataFrame,
    mappings: DataFrame | None,
    label: str = "model",
) -> None:
    """Merge a delivery into the good and bad tables and the label's ledger, building it from them if missing."""
    if not workspace.ledger(label).exists():
        rebuild_ledger(workspace, mappings, label)
    revalidate(workspace, delivery)
    merge_training(workspace, delivery, mappings, label)


def revalidate(workspace: Workspace, delivery: DataFrame) -> DataFrame:
    """Merge a delivery into the good and bad tables, and return the conflicts it introduced."""
    labels = workspace.validated_labels() or LABELS
    record_count = delivery.count() + workspace.validated.stored_rows() // len(labels)
    with limit_task_size(delivery.sparkSession, record_count):
        return materialize(_merge_validation_results(workspace, delivery, labels))


def _merge_validation_results(
    workspace: Workspace, delivery: DataFrame, labels: Sequence[str]
) -> DataFrame:
    stored_records = workspace.validated_records(vins=delivery.select("vin")).select(
        *RECORD_COLUMNS,
        F.col("first_record_id").alias("stored_id"),
        F.size("conflicts").alias("stored_conflicts"),
    )
    merged_records = (
        delivery.select(*RECORD_COLUMNS, "record_id")
        .unionByName(stored_records, allowMissingColumns=True)
        .groupBy(*RECORD_COLUMNS)
        .agg(
            F.min(F.coalesce("record_id", "stored_id")).alias("first_record_id"),
            F.min("stored_id").alias("stored_id"),
            F.min("stored_conflicts").alias("stored_conflicts"),
        )
    )
    marked_records = materialize(mark_conflicts(merged_records, labels))

    # Adding records never resolves a conflict, so comparing conflict counts is enough to detect a change.
    is_stored = F.col("stored_id").isNotNull()
    is_outdated = (F.col("first_record_id") < F.col("stored_id")) | (
        F.size("conflicts") > F.col("stored_conflicts")
    )
    workspace.validated.add(
        explode_label_statuses(marked_records.filter(~is_stored | is_outdated), labels)
    )
    return find_new_conflicts(marked_records, is_stored, labels)


def merge_training(
    workspace: Workspace,
    delivery: DataFrame,
    mappings: DataFrame | None,
    label: str = "model",
) -> DataFrame:
    """Upsert a delivery into the label's ledger, creating it if needed, and return the merge action for each VIN.

    Mappings are applied only to changed VINs. To switch to different mappings, rerun ``preprocess_labels``.
    """
    ledger = workspace.ledger(label)
    previous_snapshot = ledger.read()
    label_stats = aggregate_label_stats(delivery, label)
    if ledger.exists():
        label_stats = get_changed_label_stats(
            ledger.read(only=delivery.select("vin")), label_stats
        )
    changes = ledger.add(with_training_label(label_stats, mappings, label))
    return compute_merge_actions(
        get_trainable_keys(previous_snapshot, label), changes, label
    )


def publish_training(
    workspace: Workspace, label: str = "model", streamed: bool = False
) -> None:
    """Overwrite the label's training table from the batch or streaming ledger."""
    ledger = workspace.ledger(label, streamed)
    if not ledger.exists():
        raise LookupError(f"There is no ledger at {ledger.path}.")
    workspace.training(label).replace(expand_training_rows(ledger.read(), label))
