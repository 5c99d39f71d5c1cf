"""Jobs that build the training table from source files: extraction, validation and label preprocessing.

Rerunning a job overwrites its previous output.
"""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.jobs.workspace import Workspace
from marque.operators.conflicts import BAD, GOOD, mark_conflicts, explode_label_statuses
from marque.operators.intake import parse_lines
from marque.operators.multiline import join_quoted_lines
from marque.operators.records import distinct_records
from marque.operators.training_table import (
    aggregate_label_stats,
    expand_training_rows,
    with_training_label,
)
from marque.plans.sizing import limit_task_size
from marque.plans.staging import materialize_to_parquet
from marque.schemas import LABELS, RECORD_COLUMNS
from marque.sources.csv_files import read_lines, write_csv

logger = logging.getLogger(__name__)


def read_source(workspace: Workspace, path: str, multiline: bool = False) -> DataFrame:
    """Read supplier files as input for ``extract_data``. With ``multiline``, quoted fields may span lines."""
    if multiline:
        # Materialize because parsing scans the records twice, first to read the headers.
        return materialize_to_parquet(
            join_quoted_lines(read_lines(workspace.spark, path, line_end="\n"))
        )
    return read_lines(workspace.spark, path)


def extract_data(workspace: Workspace, lines: DataFrame) -> None:
    """Parse numbered CSV lines into the typed raw zone, quarantining malformed lines."""
    workspace.raw.replace(parse_lines(lines))
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "Lines by status: %s",
            dict(workspace.raw.read().groupBy("status").count().collect()),
        )


def validate_data(
    workspace: Workspace,
    records: DataFrame | None = None,
    labels: Sequence[str] = LABELS,
) -> dict[str, bool]:
    """Split deduplicated records into good and bad tables per label, and return whether each label has conflicts.

    ``records`` defaults to the raw zone. All tables, including empty ones, are written in a single pass.
    """
    records = workspace.raw_records() if records is None else records
    with limit_task_size(records.sparkSession, records.count()):
        marked_records = mark_conflicts(
            distinct_records(records).drop("copies"), labels
        )
        workspace.validated.replace(
            explode_label_statuses(marked_records, labels),
            partitions=product(labels, (GOOD, BAD)),
        )

    bad_records = workspace.validated.read().filter(F.col("status") == BAD)
    bad_counts = dict(bad_records.groupBy("label_name").count().collect())
    for label in labels:
        if label in bad_counts:
            logger.info(
                "%s has conflicts: %d records were set aside", label, bad_counts[label]
            )
        else:
            logger.info("%s has no conflicts", label)
    return {label: label in bad_counts for label in labels}


def export_validated(workspace: Workspace, path: str) -> None:
    """Export all good and bad tables to a new directory as CSV, for consumers that cannot read Parquet."""
    partition_cols = workspace.validated.partition_by
    write_csv(
        workspace.validated.read().select(*partition_cols, *RECORD_COLUMNS),
        path,
        partition_by=partition_cols,
    )


def preprocess_labels(
    workspace: Workspace,
    mappings: DataFrame | None,
    label: str = "model",
    keep_repeats: bool = True,
) -> None:
    """Build the label's training table from its good records, with one mapped label per VIN and nulls imputed.

    Imputation adds a duplicate row for the VIN, increasing its weight. Disable ``keep_repeats`` for one row per VIN.
    """
    if label not in workspace.validated_labels():
        raise LookupError(f"{label} has not been validated in {workspace.root}.")
    training_rows = expand_training_rows(
        with_training_label(
            aggregate_label_stats(workspace.good(label), label), mappings, label
        ),
        label,
    )
    workspace.training(label).replace(
        training_rows if keep_repeats else training_rows.filter(F.col("copy") == 1)
    )
    if workspace.ledger(label).exists():
        rebuild_ledger(workspace, mappings, label)


def rebuild_ledger(
    workspace: Workspace, mappings: DataFrame | None, label: str = "model"
) -> None:
    """Rebuild the ledger used for incremental merges. It includes bad records to keep their VINs out of training."""
    label_stats = aggregate_label_stats(workspace.validated_records(), label)
    workspace.ledger(label).replace(with_training_label(label_stats, mappings, label))
