"""Experiment tracking: Parquet tables of run parameters, scores and results, plus the trained classifiers."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marque.learning.candidates import Grid
from marque.learning.classifier import Classifier
from marque.operators.folds import StratifiedFolds
from marque.operators.selection import FAILED, FINISHED, KILLED, RUNNING
from marque.schemas import CANDIDATE_SCHEMA, TABLE_SCHEMAS
from marque.sources.folders import glob
from marque.sources.tables import create_local_dataframe

logger = logging.getLogger(__name__)

_FOLDS = "struct<n_splits: int, shuffle: boolean, seed: bigint, `group`: string>"
_SCHEMAS = {
    "status_changes": f"{TABLE_SCHEMAS['training_runs']}, folds {_FOLDS}, examples string, changed_at timestamp_ntz",
    "inner_scores": TABLE_SCHEMAS["inner_scores"],
    "outer_scores": f"{TABLE_SCHEMAS['outer_scores']}, valid_rows bigint",
    "results": f"run_id string, {CANDIDATE_SCHEMA}, mean_accuracy double, std_accuracy double",
}


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class RunLog:
    """Tracking store for training runs. Tables are append-only and partitioned by run to allow concurrent runs.

    The schemas match those expected by the reports in ``marque.operators.selection``.
    """

    spark: SparkSession
    root: str

    @contextmanager
    def open(
        self,
        experiment: str,
        label: str,
        grid: Grid,
        folds: StratifiedFolds | None = None,
        fingerprint: str | None = None,
    ) -> Iterator[str]:
        """Start a run and yield its new ID. If the block succeeds, the run is recorded as finished.

        ``fingerprint`` identifies the run's training data.
        """
        run_id, started_at = uuid.uuid4().hex, _utc_now()
        params = (
            (folds.n_splits, grid._asdict(), asdict(folds))
            if folds
            else (0, grid._asdict(), None)
        )

        def log_status(status: str) -> None:
            row = (
                run_id,
                experiment,
                label,
                started_at,
                status,
                *params,
                fingerprint,
                _utc_now(),
            )
            self.append(
                "status_changes",
                run_id,
                create_local_dataframe(self.spark, [row], _SCHEMAS["status_changes"]),
            )
            logger.info(
                "Run %s for %s in experiment %r: %s", run_id, label, experiment, status
            )

        log_status(RUNNING)
        try:
            yield run_id
        except BaseException as error:
            log_status(FAILED if isinstance(error, Exception) else KILLED)
            raise
        log_status(FINISHED)

    def append(self, table: str, run_id: str, df: DataFrame) -> None:
        """Append a small DataFrame to the run's partition of a table."""
        df.drop("run_id").coalesce(1).write.mode("append").parquet(
            f"{self.root}/{table}/run_id={run_id}"
        )

    def table(self, name: str, run_id: str | None = None) -> DataFrame:
        """Read ``inner_scores``, ``outer_scores``, ``results`` or ``status_changes``, optionally filtered by run."""
        if not glob(self.spark, f"{self.root}/{name}"):
            return create_local_dataframe(self.spark, [], _SCHEMAS[name])
        schema = StructType.fromDDL(_SCHEMAS[name])
        df = (
            self.spark.read.schema(schema)
            .parquet(f"{self.root}/{name}")
            .select(*schema.names)
        )
        return df.filter(F.col("run_id") == run_id) if run_id else df

    def runs(self) -> DataFrame:
        """Return one row per run with its parameters and current status. A terminal status overrides ``RUNNING``."""
        current_state = F.max_by(F.struct("*"), F.col("status") != RUNNING).alias("run")
        return (
            self.table("status_changes")
            .groupBy("run_id")
            .agg(current_state)
            .select("run.*")
            .drop("changed_at")
        )

    def run(self, run_id: str) -> Row:
        """Return the parameters and status of a single run."""
        row = self.runs().filter(F.col("run_id") == run_id).first()
        if row is None:
            raise LookupError(f"There is no run {run_id!r} in {self.root}.")
        return row

    def save(self, run_id: str, classifier: Classifier) -> None:
        """Save a run's classifier, including its features and trees."""
        classifier.save(f"{self.root}/classifiers/{run_id}")

    def load(
        self, run_id: str | None = None, label: str = "model"
    ) -> tuple[str, Classifier]:
        """Return the ID and classifier of a finished run for ``label``, defaulting to the latest one."""
        is_eligible = (F.col("label_name") == label) & (F.col("status") == FINISHED)
        finished_runs = self.table("status_changes", run_id).filter(is_eligible)
        latest_run = (
            finished_runs.orderBy(F.desc("started_at"), F.desc("run_id"))
            .select("run_id")
            .first()
        )
        if latest_run is None:
            run_description = f"run {run_id}" if run_id else "run"
            raise LookupError(
                f"There is no finished {run_description} for {label} in {self.root}."
            )
        return latest_run.run_id, Classifier.load(
            self.spark, f"{self.root}/classifiers/{latest_run.run_id}"
        )
