"""Locations and schemas of the tables that jobs use to exchange data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.jobs.run_log import RunLog
from marque.operators.conflicts import BAD, GOOD
from marque.operators.intake import LOADED, REJECTED, with_record_ids
from marque.schemas import LABEL_TYPES, LABELS, RECORD_SCHEMA, RECORD_COLUMNS
from marque.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Workspace:
    """A directory on a shared file system with one subdirectory per table."""

    spark: SparkSession
    root: str

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{name}", schema, keys, partition_by
        )

    # Extraction

    @property
    def raw(self) -> VersionedTable:
        """All source file lines, partitioned by status."""
        schema = f"file_name string, line_no bigint, status string, {RECORD_SCHEMA}, line string, last_line bigint"
        return self._table("raw", schema, partition_by=["status"])

    def loaded_lines(self) -> DataFrame:
        """Return the parsed records in the raw zone, with their file names and line numbers."""
        if not self.raw.exists():
            raise LookupError(f"No source files have been extracted into {self.root}.")
        return (
            self.raw.read()
            .filter(F.col("status") == LOADED)
            .select("file_name", "line_no", *RECORD_COLUMNS)
        )

    def raw_records(self) -> DataFrame:
        """Return the loaded records with IDs assigned in order of file name and line number."""
        return with_record_ids(self.loaded_lines()).select("record_id", *RECORD_COLUMNS)

    def rejected_lines(self) -> DataFrame:
        """Return the lines that failed to parse, with their file names and line numbers."""
        return (
            self.raw.read()
            .filter(F.col("status") == REJECTED)
            .select("file_name", "line_no", "line")
        )

    # Validation

    @property
    def validated(self) -> VersionedTable:
        """Deduplicated records, partitioned by label and status (good or bad)."""
        schema = f"label_name string, status string, first_record_id bigint, {RECORD_SCHEMA}, conflicts array<string>"
        return self._table(
            "validated",
            schema,
            ["label_name", *RECORD_COLUMNS],
            ["label_name", "status"],
        )

    def validated_labels(self) -> list[str]:
        """Return the labels that have partitions in the validated table."""
        partition_values = self.validated.partition_values()
        return [label for label in LABELS if label in partition_values]

    def validated_records(self, vins: DataFrame | None = None) -> DataFrame:
        """Return deduplicated records with their ``conflicts``, optionally filtered to ``vins``.

        Each label's good and bad partitions together contain every record, so only one label is read.
        """
        label = (self.validated_labels() or LABELS)[0]
        return (
            self.validated.read(only=vins)
            .filter(F.col("label_name") == label)
            .drop("label_name", "status")
        )

    def good(self, label: str) -> DataFrame:
        """Return the records whose VIN has no conflicting values for the label."""
        return self._verdict(label, GOOD)

    def bad(self, label: str) -> DataFrame:
        """Return the records whose VIN has conflicting values for the label, for manual review."""
        return self._verdict(label, BAD)

    def _verdict(self, label: str, status: str) -> DataFrame:
        partition_filter = (F.col("label_name") == label) & (F.col("status") == status)
        return (
            self.validated.read().filter(partition_filter).drop("label_name", "status")
        )

    # Training

    def training(self, label: str) -> VersionedTable:
        """Return the table of training examples for the label."""
        return self._table(
            f"training/{label}", f"vin string, {label} {LABEL_TYPES[label]}, copy int"
        )

    def ledger(self, label: str, streamed: bool = False) -> VersionedTable:
        """Return the training data keyed by VIN for upserts. It also tracks which VINs are excluded and why.

        Batch deliveries are merged into one ledger. Streaming has its own record history, so it uses a separate one.
        """
        label_type = LABEL_TYPES[label]
        name = "streamed_ledger" if streamed else "ledger"
        schema = f"vin string, lowest {label_type}, highest {label_type}, has_gap boolean, {label} {label_type}, copies int"
        return self._table(f"{name}/{label}", schema, keys=["vin"])

    @property
    def runs(self) -> RunLog:
        """The training runs and their classifiers."""
        return RunLog(self.spark, f"{self.root}/runs")

    @property
    def progress(self) -> VersionedTable:
        """Completed workflow stages, with the run ID from the train stage."""
        return self._table("progress", "stage string, run_id string")

    # Scoring

    def predictions(self, label: str) -> VersionedTable:
        """Return the label's latest batch of predictions, with skipped VINs in a separate partition."""
        schema = "vin string, prediction string, records bigint, run_id string, status string"
        return self._table(f"predictions/{label}", schema, partition_by=["status"])

    @property
    def requests(self) -> VersionedTable:
        """The latest batch of requests, partitioned by outcome. Rejected requests retain their payload."""
        schema = "request_id bigint, outcome string, vins array<string>, payload string"
        return self._table("requests", schema, partition_by=["outcome"])

    @property
    def responses(self) -> VersionedTable:
        """Responses to the latest request batch. Rejections retain the payload, with the reason in ``outcome``."""
        fields = "status_code int, vins array<string>, predictions array<string>, outcome string, payload string"
        return self._table(
            "responses",
            f"request_id bigint, {fields}, run_id string, scored_at timestamp",
        )

    @property
    def rescored_answers(self) -> VersionedTable:
        """Logged predictions compared with those of a newer run."""
        fields = "vin string, old_prediction string, new_prediction string, true_model string, effect string"
        return self._table(
            "rescored",
            f"response_id bigint, item_no int, run_id string, {fields}, new_run_id string",
        )

    @property
    def rescoring_effects(self) -> VersionedTable:
        """Counts per logged run of the predictions that the newer run keeps, fixes, breaks or changes."""
        return self._table(
            "rescoring_effects", "run_id string, effect string, answers bigint"
        )

    # Streaming

    @property
    def seen_records(self) -> VersionedTable:
        """The first occurrence of each distinct record in the stream."""
        return self._table("seen_records", RECORD_SCHEMA)

    @property
    def flagged_vins(self) -> VersionedTable:
        """Label conflicts detected in the stream so far."""
        fields = "value_count bigint, earliest_value string, rival_value string, conflict_record_id bigint"
        return self._table(
            "flagged_vins",
            f"label_name string, vin string, {fields}",
            keys=["label_name", "vin"],
        )

    @property
    def daily_counts(self) -> VersionedTable:
        """Record and missing-label counts per day and make."""
        fields = "records bigint, missing_model bigint, missing_year bigint, missing_body bigint"
        return self._table(
            "daily_counts",
            f"report_date date, make string, {fields}",
            keys=["report_date", "make"],
        )

    @property
    def scored_items(self) -> VersionedTable:
        """One prediction per VIN in each streaming request."""
        schema = "request_id bigint, item_no int, vin string, prediction string, run_id string, scored_at timestamp"
        return self._table("scored_items", schema)

    @property
    def refused_requests(self) -> VersionedTable:
        """Rejected streaming requests, with the rejection reason."""
        return self._table(
            "refused_requests", "request_id bigint, outcome string, payload string"
        )
