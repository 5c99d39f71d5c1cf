"""Streaming jobs that incrementally update tables from labelled records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marque.jobs.workspace import Workspace
from marque.operators.conflicts import find_first_conflicts
from marque.operators.profiling import compute_daily_label_counts
from marque.operators.training_table import aggregate_label_stats, with_training_label
from marque.plans.joins import is_hot_key
from marque.plans.sizing import limit_task_size
from marque.schemas import RECORD_COLUMNS
from marque.session import ROCKSDB_STATE_STORE_SETTINGS, spark_settings
from marque.streaming.sink import Writes, start_batch_writer


def start_distinct_records(
    workspace: Workspace, records: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream, appending the first occurrence of each record to ``seen_records``.

    Streaming ``dropDuplicates`` sends all duplicates of a record to one task, whereas an aggregation combines them
    before the shuffle. Records are therefore grouped, and a record is new if its first and last batch times are equal.
    """
    timestamped = records.withColumn("batch_time", F.current_timestamp())
    distinct_records = timestamped.groupBy(*RECORD_COLUMNS).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )

    def build_writes(batch_df: DataFrame) -> Writes:
        return [(workspace.seen_records, batch_df.filter("is_new"))]

    return start_batch_writer(
        distinct_records, workspace, "distinct_records", build_writes, trigger_interval
    )


def start_conflict_watch(
    workspace: Workspace,
    records: DataFrame,
    trigger_interval: str | None = None,
    expected_records: int = 0,
    waiting: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain ``flagged_vins``, flagging a VIN in the micro-batch where it gets a second distinct value for a label.

    A late record can change which value came first, so the state stores the lowest ID of each distinct record. For
    VINs that are hot keys in the ``waiting`` backlog, it stores only the lowest ID per label value. The hot keys may
    change between restarts. Each micro-batch accesses only the state of its own VINs.

    The state partition count (sized for ``expected_records``) and the state store provider (RocksDB unless the session
    configures another) are fixed when the query first starts.
    """

    def build_writes(batch_df: DataFrame) -> Writes:
        return [(workspace.flagged_vins, batch_df)]

    # Spark rejects chained aggregations because a watermark could drop rows between them. This query has no watermark.
    chained_agg_settings = {
        "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
    }
    spark = records.sparkSession
    state_store_settings = {
        name: spark.conf.get(name, value)
        for name, value in ROCKSDB_STATE_STORE_SETTINGS.items()
    }
    with spark_settings(
        spark, chained_agg_settings | state_store_settings
    ), limit_task_size(spark, expected_records):
        is_hot_vin = None if waiting is None else is_hot_key(waiting, ["vin"])
        return start_batch_writer(
            find_first_conflicts(records, hot=is_hot_vin),
            workspace,
            "conflict_watch",
            build_writes,
            trigger_interval,
        )


def start_training_table(
    workspace: Workspace,
    records: DataFrame,
    mappings: DataFrame | None,
    label: str = "model",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain the label's streaming ledger. A VIN is trainable only while it has exactly one distinct label value."""

    def build_writes(batch_df: DataFrame) -> Writes:
        return [
            (
                workspace.ledger(label, streamed=True),
                with_training_label(batch_df, mappings, label),
            )
        ]

    return start_batch_writer(
        aggregate_label_stats(records, label),
        workspace,
        f"training_{label}",
        build_writes,
        trigger_interval,
    )


def start_daily_counts(
    workspace: Workspace, records: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_counts``. A late record updates the counts for the day it was reported."""

    def build_writes(batch_df: DataFrame) -> Writes:
        return [(workspace.daily_counts, batch_df)]

    return start_batch_writer(
        compute_daily_label_counts(records),
        workspace,
        "daily_counts",
        build_writes,
        trigger_interval,
    )
