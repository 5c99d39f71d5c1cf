"""Streaming inference on incoming prediction requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marque.jobs.workspace import Workspace
from marque.operators.requests import (
    ACCEPTED,
    check_requests,
    deduplicate_requests,
    explode_request_items,
)
from marque.plans.staging import materialize
from marque.streaming.sink import Writes, start_batch_writer


def start_scoring(
    workspace: Workspace,
    requests: DataFrame,
    run_id: str | None = None,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append per-VIN predictions for new requests to ``scored_items``, and rejected requests to ``refused_requests``.

    The classifier for ``run_id`` (default: the latest run) is loaded and broadcast once, then reused until a restart.
    """
    run_id, classifier = workspace.runs.load(run_id)

    def build_writes(batch_df: DataFrame) -> Writes:
        validated_df = materialize(check_requests(batch_df))
        audit_columns = {"run_id": F.lit(run_id), "scored_at": F.current_timestamp()}
        return [
            (
                workspace.refused_requests,
                validated_df.filter(F.col("outcome") != ACCEPTED),
            ),
            (
                workspace.scored_items,
                classifier.predict(explode_request_items(validated_df)).withColumns(
                    audit_columns
                ),
            ),
        ]

    return start_batch_writer(
        deduplicate_requests(requests),
        workspace,
        "scoring",
        build_writes,
        trigger_interval,
    )
