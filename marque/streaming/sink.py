"""Exactly-once micro-batch sink for workspace tables."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marque.jobs.workspace import Workspace
from marque.sources.folders import read_text_file
from marque.sources.versioned import Batch, VersionedTable

Writes = list[tuple[VersionedTable, DataFrame]]


def _needs_batch(table: VersionedTable, batch: Batch) -> bool:
    """Return whether the table is missing the batch. Raise unless its last batch is this one or the previous one."""
    last = table.last_batch(batch.stream)
    previous = batch._replace(number=batch.number - 1) if batch.number else None
    if last not in (batch, previous):
        raise ValueError(
            f"The checkpoint is at {batch}, but {table.path} was last written by {last}. "
            "Restore both from the same moment, or use a new workspace."
        )
    return last != batch


def start_batch_writer(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    build_writes: Callable[[DataFrame], Writes],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that applies, in order, the writes ``build_writes`` returns for each micro-batch.

    Spark replays the last batch after a failure. Writes are idempotent: each table records its last batch and is
    skipped if it already has the current one. A checkpoint that does not match the tables fails the query before
    anything is written.
    """
    checkpoint_path = f"{workspace.root}/checkpoints/{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(
            name,
            json.loads(read_text_file(workspace.spark, f"{checkpoint_path}/metadata"))[
                "id"
            ],
            batch_id,
        )
        pending_writes = [
            (table, output_df)
            for table, output_df in build_writes(batch_df)
            if _needs_batch(table, batch)
        ]
        for table, output_df in pending_writes:
            table.add(output_df, batch)
        if not pending_writes:
            # The state store only commits once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )
