"""Streaming ingestion of source files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marque.jobs.workspace import Workspace
from marque.operators.intake import parse_lines
from marque.sources.csv_files import number_lines
from marque.streaming.sink import Writes, start_batch_writer


def start_extraction(
    workspace: Workspace, lines: DataFrame, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append lines from incoming files to the raw zone, parsing or rejecting them as in a batch load.

    Each micro-batch must contain whole files. Lines read directly from text files are numbered here.
    """

    def build_writes(batch_df: DataFrame) -> Writes:
        return [
            (
                workspace.raw,
                parse_lines(
                    batch_df
                    if "line_no" in batch_df.columns
                    else number_lines(batch_df)
                ),
            )
        ]

    return start_batch_writer(
        lines, workspace, "extraction", build_writes, trigger_interval
    )
