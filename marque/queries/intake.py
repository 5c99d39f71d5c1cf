"""Queries that ingest supplier files into the raw zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.jobs import preparation
from marque.operators.intake import LOADED, REJECTED, count_lines_by_status
from marque.queries.common import new_workspace
from marque.sources.tables import read_table, stream_table
from marque.streaming.intake import start_extraction

_SPLIT_LINES = """
split_lines AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN
            [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM feed_lines),
judged_lines AS (
    SELECT l.file_name, l.line_no, l.fields, h.fields AS names,
        CASE WHEN l.is_header THEN 'header' WHEN l.line = '' THEN 'empty'
            WHEN len(l.fields) <= len(h.fields) THEN 'loaded' ELSE 'rejected' END AS status
    FROM split_lines l JOIN split_lines h ON h.file_name = l.file_name AND h.is_header)"""


def extract_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the source files into the raw zone and return each data line as a typed record or a rejected row."""
    workspace = new_workspace(spark)
    preparation.extract_data(workspace, read_table(spark, sf_dir, "feed_lines"))
    return (
        workspace.raw.read()
        .filter(F.col("status").isin(LOADED, REJECTED))
        .drop("line", "last_line")
    )


EXTRACT_DATA_SQL = rf"""
WITH {_SPLIT_LINES},
cleaned AS (
    SELECT *, [CASE WHEN status = 'loaded'
        AND f NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A') THEN f END
        FOR f IN fields] AS texts
    FROM judged_lines WHERE status IN ('loaded', 'rejected'))
SELECT file_name, line_no, status, texts[list_position(names, 'vin')] AS vin,
    texts[list_position(names, 'make')] AS make, texts[list_position(names, 'model')] AS model,
    TRY_CAST(regexp_extract(texts[list_position(names, 'year')], '^([0-9]{{1,4}})(\.0)?$', 1) AS INTEGER) AS year,
    texts[list_position(names, 'body')] AS body
FROM cleaned
"""


def stream_extract_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the source files as a stream and return the loaded, rejected and empty line counts per file."""
    workspace = new_workspace(spark)
    start_extraction(
        workspace, stream_table(spark, sf_dir, "feed_lines")
    ).awaitTermination()
    return count_lines_by_status(workspace.raw.read())


STREAM_EXTRACT_DATA_SQL = f"""
WITH {_SPLIT_LINES}
SELECT file_name, count(*) FILTER (status = 'loaded') AS loaded_lines,
    count(*) FILTER (status = 'rejected') AS rejected_lines, count(*) FILTER (status = 'empty') AS empty_lines
FROM judged_lines GROUP BY ALL
"""
