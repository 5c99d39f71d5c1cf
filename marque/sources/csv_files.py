"""CSV I/O on any Hadoop file system: supplier files as numbered lines, and exported files as tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marque.plans.joins import lookup_join
from marque.plans.staging import pin_partitions

_RFC_4180 = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def number_lines(lines_with_metadata: DataFrame) -> DataFrame:
    """Number the lines of each file, returning ``(file_name, line_no, line)``.

    The input must be in read order and include ``file_name`` and ``block_start``. A large file is read by one task per
    block, so a first pass counts the lines in each block. In the second pass, each task numbers its own lines and
    offsets them by the line count of the preceding blocks.
    """
    block_keys = ["file_name", "block_start"]
    lines = pin_partitions(
        lines_with_metadata.withColumn("read_no", F.monotonically_increasing_id())
    )
    cumulative_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("read_no").alias("last_read_no"))
        .select(*block_keys, (cumulative_count - F.col("last_read_no")).alias("shift"))
    )
    line_no = (F.col("read_no") + F.col("shift")).alias("line_no")
    return lookup_join(lines, offsets, block_keys, salt_by=["read_no"]).select(
        "file_name", line_no, "line"
    )


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read numbered lines from a file, directory or glob. ``line_end`` defaults to any standard line ending."""
    return number_lines(
        _select_lines_with_metadata(spark.read.text(path, lineSep=line_end))
    )


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files arriving in a directory. Each micro-batch has whole files, as ``number_lines`` needs."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return _select_lines_with_metadata(reader.text(input_dir))


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a DataFrame to a new directory as RFC 4180 CSV with a header, serializing nested columns as JSON.

    Nulls are written as empty fields, and empty strings as a pair of double quotes.
    """
    json_columns = {
        name: F.to_json(name)
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "struct", "map"))
    }
    df.withColumns(json_columns).write.partitionBy(*partition_by).csv(path, **_RFC_4180)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files in the format written by ``write_csv``, failing on a mismatched header or malformed field."""
    # Spark reads empty strings as null unless nullValue is set to something else.
    return spark.read.csv(
        path,
        schema,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_RFC_4180
    )
