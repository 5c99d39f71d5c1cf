"""Parse the lines of supplier files into typed records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.delimited import (
    parse_year,
    split_fields,
    unquote,
    normalize_nulls,
)
from marque.plans.joins import lookup_join
from marque.plans.ordering import with_exclusive_prefix_sum
from marque.plans.staging import materialize
from marque.schemas import RECORD_COLUMNS

HEADER = "header"
EMPTY = "empty"
REJECTED = "rejected"
LOADED = "loaded"


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header line number, field count, and the position of each record column."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        F.transform(split_fields(F.min_by("line", "line_no")), unquote).alias("names"),
    )
    positions = F.array(
        *(
            (F.array_position("names", column) - 1).cast("int")
            for column in RECORD_COLUMNS
        )
    )
    return headers.select(
        "file_name",
        "header_no",
        F.array_size("names").alias("width"),
        positions.alias("places"),
    )


def _parse_field(column: str) -> Column:
    text = unquote(F.col(column))
    return parse_year(text) if column == "year" else normalize_nulls(text)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Assign a status to each ``(file_name, line_no, line)`` row and parse loaded lines into record columns.

    A file's first line is its header and names the columns, in any order. A line is rejected if it has malformed
    quoting or more fields than the header, or if the header cannot be parsed. Missing trailing fields are null.
    Lines that were not loaded keep their raw text for inspection. An input row may represent a multiline record,
    in which case ``last_line`` holds its final line number.

    Only the layouts are shuffled: each line is parsed in its input partition, regardless of file size.
    """
    fields, line = F.col("fields"), F.col("line")
    status = (
        F.when(F.col("line_no") == F.col("header_no"), HEADER)
        .when(line == "", EMPTY)
        .when(F.array_size(fields) <= F.col("width"), LOADED)
        .otherwise(REJECTED)
    )
    is_loaded = F.col("status") == LOADED
    return (
        lookup_join(
            lines, infer_file_layouts(lines), ["file_name"], salt_by=["line_no"]
        )
        .withColumn("fields", split_fields(line))
        .withColumn("status", status)
        .withColumns(
            {
                name: F.when(is_loaded, F.get(fields, F.col("places")[i]))
                for i, name in enumerate(RECORD_COLUMNS)
            }
        )
        .select(
            "file_name",
            "line_no",
            "status",
            *(_parse_field(column).alias(column) for column in RECORD_COLUMNS),
            F.when(~is_loaded, line).alias("line"),
            F.col("last_line" if "last_line" in lines.columns else "line_no").alias(
                "last_line"
            ),
        )
    )


def with_record_ids(lines: DataFrame) -> DataFrame:
    """Add a unique ``record_id`` that orders lines by file name, then line number."""
    line_ranges = lines.groupBy("file_name").agg(
        F.min("line_no").alias("first_line"),
        (F.max("line_no") - F.min("line_no") + 1).alias("span"),
    )
    prefix_sums = with_exclusive_prefix_sum(
        materialize(line_ranges), ["file_name"], "span", "before"
    )
    offsets = prefix_sums.select(
        "file_name", (F.col("before") - F.col("first_line")).alias("shift")
    )
    joined = lookup_join(lines, offsets, ["file_name"], salt_by=["line_no"])
    return joined.withColumn("record_id", F.col("line_no") + F.col("shift")).drop(
        "shift"
    )


def count_lines_by_status(parsed_lines: DataFrame) -> DataFrame:
    """Count the loaded, rejected and empty lines in each file."""
    counts = (
        F.count_if(F.col("status") == status).alias(f"{status}_lines")
        for status in (LOADED, REJECTED, EMPTY)
    )
    return parsed_lines.groupBy("file_name").agg(*counts)
