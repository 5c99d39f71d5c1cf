"""Input tables: one Parquet file or directory per table, named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marque.schemas import TABLE_SCHEMAS


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files with the table's declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def stream_parquet(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's Parquet files as a stream, including files added later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    """Read a table from the input directory."""
    return read_parquet(spark, f"{input_dir}/{table_name}.parquet", table_name)


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table from the input directory as a stream."""
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return stream_parquet(
        spark, f"{input_dir}/{{{table_name}.parquet}}", table_name, files_per_batch
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows. Arrow embeds them in the query plan, so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )
