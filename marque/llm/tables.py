"""Corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``.

* ``documents`` has an integer ``doc_id`` and a ``text``. The optional ``n_chars`` column is the text length.
* ``labels`` has a ``doc_id`` and a ``quality`` of 0 or 1 for a subset of the documents.
* ``pages`` has a ``page_id`` and the ``url`` that the page was fetched from.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.sources.folders import exists


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table without enforcing a schema, so that extra columns pass through the pipeline."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def describe_files(spark: SparkSession, data_dir: str, table_name: str) -> dict | None:
    """Return a table's file count, total size and metadata checksum, or None if the table does not exist.

    The checksum covers file paths, sizes and modification times. No file is opened, so this is cheap at any size.
    """
    if not exists(spark, path := f"{data_dir}/{table_name}.parquet"):
        return None
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    checksum = F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias(
        "checksum"
    )
    return (
        files.agg(F.count("*").alias("files"), F.sum("length").alias("bytes"), checksum)
        .first()
        .asDict()
    )
