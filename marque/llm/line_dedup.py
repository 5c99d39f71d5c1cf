"""Deduplicate lines across documents using only DataFrame functions.

Hashes of previously seen lines are stored in sorted runs, as in an LSM tree. Each batch is sort-merge anti-joined
against every run, and its remaining hashes form a new level-0 run. Once a level has enough runs, they are compacted
into one run at the next level, so the run count is logarithmic in the number of batches. Runs are bucketed Parquet
tables, so joins shuffle only the incoming batch.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.llm.columns import WHITE_SPACE, ascii_lower, left_join_results
from marque.plans.joins import unique_column_name
from marque.plans.staging import (
    new_staging_path,
    get_shuffle_partitions,
    materialize_to_parquet,
)
from marque.sources.folders import glob

# Use 128-bit line hashes, since 64-bit hashes would collide in a large corpus.
_HASH_COLUMNS = ["high", "low"]
_RUN_NAME_PATTERN = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)-\w+")


class Run(NamedTuple):
    """A sorted table ``(high, low, doc_id, batch)`` of the lines first seen in batches ``first`` through ``last``."""

    first: int
    last: int
    level: int
    buckets: int
    path: str


def _lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _document_key_columns() -> dict[str, Column]:
    """Return the document join keys. The text hash distinguishes rows with the same ID but different text."""
    return {"doc_id": F.col("doc_id").cast("bigint"), "edition": F.xxhash64("text")}


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return ``(doc_id, edition, line_no, high, low)`` for each trimmed line of at least ``min_length`` code points."""
    keyed = docs.filter(F.col("doc_id").isNotNull()).select(
        "text", *(v.alias(k) for k, v in _document_key_columns().items())
    )
    return (
        keyed.select(
            "doc_id", "edition", F.posexplode(_lines()).alias("line_no", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .filter(F.length("line") >= min_length)
        .withColumn("line", ascii_lower(F.col("line")))
        .withColumns({"high": F.xxhash64("line"), "low": F.xxhash64(F.lit(1), "line")})
        .drop("line")
    )


def _drop_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Remove the lines ``(doc_id, edition, line_no)`` from their texts. This is the only step that shuffles text."""
    line_nos_col = unique_column_name(docs, "numbers")
    lines_col = unique_column_name(docs, "lines")
    duplicates_by_doc = duplicates.groupBy(*_document_key_columns()).agg(
        F.collect_set("line_no").alias(line_nos_col)
    )
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), line_nos_col
    )
    deduped_text = F.array_join(
        F.transform(retained_line_nos, lambda line_no: F.col(lines_col)[line_no]), "\n"
    )
    results = {
        "text": F.when(F.col(line_nos_col).isNull(), F.col("text")).otherwise(
            deduped_text
        ),
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.coalesce(F.array_size(line_nos_col), F.lit(0)).cast("bigint"),
    }
    return (
        left_join_results(docs, duplicates_by_doc, _document_key_columns())
        .withColumn(lines_col, _lines())
        .withColumns(results)
        .drop(line_nos_col, lines_col)
    )


@dataclass(frozen=True)
class LineIndex:
    """A directory of sorted runs. It supports one writer at a time and must always use the same ``min_length``.

    A run becomes visible once its write completes. Nothing is deleted: runs superseded by compaction are no longer
    read and can be left to a retention policy. The first run uses the shuffle partition count as its bucket count, and
    later runs inherit it.
    """

    spark: SparkSession
    path: str
    min_length: int = 10
    runs_per_level: int = 2

    def __post_init__(self) -> None:
        if self.runs_per_level < 2:
            raise ValueError("Compacting needs at least two runs per level.")

    def dedup_batch(self, docs: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate a batch like ``dedup_lines``, also dropping every line seen in an earlier batch.

        Batch IDs must increase. Replaying a batch with its original ID is idempotent, so a job or stream can safely
        retry after a failure.
        """
        return _drop_lines(
            docs,
            self.admit(
                materialize_to_parquet(_hash_lines(docs, self.min_length)), batch_id
            ),
        )

    def admit(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Write the new hashes from a batch's materialized lines as a run, and return the duplicate lines to drop."""
        if not any(run.last >= batch_id for run in self.runs()):
            self._compact()
            runs = self.runs()
            n_buckets = runs[0].buckets if runs else get_shuffle_partitions(self.spark)
            new_hashes = lines.groupBy(*_HASH_COLUMNS).agg(
                F.min("doc_id").alias("doc_id")
            )
            for run in runs:
                new_hashes = new_hashes.join(
                    self._read(run).select(*_HASH_COLUMNS).hint("merge"),
                    _HASH_COLUMNS,
                    "left_anti",
                )
            self._write(
                new_hashes.withColumn("batch", F.lit(batch_id).cast("bigint")),
                batch_id,
                batch_id,
                0,
                n_buckets,
            )
        batch_runs = [run for run in self.runs() if run.first <= batch_id <= run.last]
        if not batch_runs:
            raise ValueError(f"Batch {batch_id} comes after one with a higher number.")
        # Including doc_id in the join key spreads frequent lines across tasks and avoids skew.
        return lines.join(
            self._read(batch_runs[0]).filter(F.col("batch") == batch_id),
            [*_HASH_COLUMNS, "doc_id"],
            "left_anti",
        )

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        names = (
            marker.getPath().getParent().getName()
            for marker in glob(self.spark, f"{self.path}/*/_SUCCESS")
        )
        committed = [
            Run(*map(int, m.groups()), f"{self.path}/{m[0]}")
            for m in map(_RUN_NAME_PATTERN.fullmatch, names)
            if m
        ]
        active = []
        for run in sorted(committed, key=lambda run: (run.first, -run.level)):
            if not active or run.first > active[-1].last:
                active.append(run)
        return active

    def _compact(self) -> None:
        while (
            len(latest_runs := self.runs()[-self.runs_per_level :])
            == self.runs_per_level
        ):
            first_run = latest_runs[0]
            if first_run.level != latest_runs[-1].level:
                return
            merged = reduce(DataFrame.union, map(self._read, latest_runs))
            self._write(
                merged,
                first_run.first,
                latest_runs[-1].last,
                first_run.level + 1,
                first_run.buckets,
            )

    def _write(
        self,
        hashes: DataFrame,
        first_batch: int,
        last_batch: int,
        level: int,
        n_buckets: int,
    ) -> None:
        path = f"{self.path}/batches-{first_batch}-{last_batch}-level-{level}-buckets-{n_buckets}-{uuid.uuid4().hex}"
        writer = (
            hashes.repartition(n_buckets, *_HASH_COLUMNS)
            .write.bucketBy(n_buckets, *_HASH_COLUMNS)
            .sortBy(*_HASH_COLUMNS)
        )
        with self._table_name() as name:
            writer.saveAsTable(name, format="parquet", path=path)

    def _read(self, run: Run) -> DataFrame:
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (high bigint, low bigint, doc_id bigint, batch bigint) USING parquet "
                f"CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, as bucketing needs a catalog entry. External table files survive the drop."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def dedup_lines(docs: DataFrame, min_length: int = 10, batches: int = 4) -> DataFrame:
    """Remove cross-document duplicate lines from ``text``, and add ``n_lines`` (original count) and ``n_dropped``.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing ASCII letters. A
    normalized line of at least ``min_length`` code points is kept only in the lowest ``doc_id`` that contains it,
    including any repeats there. Null or empty text counts as one empty line and is unchanged; text with every line
    removed becomes empty. Rows with the same ID count as one document. Rows with a null ID are skipped and keep all lines.

    The corpus is processed through a new index in ``batches`` ascending ID ranges, which does not affect the result.
    """
    spark = docs.sparkSession
    quantiles = [i / batches for i in range(batches)]
    starts = docs.agg(F.percentile_approx("doc_id", quantiles, 100)).first()[0] or [0]
    batch_id = sum(
        ((F.col("doc_id") >= start).cast("int") for start in starts[1:]), F.lit(0)
    )
    lines = materialize_to_parquet(
        _hash_lines(docs, min_length).withColumn("batch", batch_id)
    )
    index = LineIndex(spark, new_staging_path(spark, "line-index"), min_length)
    duplicates = [
        index.admit(lines.filter(F.col("batch") == n).drop("batch"), n)
        for n in range(len(starts))
    ]
    return _drop_lines(docs, reduce(DataFrame.union, duplicates))
