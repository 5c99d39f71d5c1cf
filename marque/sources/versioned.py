"""Versioned job output tables, stored as plain Parquet with a new directory per write.

A write is committed once a numbered manifest in ``_versions`` references its directory. A failed write therefore leaves
the table unchanged, a job can read a table while writing its next version, and nothing is ever deleted or overwritten.
The latest manifest holds the full table state, so the version history is never listed. Each table supports only one
writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marque.plans.joins import build_key_filter, null_safe_join
from marque.sources.folders import exists, glob, read_text_file, write_text_file_atomic
from marque.sources.tables import create_local_dataframe

# Compact this many same-level deltas into one directory at the next level, which limits write amplification.
COMPACT_AT = 16


class Batch(NamedTuple):
    """A micro-batch identifier: stream name, checkpoint query ID and batch number."""

    stream: str
    query_id: str
    number: int


class _Version(NamedTuple):
    """A manifest: active directories, their compaction levels (None for a snapshot) and each stream's last batch."""

    number: int
    folders: list[str]
    levels: list[int | None]
    batches: dict[str, Batch]


@dataclass(frozen=True)
class VersionedTable:
    """A table made up of its latest full snapshot and subsequent deltas. With ``keys``, added rows are upserted."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def replace(
        self, rows: DataFrame, partitions: Iterable[Sequence[str]] = ()
    ) -> None:
        """Replace the table contents with ``rows``. The listed ``partitions`` get a readable directory even if empty."""
        latest = self._latest()
        snapshot_dir = self._write(rows, latest)
        for values in partitions:
            segments = (
                f"{column}={value}" for column, value in zip(self.partition_by, values)
            )
            if not exists(
                self.spark,
                partition_path := "/".join([self.path, snapshot_dir, *segments]),
            ):
                self._empty().drop(*self.partition_by).write.parquet(partition_path)
        self._commit(
            _Version(latest.number + 1, [snapshot_dir], [None], latest.batches)
        )

    def add(self, rows: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Append rows, or upsert them if the table has keys, and return them as stored."""
        latest = self._latest()
        delta_dir = self._write(rows, latest)
        data_dirs = [*latest.folders, delta_dir]
        levels = [*latest.levels, 0]
        while levels[-COMPACT_AT:] == [levels[-1]] * COMPACT_AT:
            deltas = self._scan(data_dirs[-COMPACT_AT:])
            data_dirs[-COMPACT_AT:] = [
                self._write(self._newest(deltas) if self.keys else deltas, latest)
            ]
            levels[-COMPACT_AT:] = [levels[-1] + 1]
        batches = latest.batches | {batch.stream: batch} if batch else latest.batches
        self._commit(_Version(latest.number + 1, data_dirs, levels, batches))
        return self._scan([delta_dir]).drop("version")

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the result.

        ``only`` contains a subset of the key columns and restricts the result to matching rows. The filter is applied
        at scan time, so looking up a few keys shuffles only their rows.
        """
        data_dirs = self._latest().folders
        if not data_dirs:
            return self._empty()
        key_filter = (lambda rows: rows) if only is None else build_key_filter(only)
        if not self.keys or len(data_dirs) == 1:
            return key_filter(self._scan(data_dirs)).drop("version")

        base = key_filter(self._scan(data_dirs[:1]))
        deltas = key_filter(self._scan(data_dirs[1:]))
        if len(data_dirs) > 2:
            deltas = self._newest(deltas)
        unchanged = null_safe_join(
            base, deltas.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged.union(deltas).drop("version")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return exists(self.spark, self._note(1))

    def stored_rows(self) -> int:
        """Count the rows in the active data files, including superseded rows, without reading any columns."""
        data_dirs = self._latest().folders
        return self._scan(data_dirs).count() if data_dirs else 0

    def last_batch(self, stream_name: str) -> Batch | None:
        """Return the last micro-batch committed by the named stream, if any."""
        batch_fields = self._latest().batches.get(stream_name)
        return Batch(*batch_fields) if batch_fields else None

    def folders(self) -> list[str]:
        """Return the active data directories, oldest first. All other data directories are obsolete."""
        return [f"{self.path}/{data_dir}" for data_dir in self._latest().folders]

    def partition_values(self) -> set[str]:
        """Return the values of the first partition column that have a partition directory."""
        column = self.partition_by[0]
        statuses = (
            status
            for data_dir in self.folders()
            for status in glob(self.spark, f"{data_dir}/{column}=*")
        )
        return {status.getPath().getName().partition("=")[2] for status in statuses}

    def _note(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def _latest(self) -> _Version:
        """Load the latest manifest using exponential and binary search, which relies on contiguous version numbers."""
        upper_bound = 1
        while exists(self.spark, self._note(upper_bound)):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not exists(self.spark, self._note(n)),
        )
        if first_missing == 1:
            return _Version(0, [], [], {})
        return _Version(
            **json.loads(read_text_file(self.spark, self._note(first_missing - 1)))
        )

    def _commit(self, version: _Version) -> None:
        write_text_file_atomic(
            self.spark, self._note(version.number), json.dumps(version._asdict())
        )

    def _write(self, rows: DataFrame, latest: _Version) -> str:
        """Write a directory for the next version and return its name, randomized to avoid reusing a failed write's."""
        data_dir = f"version={latest.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        typed_rows = rows.to(StructType.fromDDL(self.schema))
        typed_rows.write.parquet(
            f"{self.path}/{data_dir}", partitionBy=list(self.partition_by)
        )
        return data_dir

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        schema = StructType.fromDDL(f"{self.schema}, version string")
        paths = (f"{self.path}/{d}" for d in data_dirs)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*rows.columns), "version").alias("row"))
            .select("row.*")
        )

    def _empty(self) -> DataFrame:
        return create_local_dataframe(self.spark, [], self.schema)
