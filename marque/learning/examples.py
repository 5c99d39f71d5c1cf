"""Labelled training examples, organized into named splits.

A split is a training set and its validation rows: a cross-validation fold, the pairs for one make, or all examples
for one label. Storing all splits in one table lets their models be trained in the same passes over the data.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marque.functions.aggregates import total
from marque.functions.arrays import array_literal
from marque.functions.vins import section
from marque.learning.blocks import BLOCK_SCHEMA, Block, chunk_train_validation_rows
from marque.learning.vectorizers import VECTORIZERS
from marque.operators.vocabulary import Vocabulary
from marque.plans.staging import materialize
from marque.sources.tables import create_local_dataframe

# Name of the split that contains all examples.
FULL_SPLIT = "all"

# Maximum classes per model. The driver only holds class lists for the models currently being trained.
MAX_CLASSES = 1 << 16

# Cost is measured in scores, one per row, class and model. Smaller workloads do not justify a separate task.
MIN_SCORES_PER_TASK = 1 << 19

# Fixed overhead per tree, in scores, regardless of row count.
_SCORES_PER_TREE = 1 << 13

# Limits applied separately to a partition's training and validation rows, and therefore to any block built from it.
MAX_BLOCK_ROWS = 1 << 18
MAX_BLOCK_SCORES = 1 << 24

# Maximum feature entries per block. Tasks process one block at a time, and indexing uses memory for every entry.
MAX_BLOCK_ENTRIES = 1 << 19


def to_examples(
    rows: DataFrame,
    label: str,
    split: Column | str = FULL_SPLIT,
    held_out: Column | bool = False,
    key: str = "vin",
) -> DataFrame:
    """Convert labelled rows to the ``Examples`` input schema, dropping rows with a null key, label or split."""
    return rows.select(
        F.lit(split).cast("string").alias("split"),
        F.lit(held_out).alias("held_out"),
        section(key).alias("text"),
        F.col(label).cast("string").alias("label"),
        F.lit(1).alias("weight"),
    ).dropna()


@dataclass(frozen=True)
class SplitStats:
    """Row and class counts for a split. ``classes`` is the number of distinct labels in its training rows."""

    classes: int = 0
    train_rows: int = 0
    valid_rows: int = 0
    distinct_train_rows: int = 0
    distinct_valid_rows: int = 0

    @property
    def work(self) -> int:
        """Estimated cost of one pass for one model, in scores."""
        return (self.distinct_train_rows + _SCORES_PER_TREE) * self.classes

    def block_count(self, num_models: int, scores_per_task: float) -> int:
        """Return the block count needed to balance tasks and keep training and validation blocks within limits."""
        num_rows = max(self.distinct_train_rows, self.distinct_valid_rows)
        num_classes = self.classes
        min_blocks = math.ceil(
            num_rows / min(MAX_BLOCK_ROWS, MAX_BLOCK_SCORES / num_classes)
        )
        return max(
            min_blocks,
            round(
                num_models * num_classes * self.distinct_train_rows / scores_per_task
            ),
        )


class Examples:
    """Rows of ``(split, held_out, text, label, weight)``, materialized to shared storage.

    Duplicate examples are first aggregated into one weighted row. Many vehicles share an attribute section, so this
    greatly reduces the data size and eliminates hot keys while preserving each row's contribution.
    """

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        aggregated_df = rows.groupBy("split", "held_out", "text", "label").agg(
            F.sum("weight").alias("weight")
        )
        self._rows = materialize(aggregated_df)
        self._vocabularies: dict[str, Vocabulary | None] = {}
        self._blocks: dict[tuple[str, str], DataFrame] = {}
        self.splits = self._describe_splits()

    def split(self, name: str) -> SplitStats:
        """Return statistics for the named split, or zero counts if it has no rows."""
        return self.splits.get(name, SplitStats())

    def vocabulary(self, vectorizer: str) -> Vocabulary | None:
        """Return the vocabulary, fitted once per split on training rows only and cached for all candidates."""
        if vectorizer not in self._vocabularies:
            self._vocabularies[vectorizer] = VECTORIZERS[vectorizer].fit(
                self._rows.where("NOT held_out")
            )
        return self._vocabularies[vectorizer]

    def labels(self, splits: Collection[str]) -> dict[str, list[str]]:
        """Return the training labels of each given split, in descending order of frequency."""
        label_counts = (
            self._training_rows(splits)
            .groupBy("split", "label")
            .agg(F.sum("weight"))
            .collect()
        )
        labels = {split: [] for split in splits}
        for split, label, _ in sorted(label_counts, key=lambda row: (-row[2], row[1])):
            labels[split].append(label)
        return labels

    def blocks(
        self, model_keys: Sequence[tuple[str, str]], labels: Mapping[str, list[str]]
    ) -> DataFrame:
        """Return the blocks for models given as ``(split, vectorizer)`` pairs, materializing each pair only once."""
        fits_by_key = defaultdict(list)
        missing_block_counts = defaultdict(dict)
        for fit_index, model_key in enumerate(model_keys):
            fits_by_key[model_key].append(fit_index)
        total_cost = sum(self.splits[split].work for split, _ in model_keys)
        parallelism = self.spark.sparkContext.defaultParallelism
        scores_per_task = max(MIN_SCORES_PER_TASK, total_cost / parallelism)
        for (split, vectorizer), fits in fits_by_key.items():
            if (split, vectorizer) not in self._blocks:
                missing_block_counts[vectorizer][split] = self.splits[
                    split
                ].block_count(len(fits), scores_per_task)
        if missing_block_counts:
            packed_df = materialize(
                reduce(
                    DataFrame.union,
                    (
                        self._pack(*item, labels)
                        for item in missing_block_counts.items()
                    ),
                )
            )
            self._blocks = dict.fromkeys(fits_by_key, packed_df) | self._blocks

        entries = [
            {"model": f"{vectorizer}/{split}", "fits": fits}
            for (split, vectorizer), fits in fits_by_key.items()
        ]
        fits_lookup = F.map_from_entries(
            array_literal(entries, "struct<model: string, fits: array<int>>")
        )
        blocks_df = (
            reduce(
                DataFrame.union,
                dict.fromkeys(self._blocks[model_key] for model_key in fits_by_key),
            )
            .withColumn(
                "fits",
                F.try_element_at(fits_lookup, F.concat_ws("/", "vectorizer", "split")),
            )
            .where(F.col("fits").isNotNull())
            .drop("vectorizer")
        )
        max_tasks = max(1, total_cost // MIN_SCORES_PER_TASK)
        return blocks_df.coalesce(max_tasks) if max_tasks < parallelism else blocks_df

    def _training_rows(self, splits: Collection[str]) -> DataFrame:
        return self._rows.where(~F.col("held_out") & F.col("split").isin(list(splits)))

    def _describe_splits(self) -> dict[str, SplitStats]:
        held_out = F.col("held_out")
        stats_df = self._rows.groupBy("split").agg(
            F.count_distinct(F.when(~held_out, F.col("label"))),
            *(total("weight", where=condition) for condition in (~held_out, held_out)),
            *(F.count_if(condition) for condition in (~held_out, held_out)),
        )
        stats_by_split = {
            name: SplitStats(*counts) for name, *counts in stats_df.collect()
        }
        if any(stats.classes > MAX_CLASSES for stats in stats_by_split.values()):
            raise ValueError(
                f"A model would have over {MAX_CLASSES} classes. Map the label to fewer values."
            )
        return stats_by_split

    def _pack(
        self,
        vectorizer_name: str,
        block_counts: Mapping[str, int],
        labels: Mapping[str, list[str]],
    ) -> DataFrame:
        """Hash each split into its own partition range, then pack partitions into training and validation blocks."""
        counts = list(block_counts.values())
        # One row per split being trained.
        partition_ranges_df = create_local_dataframe(
            self.spark,
            zip(block_counts, accumulate(counts, initial=0), counts),
            "split string, first int, blocks int",
        )
        assigned_df = (
            self._rows.join(F.broadcast(partition_ranges_df), "split")
            .withColumn(
                "block",
                (F.col("first") + F.pmod(F.xxhash64("text", "label"), "blocks")).cast(
                    "int"
                ),
            )
            .drop("first", "blocks")
        )
        vectorizer = VECTORIZERS[vectorizer_name]
        vocabulary = self.vocabulary(vectorizer_name)
        if vectorizer.in_python or (vocabulary and not vocabulary.is_broadcast):
            # Repartition last: a shuffle join would lose the partitioning, and two Python steps in one task would
            # double an executor's Python workers.
            features_df = vectorizer.with_features(
                assigned_df, vocabulary
            ).repartitionById(sum(counts), "block")
        else:
            features_df = vectorizer.with_features(
                assigned_df.repartitionById(sum(counts), "block"), vocabulary
            )
        thresholds = vectorizer.borders(self._training_rows(block_counts), vocabulary)
        max_entries = MAX_BLOCK_ENTRIES

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_train_validation_rows(batches, max_entries):
                split = chunk["split"][0].as_py()
                yield Block.of_examples(
                    chunk, labels[split], thresholds.get(split)
                ).packed()
                # Otherwise Arrow's pool would retain the memory freed after indexing through the worker's later passes.
                pa.default_memory_pool().release_unused()

        packed_df = features_df.drop("text", "block").mapInArrow(
            pack_partition, from_arrow_schema(BLOCK_SCHEMA)
        )
        return packed_df.withColumn("vectorizer", F.lit(vectorizer_name))
