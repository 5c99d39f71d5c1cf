"""Split labelled rows into cross-validation folds, numbered from 1.

Stratified folds sort all rows by class and assign them round-robin, which balances the folds both within each class
and overall. The sort is range-partitioned, so a large class is distributed across many tasks.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marque.functions.aggregates import most_frequent, total
from marque.functions.vins import section
from marque.plans.joins import lookup_join
from marque.plans.ordering import with_row_index, with_exclusive_prefix_sum

logger = logging.getLogger(__name__)

N_SPLITS = 5
SEED = 1
_MAX_CLASSES_IN_WARNING = 20


def round_robin_fold(index: Column | str, n_splits: int = N_SPLITS) -> Column:
    """Map an integer to a fold number using round-robin assignment."""
    return (F.pmod(index, n_splits) + 1).cast("int")


@dataclass(frozen=True)
class StratifiedFolds:
    """Stratified k-fold splitter. Fold sizes differ by at most 1, both within each class and overall.

    With ``shuffle``, each class is ordered by a seeded hash of the row id, so folds do not depend on the table's
    physical layout. Otherwise, each class is ordered by id and split into contiguous ranges, starting with fold 1.

    With ``group``, rows with the same value in that column stay in the same fold. Groups are then balanced instead of
    rows, with each group stratified by its most frequent label.
    """

    n_splits: int = N_SPLITS
    shuffle: bool = True
    seed: int = SEED
    group: str | None = None

    def __post_init__(self) -> None:
        if self.n_splits < 2:
            raise ValueError(
                f"Cross-validation needs at least 2 folds, not {self.n_splits}."
            )

    @property
    def numbers(self) -> range:
        """The fold numbers, from 1 to ``n_splits``."""
        return range(1, self.n_splits + 1)

    def assign(
        self, rows: DataFrame, label: str, id_cols: Sequence[str], nested: bool = False
    ) -> DataFrame:
        """Add a ``fold`` column. ``id_cols`` must uniquely identify each row.

        With ``nested``, also add ``inner_folds``: the row's inner fold in each outer fold's training set, or null for
        its own outer fold. Both levels are derived from a single sort.
        """
        if self.group:
            return self._assign_groups(rows, label, id_cols, nested)
        assigned, get_inner_fold = (self._deal if self.shuffle else self._cut)(
            rows, label, id_cols
        )
        if not nested:
            return assigned.select(*rows.columns, "fold")
        inner_folds = F.array(
            *(
                F.when(F.col("fold") != outer, get_inner_fold(outer))
                for outer in self.numbers
            )
        )
        return assigned.select(*rows.columns, "fold", inner_folds.alias("inner_folds"))

    def warn_of_small_classes(self, rows: DataFrame, label: str) -> None:
        """Log a warning with the number of classes too small to appear in every fold, listing the first few."""
        small_classes = (
            rows.groupBy(label).count().filter(F.col("count") < self.n_splits)
        )
        examples = [
            row[label]
            for row in small_classes.orderBy(label).head(_MAX_CLASSES_IN_WARNING)
        ]
        if examples:
            message = "%d values of %s have fewer rows than the %d folds, among them %s. list_classes marks them all."
            logger.warning(
                message, small_classes.count(), label, self.n_splits, examples
            )

    def _dealt_to(self, n_rows: Column, n_folds: int) -> Column:
        """Count how many of the first ``n_rows`` sorted rows are assigned round-robin to folds 1 to ``n_folds``."""
        full_rounds = F.call_function("div", n_rows, F.lit(self.n_splits))
        return full_rounds * n_folds + F.least(n_rows % self.n_splits, F.lit(n_folds))

    def _left_without(self, n_rows: Column, fold: int) -> Column:
        """Count how many of the first ``n_rows`` sorted rows are assigned round-robin to folds other than ``fold``."""
        return n_rows - F.call_function(
            "div", n_rows + (self.n_splits - fold), F.lit(self.n_splits)
        )

    def _deal(
        self, rows: DataFrame, label: str, id_cols: Sequence[str]
    ) -> tuple[DataFrame, Callable[[int], Column]]:
        """Assign shuffled folds round-robin. Inner folds repeat the assignment on the rows outside the outer fold."""
        indexed = with_row_index(
            rows, [label, F.xxhash64(F.lit(self.seed), *id_cols), *id_cols], "_place"
        )
        row_index = F.col("_place")

        def get_inner_fold(outer: int) -> Column:
            return round_robin_fold(self._left_without(row_index, outer), self.n_splits)

        return (
            indexed.withColumn("fold", round_robin_fold(row_index, self.n_splits)),
            get_inner_fold,
        )

    def _cut(
        self, rows: DataFrame, label: str, id_cols: Sequence[str]
    ) -> tuple[DataFrame, Callable[[int], Column]]:
        """Assign unshuffled folds as contiguous ranges with round-robin sizes, ordering classes by first appearance."""
        indexed = with_row_index(rows, [label, *id_cols], "_place")
        class_stats = indexed.groupBy(label).agg(
            F.min("_place").alias("_top"),
            F.count("*").alias("_size"),
            F.min(F.struct(*id_cols)).alias("_first"),
        )
        class_stats = with_exclusive_prefix_sum(
            class_stats, ["_first"], "_size", "_start"
        )
        rank = F.col("_place") - F.col("_top")
        start = F.col("_start")
        end = F.col("_start") + F.col("_size")

        def get_inner_fold(outer: int) -> Column:
            inner_start = self._left_without(start, outer)
            inner_end = self._left_without(end, outer)
            held_out_before = F.when(
                F.col("fold") > outer, F.col("_size") - (inner_end - inner_start)
            ).otherwise(0)
            return self._run_of(rank - held_out_before, inner_start, inner_end)

        joined = lookup_join(indexed, class_stats, [label], salt_by=id_cols)
        return joined.withColumn("fold", self._run_of(rank, start, end)), get_inner_fold

    def _run_of(self, rank: Column, start: Column, end: Column) -> Column:
        """Return the fold for the row at ``rank`` within a class that spans the global positions ``[start, end)``."""
        past_fold_ends = (
            rank >= self._dealt_to(end, fold) - self._dealt_to(start, fold)
            for fold in self.numbers[:-1]
        )
        return sum(
            (is_past_end.cast("int") for is_past_end in past_fold_ends), F.lit(1)
        )

    def _assign_groups(
        self, rows: DataFrame, label: str, id_cols: Sequence[str], nested: bool
    ) -> DataFrame:
        label_counts = rows.groupBy(self.group, label).count()
        group_labels = label_counts.groupBy(self.group).agg(
            most_frequent(label, "count").alias(label)
        )
        group_folds = (
            replace(self, group=None)
            .assign(group_labels, label, [self.group], nested)
            .drop(label)
        )
        return lookup_join(rows, group_folds, [self.group], salt_by=id_cols)


def explode_nested_folds(nested: DataFrame) -> DataFrame:
    """Explode nested folds into one row per input row and ``outer_fold``, with its ``role`` and ``inner_fold``."""
    role = F.when(F.col("inner_fold").isNull(), "valid").otherwise("train")
    return (
        nested.select(
            "*", F.posexplode("inner_folds").alias("outer_fold", "inner_fold")
        )
        .withColumns({"outer_fold": F.col("outer_fold") + 1, "role": role})
        .drop("fold", "inner_folds")
    )


def assign_hash_folds(
    rows: DataFrame, id_cols: Sequence[str], n_splits: int = N_SPLITS, seed: int = SEED
) -> DataFrame:
    """Add a ``fold`` column by hashing the row id.

    Folds are balanced only on average, but need no shuffle and remain stable as rows are added.
    """
    return rows.withColumn(
        "fold", round_robin_fold(F.xxhash64(F.lit(seed), *id_cols), n_splits)
    )


def list_classes(
    rows: DataFrame, label: str, order_col: str, n_splits: int = N_SPLITS
) -> DataFrame:
    """List the classes, indexed by first appearance, with their sizes and a flag for those too small to stratify."""
    class_sizes = rows.groupBy(label).agg(
        F.count("*").alias("pairs"), F.min(order_col).alias("first")
    )
    classes = with_row_index(class_sizes, ["first"])
    return classes.select(
        label,
        F.col("position").cast("int").alias("class_index"),
        "pairs",
        (F.col("pairs") / classes.agg(F.sum("pairs")).scalar()).alias("share"),
        (F.col("pairs") < n_splits).alias("too_small"),
    )


def measure_fold_leakage(
    rows: DataFrame, label: str = "model", key: str = "vin"
) -> DataFrame:
    """Count each fold's rows, those sharing a key or attribute section with another fold, and those with unseen labels.

    Counting values that occur in only one fold avoids a join back to the rows, since all remaining rows share their
    value with another fold. The ``fold`` column itself is counted the same way, which gives the fold size.
    """
    attributes = F.array(
        F.col("fold").cast("string"), key, section(key), F.col(label).cast("string")
    )
    single_fold_values = (
        rows.select("fold", F.posexplode(attributes).alias("trait", "value"))
        .groupBy("trait", "value")
        .agg(
            F.min("fold").alias("fold"),
            F.max("fold").alias("last_fold"),
            F.count("*").alias("rows"),
        )
        .filter(F.col("fold") == F.col("last_fold"))
    )
    fold_size, n_unseen_key, n_unseen_section, n_unseen_label = (
        total("rows", F.col("trait") == i) for i in range(4)
    )
    return single_fold_values.groupBy("fold").agg(
        fold_size.alias("valid_rows"),
        (fold_size - n_unseen_key).alias(f"seen_{key}"),
        (fold_size - n_unseen_section).alias("seen_section"),
        n_unseen_label.alias(f"unseen_{label}"),
    )
