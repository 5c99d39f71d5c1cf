"""Accumulate trained trees into a table and apply them to rows one forest slice at a time."""

import sys
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from marque.learning.blocks import Layer, RowIndex, Tree, parse_condition
from marque.plans.staging import materialize_to_parquet
from marque.sources.tables import create_local_dataframe

# Approximate limit on leaves (6 bytes each) held on the driver or broadcast at once. Models may be larger.
LEAVES_AT_ONCE = 1 << 24

# Fixed memory overhead per tree, measured in leaves.
TREE_OVERHEAD_LEAVES = 64

TREES_SCHEMA = (
    "split string, iteration int, target int, label string, "
    "tests array<string>, leaves array<int>, leaf_values array<float>"
)

# A row's best class so far, that class's score, and the partial score of the class currently being evaluated.
PREDICTION_STATE_SCHEMA = "struct<label: string, score: float, unfinished: float>"

# A subset of each split's trees, ordered by class and iteration. Only the last tree of a class carries its label.
ForestSlice = Mapping[str, list[tuple[Tree, str | None]]]


def get_layer_size(layer: Layer) -> int:
    """Return the size of a layer in leaves, including per-tree overhead."""
    return sum(TREE_OVERHEAD_LEAVES + len(leaves) for _, leaves, _ in layer)


class ForestBuilder:
    """Buffer one model's layers on the driver, spilling to shared storage above ``max_buffered_leaves``."""

    def __init__(
        self,
        spark: SparkSession,
        split: str,
        labels: Sequence[str],
        max_buffered_leaves: int,
    ):
        self._spark = spark
        self._split = split
        self._labels = labels
        self._allowance = max_buffered_leaves
        self._stored = []
        self._held = []
        self._held_size = 0
        self.iterations = self.size = 0

    def add(self, layer: Layer) -> None:
        """Append the next layer and spill the buffer if it exceeds the limit."""
        self.iterations, self.size = self.iterations + 1, self.size + get_layer_size(
            layer
        )
        self._held_size += get_layer_size(layer)
        for target, (conditions, leaves, values) in enumerate(layer):
            tree_key = (self._split, self.iterations, target, self._labels[target])
            self._held.append((*tree_key, conditions, leaves.astype(np.int32), values))
        if self._held_size > self._allowance:
            self._stored.append(
                materialize_to_parquet(
                    create_local_dataframe(self._spark, self._held, TREES_SCHEMA)
                )
            )
            self._held, self._held_size = [], 0

    def table(self) -> DataFrame:
        """Return all trees added so far, one per row."""
        return reduce(
            DataFrame.union,
            self._stored,
            create_local_dataframe(self._spark, self._held, TREES_SCHEMA),
        )


def collect_forest_slice(trees_df: DataFrame, iterations: int) -> ForestSlice:
    """Collect trees to the driver, grouped by split. The caller must ensure they fit in memory."""
    trees_by_split = defaultdict(list)
    for row in (
        trees_df.toArrow().to_pandas().sort_values(["target", "iteration"]).itertuples()
    ):
        tree = (list(row.tests), row.leaves.astype(np.uint16), row.leaf_values)
        trees_by_split[row.split].append(
            (tree, row.label if row.iteration == iterations else None)
        )
    return dict(trees_by_split)


def apply_forest_slice(
    trees: ForestSlice, splits: pa.Array, features: pa.ListArray, states: pa.StructArray
) -> pa.StructArray:
    """Update each row's prediction state using the trees for its split. Ties resolve to the earlier class."""
    labels, scores, sums = (
        field.to_numpy(zero_copy_only=False, writable=True)
        for field in states.flatten()
    )
    for split in trees.keys() & splits.unique().to_pylist():
        row_indices = (
            pc.indices_nonzero(pc.equal(splits, split)).to_numpy().astype(np.intp)
        )
        thresholds = {
            parse_condition(cond)[1]
            for cond in {
                cond for (conditions, _, _), _ in trees[split] for cond in conditions
            }
        }
        index = RowIndex.of_features(
            features.take(row_indices), sorted({0.0, *thresholds})
        )
        best_scores = scores[row_indices]
        partial_scores = sums[row_indices]
        for tree, label in trees[split]:
            partial_scores += index.worth(tree)
            if label is not None:
                labels[row_indices[partial_scores > best_scores]] = label
                best_scores = np.maximum(best_scores, partial_scores)
                partial_scores = np.zeros_like(partial_scores)
        scores[row_indices], sums[row_indices] = best_scores, partial_scores
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), scores, sums], [f.name for f in states.type]
    )


# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
