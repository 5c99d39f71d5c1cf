"""The map and reduce stages of a boosting pass: sum gradients per block, then shuffle and grow trees from the sums.

Sums are 3D arrays indexed by class, statistic (gradient or Hessian), and leaf or histogram bin. Gradients are
quantized to integers before summing. This makes the sums exact, so the trees are deterministic regardless of
partitioning or task retries.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from marque.learning.blocks import Block, format_condition, encode_bins

# Partial sums from one ``part`` of the blocks, for one model and the class group starting at index ``first``.
SUMS_SCHEMA = pa.schema(
    {
        "fit": pa.int32(),
        "first": pa.int32(),
        "part": pa.int64(),
        "classes": pa.int32(),
        "by_leaf": pa.binary(),
        "questions": pa.list_(pa.string()),
        "borders": pa.list_(pa.float64()),
        "by_cell": pa.binary(),
    }
)

# Result across all blocks for one model and class: the current tree's leaves and the next tree's split conditions.
GROWN_TREES_SCHEMA = pa.schema(
    {
        "fit": pa.int32(),
        "target": pa.int32(),
        "leaves": pa.list_(pa.int32()),
        "values": pa.list_(pa.float32()),
        "next_tests": pa.list_(pa.string()),
    }
)

# Models with more classes than this have their trees grown across multiple tasks.
CLASSES_PER_GROUP = 32

# A leaf's Newton step is gradient / (hessian + L2_PENALTY + DAMPING * |gradient|), scaled by the learning rate.
# When a class's predicted probability is very low, its Hessian is near zero and an undamped step would far overshoot.
L2_PENALTY = 0.2
DAMPING = 0.05

_GRADIENT_SCALE = 1 << 16


class GradientSums(NamedTuple):
    """Gradient and Hessian sums over one or more blocks, per leaf of the current trees and per histogram bin."""

    by_leaf: np.ndarray
    questions: pa.Array
    borders: np.ndarray
    by_cell: np.ndarray

    @classmethod
    def total(cls, batches: Iterable[pa.RecordBatch]) -> Self:
        """Deserialize and accumulate partial sums, one row at a time."""
        total = None
        for batch in batches:
            for num_classes, by_leaf, features, thresholds, by_bin in zip(
                *batch.columns[3:]
            ):
                by_leaf, by_bin = (
                    np.frombuffer(packed.as_buffer(), np.int64)
                    for packed in (by_leaf, by_bin)
                )
                shape = (num_classes.as_py(), 2, -1)
                sums = cls(
                    by_leaf.reshape(shape),
                    features.values,
                    thresholds.values.to_numpy(),
                    by_bin.reshape(shape),
                )
                total = sums.plus(total)
        return total

    def plus(self, other: Self | None) -> Self:
        """Return the combined sums. Bins are mapped to a shared index so the addition can be vectorized."""
        if other is None:
            return self
        all_features = pa.concat_arrays([self.questions, other.questions])
        features, thresholds, bin_indices = encode_bins(
            all_features, np.concatenate([self.borders, other.borders])
        )
        by_bin = np.zeros((*self.by_cell.shape[:2], len(thresholds)), np.int64)
        by_bin[..., bin_indices[: len(self.borders)]] = self.by_cell
        by_bin[..., bin_indices[len(self.borders) :]] += other.by_cell
        return self._make((self.by_leaf + other.by_leaf, features, thresholds, by_bin))

    def packed(self, fit_index: int, first_class: int, part_id: int) -> pa.RecordBatch:
        """Serialize the sums to a single-row record batch."""
        bin_fields = (
            self.questions.to_numpy(zero_copy_only=False),
            self.borders,
            self.by_cell.tobytes(),
        )
        values = (
            fit_index,
            first_class,
            part_id,
            len(self.by_leaf),
            self.by_leaf.tobytes(),
            *bin_fields,
        )
        return pa.record_batch([[value] for value in values], schema=SUMS_SCHEMA)


def compute_gradient_sums(
    block: Block, scores: np.ndarray, tree_conditions: Sequence[list[str]]
) -> Iterator[tuple[int, GradientSums]]:
    """Sum the softmax loss gradients and Hessians per class group, given each class's current ``tree_conditions``."""
    probabilities = np.exp(scores - scores.max(axis=0))
    index = block.rows
    # Summing classes sequentially gives the same rounding for any block size, which NumPy's sum does not guarantee.
    probabilities /= sum(probabilities)
    for first_class in range(0, len(tree_conditions), CLASSES_PER_GROUP):
        targets = range(
            first_class, min(first_class + CLASSES_PER_GROUP, len(tree_conditions))
        )
        by_leaf = np.zeros(
            (len(targets), 2, 1 << len(tree_conditions[first_class])), np.int64
        )
        by_bin = np.zeros((len(targets), 2, len(index.borders)), np.int64)
        for class_offset, target in enumerate(targets):
            prob = probabilities[target]
            leaves = index.leaves(tree_conditions[target]).astype(np.intp)
            for stat_index, derivative in enumerate(
                ((block.targets == target) - prob, prob * (1 - prob))
            ):
                quantized = (
                    np.rint(derivative * _GRADIENT_SCALE).astype(np.int64)
                    * block.weights
                )
                np.add.at(by_leaf[class_offset, stat_index], leaves, quantized)
                by_bin[class_offset, stat_index] = index.sum_by_cell(quantized)
        yield first_class, GradientSums(by_leaf, index.questions, index.borders, by_bin)


def grow_trees(
    sums: GradientSums,
    first_class: int,
    learning_rate: float,
    depth: int,
    seed: Sequence[int],
) -> Iterator[dict]:
    """For each class, compute leaf values with a Newton step and select the next tree's split conditions by gain.

    Every bin that contains a training row contributes its threshold as a candidate split. Gains are scaled by a seeded
    random factor between 0.5 and 1.5 per feature, so that successive trees differ.
    """
    encoded_features = sums.questions.dictionary_encode()
    feature_ids = encoded_features.indices.to_numpy()
    feature_names = sums.questions.to_numpy(zero_copy_only=False)
    last_bin_indices = np.searchsorted(feature_ids, feature_ids, side="right") - 1
    for target, (by_leaf, by_bin) in enumerate(
        zip(sums.by_leaf, sums.by_cell), first_class
    ):
        values = (learning_rate * _newton_step(by_leaf)).astype(np.float32)
        leaves = np.flatnonzero(values).astype(np.int32)

        cumulative_sums = by_bin.cumsum(axis=1)
        totals = by_leaf.sum(axis=1, keepdims=True)
        right_sums = (
            cumulative_sums.take(last_bin_indices, axis=1) - cumulative_sums + by_bin
        )
        gains = (
            _loss_reduction(right_sums)
            + _loss_reduction(totals - right_sums)
            - _loss_reduction(totals)
        )
        jitter = np.random.default_rng([*seed, target]).uniform(
            0.5, 1.5, len(encoded_features.dictionary)
        )[feature_ids]
        ranked_conditions = (
            (feature_names[i], sums.borders[i])
            for i in np.argsort(-gains * jitter, kind="stable")
        )
        yield {
            "target": target,
            "leaves": leaves,
            "values": values[leaves],
            "next_tests": _select_top_conditions(ranked_conditions, depth),
        }


def _newton_step(sums: np.ndarray) -> np.ndarray:
    gradient, hessian = sums
    return gradient / (
        hessian + L2_PENALTY * _GRADIENT_SCALE + DAMPING * np.abs(gradient)
    )


def _loss_reduction(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _select_top_conditions(
    ranked_conditions: Iterable[tuple[str, float]], depth: int
) -> list[str]:
    """Return the top ``depth`` split conditions, keeping only the highest-ranked one per term."""
    best_by_term = {}
    for feature, threshold in ranked_conditions:
        best_by_term.setdefault(feature[:-1], (feature, threshold))
        if len(best_by_term) == depth:
            break
    return [format_condition(*condition) for condition in best_by_term.values()]


# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
