"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. ``penalty`` is the L2 penalty on leaf values, and ``leaf_rows`` is the minimum rows per leaf."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    penalty: float = 1.0
    leaf_rows: int = 5


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays. A row goes to ``left + 1`` if its feature exceeds the threshold.

    A leaf is its own left child and has an infinite threshold, so all rows can take the same number of steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    bias: float
    depth: int

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row. Traversal is vectorized over rows and trees."""
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            goes_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            nodes = self.left[nodes] + goes_right
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _TreeBuilder:
    """Builds trees on binned features, appending to one list of ``(feature, threshold, left, value)`` nodes."""

    def __init__(
        self, features: np.ndarray, directions: Sequence[int], settings: BoostingConfig
    ):
        self.features = features
        self.directions = np.array(directions)[:, None]
        self.settings = settings
        bin_edges = np.quantile(
            features,
            np.arange(1, settings.bins) / settings.bins,
            axis=0,
            method="lower",
        )
        self.binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges.T, features.T)
            ]
        )
        self.nodes = []

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Build one tree and return its contribution to each row's margin.

        A split on a constrained feature bounds its two subtrees at the midpoint of the child values, so deeper
        splits cannot violate monotonicity.
        """
        updates = np.zeros(len(gradients))
        stack = [(len(self.nodes), np.arange(len(gradients)), 0, -np.inf, np.inf)]
        self.nodes.append(None)
        while stack:
            node, rows, depth, lower, upper = stack.pop()
            grad_hess = gradients[rows], hessians[rows]
            split = (
                self._best_split(rows, *grad_hess, lower, upper)
                if depth < self.settings.depth
                else None
            )
            if split is None:
                updates[rows] = value = (
                    self.settings.learning_rate
                    * self._leaf(grad_hess[0].sum(), grad_hess[1].sum(), lower, upper)[
                        0
                    ]
                )
                self.nodes[node] = (0, np.inf, node, value)
                continue
            feature, split_bin, midpoint = split
            goes_left = self.binned[feature, rows] <= split_bin
            values = self.features[rows, feature]
            self.nodes[node] = (
                feature,
                (values[goes_left].max() + values[~goes_left].min()) / 2,
                len(self.nodes),
                0.0,
            )
            direction = self.directions[feature, 0]
            bounds = (
                [(lower, midpoint), (midpoint, upper)][::direction]
                if direction
                else [(lower, upper)] * 2
            )
            for child_rows, child_bounds in zip(
                (rows[goes_left], rows[~goes_left]), bounds
            ):
                stack.append((len(self.nodes), child_rows, depth + 1, *child_bounds))
                self.nodes.append(None)
        return updates

    def _leaf(
        self, gradient: np.ndarray, hessian: np.ndarray, lower: float, upper: float
    ) -> tuple:
        """Return the optimal leaf value within the bounds and its loss reduction."""
        curvature = hessian + self.settings.penalty
        value = np.clip(-gradient / curvature, lower, upper)
        return value, -value * (gradient + curvature * value / 2)

    def _best_split(
        self,
        rows: np.ndarray,
        gradients: np.ndarray,
        hessians: np.ndarray,
        lower: float,
        upper: float,
    ):
        binned = self.binned[:, rows]
        gradient, hessian, count = (
            np.cumsum(
                [np.bincount(bins, weights, self.settings.bins) for bins in binned],
                axis=1,
            )
            for weights in (gradients, hessians, None)
        )
        left, left_gain = self._leaf(gradient, hessian, lower, upper)
        right, right_gain = self._leaf(
            gradient[:, -1:] - gradient, hessian[:, -1:] - hessian, lower, upper
        )
        has_min_rows = np.minimum(count, len(rows) - count) >= max(
            self.settings.leaf_rows, 1
        )
        gains = np.where(
            has_min_rows & (self.directions * (right - left) >= 0),
            left_gain + right_gain - left_gain[:, -1:],
            0,
        )
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (*best, (left[best] + right[best]) / 2) if gains[best] > 1e-9 else None


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    directions: Sequence[int],
    settings: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Fit a forest to 0/1 labels. Direction 1 makes predictions non-decreasing in a feature, and -1 non-increasing.

    With no training rows, the forest has no trees and predicts 0.5 for every row.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    roots, nodes = [], [(0, np.inf, 0, 0.0)]
    if len(labels):
        builder = _TreeBuilder(features, directions, settings)
        margins = np.full(len(labels), bias)
        for _ in range(settings.trees):
            probabilities = _sigmoid(margins)
            roots.append(len(builder.nodes))
            margins += builder.add_tree(
                probabilities - labels, probabilities * (1 - probabilities)
            )
        nodes = builder.nodes
    return Forest(
        np.array(roots, np.int64), *map(np.array, zip(*nodes)), bias, settings.depth
    )
