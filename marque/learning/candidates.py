"""Hyperparameter candidates and search strategies."""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import Row

from marque.learning.vectorizers import VECTORIZERS

MAX_DEPTH = 16


class Candidate(NamedTuple):
    """One combination of vectorizer and tree hyperparameters. The tuple sort order is used to break ties."""

    vectorizer: str = "Bigrams"
    learning_rate: float = 0.15
    depth: int = 10
    iterations: int = 10

    @classmethod
    def of(cls, row: Row) -> Self:
        """Build a candidate from the hyperparameter columns of a score row."""
        return cls(*(row[name] for name in cls._fields))

    def check(self) -> None:
        """Raise ``ValueError`` if any hyperparameter is invalid."""
        if self.vectorizer not in VECTORIZERS:
            raise ValueError(
                f"Unknown vectorizer {self.vectorizer!r}; choose from {sorted(VECTORIZERS)}."
            )
        if not (
            self.learning_rate > 0
            and 1 <= self.depth <= MAX_DEPTH
            and self.iterations >= 1
        ):
            raise ValueError(
                f"{self} needs a positive learning rate and iterations, and a depth of 1 to {MAX_DEPTH}."
            )


class Grid(NamedTuple):
    """The values to search for each hyperparameter."""

    vectorizer: Sequence[str] = (Candidate().vectorizer,)
    learning_rate: Sequence[float] = (Candidate().learning_rate,)
    depth: Sequence[int] = (Candidate().depth,)
    iterations: Sequence[int] = (Candidate().iterations,)

    def candidates(self) -> list[Candidate]:
        """Return all distinct combinations in ascending order."""
        return sorted({Candidate(*values) for values in product(*self)})


@dataclass(frozen=True)
class GridSearch:
    """Exhaustive search over a hyperparameter grid."""

    grid: Grid = Grid()

    def propose(self, scores: Mapping[Candidate, float | None]) -> list[Candidate]:
        """Return the candidates to fit next, given the mean accuracy of past trials. An empty list ends the search."""
        return [
            candidate for candidate in self.grid.candidates() if candidate not in scores
        ]


@dataclass(frozen=True)
class AdaptiveSearch(GridSearch):
    """Sample ``trials`` candidates from a large grid in batches, favouring values that have scored well.

    This is a tree-structured Parzen estimator (Bergstra et al., 2011) on a finite space. Past trials are split into
    the best third and the rest, and each untried candidate is weighted by the squared ratio of its density under the
    best trials to its density under the rest. The first batch has no past trials, so it is sampled uniformly.
    """

    trials: int = 9
    batch_size: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.trials, self.batch_size) < 1:
            raise ValueError(
                "An adaptive search needs at least one trial, in batches of at least one."
            )

    def propose(self, scores: Mapping[Candidate, float | None]) -> list[Candidate]:
        ranking = sorted(
            scores, key=lambda candidate: (-(scores[candidate] or 0.0), candidate)
        )
        best_count = math.ceil(len(ranking) / 3)
        best = ranking[:best_count]
        rest = ranking[best_count:]
        rng = random.Random(f"{self.seed}/{len(scores)}")

        def sample_sort_key(candidate: Candidate) -> float:
            """Draw an exponential variate. Sorting by it samples without replacement, weighted by the rate."""
            return rng.expovariate(
                (self._density(candidate, best) / self._density(candidate, rest)) ** 2
            )

        num_proposals = max(0, min(self.batch_size, self.trials - len(scores)))
        return sorted(super().propose(scores), key=sample_sort_key)[:num_proposals]

    def _density(self, candidate: Candidate, trials: Sequence[Candidate]) -> float:
        """Estimate a candidate's unnormalized kernel density under ``trials``, assuming independent hyperparameters."""
        density = 1.0
        for i, grid_values in enumerate(self.grid):
            sorted_values = sorted(set(grid_values))
            similarity = sum(
                _kernel_similarity(candidate[i], trial[i], sorted_values)
                for trial in trials
            )
            density *= 1 / len(sorted_values) + similarity
        return density


def _kernel_similarity(
    value: str | float, other: str | float, sorted_values: list
) -> float:
    """Compute similarity by exact match for categorical values, or by exponential decay in grid steps for numbers."""
    if isinstance(value, str):
        return float(value == other)
    return math.exp(-abs(sorted_values.index(value) - sorted_values.index(other)))
