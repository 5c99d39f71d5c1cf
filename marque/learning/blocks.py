"""Block format for examples on executors: batches of rows with an inverted index over split conditions.

A condition is a question (a term and a comparison operator) plus a border (a threshold). For example, ``zz > 1`` means
"the bigram zz occurs more than once". Trees are symmetric (oblivious): all nodes at a level share one condition, so a
row's leaf index is the bitmask of the conditions it satisfies. A layer has one tree per class, and a row's score for
a class is the sum of its leaf values over all layers.

Examples are packed once, one block per DataFrame row, so boosting iterations avoid per-row Python overhead.
"""

import sys
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# A sparse tree: (split conditions, leaf indices, leaf values). Omitted leaves have the value 0.
Tree = tuple[list[str], np.ndarray, np.ndarray]
Layer = list[Tree]

# ``fits`` lists the IDs of the models that use the block. A block with ``scores``, a class-by-row matrix, belongs to
# a single model.
BLOCK_SCHEMA = pa.schema(
    {
        "split": pa.string(),
        "fits": pa.list_(pa.int32()),
        "held_out": pa.bool_(),
        "questions": pa.list_(pa.string()),
        "borders": pa.list_(pa.float64()),
        "starts": pa.list_(pa.int32()),
        "rows": pa.list_(pa.int32()),
        "targets": pa.list_(pa.int32()),
        "weights": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float32()),
    }
)


def format_condition(question: str, border: float) -> str:
    """Format a split condition as ``term > border`` or ``term < -border``."""
    return f"{question} {float(border if question.endswith('>') else 0 - border)!r}".removesuffix(
        ".0"
    )


def parse_condition(condition: str) -> tuple[str, float]:
    """Parse a split condition into its question and the absolute value of its border."""
    question, _, border = condition.rpartition(" ")
    return question, abs(float(border))


def encode_bins(
    questions: pa.Array, borders: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the questions and borders of the sorted distinct bins, and the bin index of each input pair."""
    unique_questions = pc.unique(questions).sort()
    unique_borders, border_indices = np.unique(borders, return_inverse=True)
    keys = (
        pc.index_in(questions, unique_questions).to_numpy().astype(np.int64)
        * len(unique_borders)
        + border_indices
    )
    bin_keys, bin_indices = np.unique(keys, return_inverse=True)
    bin_question_indices, bin_border_indices = np.divmod(
        bin_keys, max(len(unique_borders), 1)
    )
    return (
        unique_questions.take(bin_question_indices),
        unique_borders[bin_border_indices],
        bin_indices,
    )


def _sum_term_values(
    features: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Sum values by term and row. Return the distinct terms and each nonzero sum's term index, row index and value.

    Sorting integer keys uses a fraction of the memory of a hash aggregation with one group per feature.
    """
    terms, values = features.flatten().flatten()
    terms = terms.dictionary_encode()
    num_rows = max(len(features), 1)
    keys = (
        terms.indices.to_numpy().astype(np.int64) * num_rows
        + features.value_parent_indices().to_numpy()
    )
    keys, group_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(group_indices, weights=values.to_numpy())
    return (
        terms.dictionary.cast(pa.string()),
        *np.divmod(keys[totals != 0], num_rows),
        totals[totals != 0],
    )


class RowIndex:
    """Inverted index of ``size`` rows by bin. For each question, a row is binned by the highest border it exceeds.

    Bins are sorted and bin ``i`` holds ``rows[starts[i]:starts[i + 1]]``, so rows matching a condition are contiguous.
    """

    def __init__(
        self,
        size: int,
        questions: pa.Array,
        borders: np.ndarray,
        starts: np.ndarray,
        rows: np.ndarray,
    ):
        self.size = size
        self.questions = questions
        self.borders = borders
        self.starts = starts
        self.rows = rows.astype(np.intp)
        self._asked = questions.to_numpy(zero_copy_only=False).tolist()
        self._passing = {}

    @classmethod
    def of_features(
        cls, features: pa.ListArray, borders: Sequence[float] | None
    ) -> Self:
        """Index rows of ``(term, value)`` pairs by the highest border that each absolute value exceeds.

        If ``borders`` is None, every integer is a border.
        """
        terms, term_indices, rows, values = _sum_term_values(features)
        magnitudes = np.abs(values)
        lower_borders = (
            np.ceil(magnitudes) - 1
            if borders is None
            else np.take(borders, np.searchsorted(borders, magnitudes) - 1)
        )
        all_questions = pa.concat_arrays(
            [pc.binary_join_element_wise(terms, operator, " ") for operator in "<>"]
        )
        questions, bin_borders, bins = encode_bins(
            all_questions.take(term_indices + (values > 0) * len(terms)), lower_borders
        )
        starts = np.concatenate([[0], np.cumsum(np.bincount(bins))])
        return cls(
            len(features),
            questions,
            bin_borders,
            starts,
            rows[bins.argsort(kind="stable")],
        )

    def passing(self, condition: str) -> np.ndarray:
        """Return the indices of the rows that satisfy a split condition."""
        if condition not in self._passing:
            question, border = parse_condition(condition)
            end_bin = bisect_right(self._asked, question)
            start_bin = bisect_left(
                self.borders, border, bisect_left(self._asked, question), end_bin
            )
            self._passing[condition] = self.rows[
                self.starts[start_bin] : self.starts[end_bin]
            ]
        return self._passing[condition]

    def leaves(self, conditions: Sequence[str]) -> np.ndarray:
        """Return each row's leaf index in a tree with the given split conditions."""
        leaf_indices = np.zeros(self.size, np.uint16)
        for level, condition in enumerate(conditions):
            leaf_indices[self.passing(condition)] |= 1 << level
        return leaf_indices

    def worth(self, tree: Tree) -> np.ndarray:
        """Return the tree's leaf value for each row."""
        conditions, leaf_indices, leaf_values = tree
        dense_values = np.zeros(1 << len(conditions), np.float32)
        dense_values[leaf_indices] = leaf_values
        return dense_values.take(self.leaves(conditions))

    def add_scores(self, scores: np.ndarray, layers: Iterable[Layer]) -> None:
        """Add each layer's leaf values to the class-by-row ``scores`` matrix in place."""
        for layer in layers:
            for class_scores, tree in zip(scores, layer):
                class_scores += self.worth(tree)

    def sum_by_cell(self, values: np.ndarray) -> np.ndarray:
        """Sum per-row values by bin."""
        return np.add.reduceat(values.take(self.rows), self.starts[:-1])


class Block(NamedTuple):
    """Training or held-out examples from one split, with their class indices and weights."""

    split: str
    held_out: bool
    rows: RowIndex
    targets: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_examples(
        cls, examples: pa.Table, labels: list[str], borders: Sequence[float] | None
    ) -> Self:
        """Build a block from ``(split, held_out, features, label, weight)``. Labels not in ``labels`` get class -1."""
        targets = pc.index_in(
            examples["label"], pa.array(labels, pa.string())
        ).fill_null(-1)
        index = RowIndex.of_features(examples["features"].combine_chunks(), borders)
        split, held_out = (examples[name][0].as_py() for name in ("split", "held_out"))
        return cls(
            split, held_out, index, targets.to_numpy(), examples["weight"].to_numpy()
        )

    def packed(
        self, model_ids: Sequence[int] = (), scores: np.ndarray | None = None
    ) -> pa.RecordBatch:
        """Serialize the block as a single-row record batch."""
        index = self.rows
        flat_scores = None if scores is None else scores.ravel()
        bins = (
            index.questions.to_pylist(),
            index.borders,
            index.starts.astype(np.int32),
            index.rows.astype(np.int32),
        )
        values = (
            self.split,
            model_ids,
            self.held_out,
            *bins,
            self.targets,
            self.weights,
            flat_scores,
        )
        return pa.record_batch([[value] for value in values], schema=BLOCK_SCHEMA)


def chunk_train_validation_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.Table]:
    """Yield a partition's training rows and held-out rows in separate chunks.

    Each row counts as one entry plus one per feature. A chunk is emitted as soon as it reaches or exceeds
    ``chunk_size`` entries, to avoid buffering the whole partition in memory.
    """
    buffers = {False: [], True: []}
    remaining = {False: chunk_size, True: chunk_size}
    for batch in batches:
        for held_out in buffers:
            rows = batch.filter(pc.equal(batch["held_out"], held_out))
            while rows.num_rows:
                cumulative_sizes = np.cumsum(
                    pc.list_value_length(rows["features"]).fill_null(0).to_numpy() + 1
                )
                num_taken = min(
                    int(np.searchsorted(cumulative_sizes, remaining[held_out])) + 1,
                    rows.num_rows,
                )
                buffers[held_out].append(rows.slice(0, num_taken))
                rows, remaining[held_out] = (
                    rows.slice(num_taken),
                    remaining[held_out] - cumulative_sizes[num_taken - 1],
                )
                if remaining[held_out] <= 0:
                    yield pa.Table.from_batches(buffers[held_out])
                    buffers[held_out], remaining[held_out] = [], chunk_size
    yield from (pa.Table.from_batches(buffer) for buffer in buffers.values() if buffer)


def unpack_blocks(
    batches: Iterable[pa.RecordBatch], num_classes: Mapping[int, int]
) -> Iterator[tuple[int, Block, np.ndarray]]:
    """Yield ``(model_id, block, scores)`` for each block and each model in ``num_classes`` that uses it."""
    for batch in batches:
        for (
            split,
            model_ids,
            held_out,
            questions,
            *numeric_fields,
            stored_scores,
        ) in zip(*batch.columns):
            borders, starts, rows, targets, weights = (
                field.values.to_numpy() for field in numeric_fields
            )
            index = RowIndex(len(targets), questions.values, borders, starts, rows)
            block = Block(split.as_py(), held_out.as_py(), index, targets, weights)
            for model_id in sorted(num_classes.keys() & model_ids.as_py()):
                scores = np.zeros((num_classes[model_id], index.size), np.float32)
                if stored_scores.is_valid:
                    scores += stored_scores.values.to_numpy().reshape(scores.shape)
                yield model_id, block, scores


# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
