"""Multi-class gradient boosting as one Spark query per iteration, shared by any number of models.

Spark ML's boosted classifier is binary only, and needs a job per tree level, class and model: about 1,700 jobs for
one model with 17 classes. Nested cross-validation fits dozens or hundreds of models. This module instead stores the
blocks of all models in one table, and each iteration is a single pass that aggregates gradients by model and class:

* per-leaf sums give the Newton steps that set the leaf values of the class's current tree (Friedman, 2001);
* per-condition sums rank all split conditions, and the best ones become the levels of its next tree.

A tree's levels are thus selected together rather than sequentially, each by its own gain on the previous iteration's
gradients. Only partial sums are shuffled, using multi-level aggregation to keep each task's input small, and only
finished trees are collected to the driver.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marque.learning import forests
from marque.learning.blocks import Layer, unpack_blocks
from marque.learning.candidates import Candidate
from marque.learning.forests import ForestBuilder, get_layer_size
from marque.learning.trees import (
    GROWN_TREES_SCHEMA,
    SUMS_SCHEMA,
    GradientSums,
    compute_gradient_sums,
    grow_trees,
)
from marque.plans.staging import materialize

# Tasks reapply at most this many layers before scores are checkpointed, which keeps training time linear.
LAYERS_PER_CHECKPOINT = 10

# Maximum number of a model's partial sums merged in one aggregation group.
SUMS_PER_GROUP = 64

# Maps each model ID to the split conditions of each class's next tree.
TreeStructures = dict[int, list[list[str]]]
Batches = Iterator[pa.RecordBatch]


@dataclass
class Model:
    """Training state for one model. New layers are appended to ``forest``, if it is set.

    ``correct`` maps ``(held_out, iteration)`` to the total weight of correctly classified rows.
    """

    candidate: Candidate
    classes: int
    forest: ForestBuilder | None = None
    correct: dict[tuple[bool, int], int] = field(default_factory=dict)


def boost(
    blocks: DataFrame, models: Sequence[Model], seed: int, measured: Sequence[bool]
) -> None:
    """Train the models in place. A model's index in ``models`` is its ID in ``blocks``.

    Models are evaluated on the blocks whose ``held_out`` value is in ``measured``. The blocks are cached. If an
    executor is lost, its partitions are reread from shared storage.
    """
    sc = blocks.sparkSession.sparkContext
    classes = {model_id: model.classes for model_id, model in enumerate(models)}
    max_iterations = max(model.candidate.iterations for model in models)
    recent = []
    recent_size = 0
    num_partitions = blocks.rdd.getNumPartitions()
    blocks = blocks.persist()
    try:
        empty_shapes = {
            model_id: [[]] * num_classes for model_id, num_classes in classes.items()
        }
        _, shapes = _grow_layers(
            blocks, num_partitions, recent, empty_shapes, models, seed, 0
        )
        for iteration in range(1, max_iterations + 1):
            shapes = {
                model_id: shape
                for model_id, shape in shapes.items()
                if iteration <= models[model_id].candidate.iterations
            }
            layers, shapes = _grow_layers(
                blocks, num_partitions, recent, shapes, models, seed, iteration
            )
            recent = [*recent, sc.broadcast(layers)]
            for model_id, layer in layers.items():
                recent_size += get_layer_size(layer)
                if models[model_id].forest:
                    models[model_id].forest.add(layer)

            buffer_full = (
                len(recent) == LAYERS_PER_CHECKPOINT
                or recent_size >= forests.LEAVES_AT_ONCE
            )
            checkpoint_due = buffer_full and iteration < max_iterations
            if measured and (buffer_full or iteration == max_iterations):
                counts = _count_correct(
                    blocks.where(F.col("held_out").isin(*measured)), recent, classes
                )
                for model_id, held_out, step, correct_weight in counts.collect():
                    models[model_id].correct[
                        held_out, iteration - len(recent) + step
                    ] = correct_weight
            if checkpoint_due:
                scored_blocks = _checkpoint_scores(blocks, recent, classes)
                _release_resources(blocks, recent)
                blocks, recent, recent_size = scored_blocks.persist(), [], 0
    finally:
        _release_resources(blocks, recent)


def _reduce_partial_sums(sums_df: DataFrame, parts: int) -> DataFrame:
    """Tree-reduce the sums of adjacent partitions until at most ``SUMS_PER_GROUP`` remain per model and class group."""

    def merge_sums(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield GradientSums.total(batches).packed(*(value.as_py() for value in key))

    while parts > SUMS_PER_GROUP:
        parts = -(-parts // SUMS_PER_GROUP)
        bucketed_df = sums_df.withColumn(
            "part", F.floor(F.col("part") / SUMS_PER_GROUP)
        )
        sums_df = bucketed_df.groupBy("fit", "first", "part").applyInArrow(
            merge_sums, sums_df.schema
        )
    return sums_df


def _grow_layers(
    blocks: DataFrame,
    parts: int,
    recent: list[Broadcast],
    shapes: TreeStructures,
    models: Sequence[Model],
    seed: int,
    iteration: int,
) -> tuple[dict[int, Layer], TreeStructures]:
    """Compute leaf values for ``shapes`` and select the next tree structures in one pass over the training blocks."""
    classes = {model_id: len(shape) for model_id, shape in shapes.items()}
    params = {
        model_id: (
            models[model_id].candidate.learning_rate,
            models[model_id].candidate.depth,
        )
        for model_id in shapes
    }

    def sum_gradients(batches: Batches) -> Batches:
        totals = {}
        for model_id, block, scores in unpack_blocks(batches, classes):
            block.rows.add_scores(scores, (layers.value[model_id] for layers in recent))
            for first_class, sums in compute_gradient_sums(
                block, scores, shapes[model_id]
            ):
                totals[model_id, first_class] = sums.plus(
                    totals.get((model_id, first_class))
                )
        return (
            sums.packed(*key, TaskContext.get().partitionId())
            for key, sums in totals.items()
        )

    def grow_group_trees(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        model_id, first_class = (value.as_py() for value in key)
        trees = grow_trees(
            GradientSums.total(batches),
            first_class,
            *params[model_id],
            seed=(abs(seed), iteration)
        )
        yield pa.RecordBatch.from_pylist(
            [{"fit": model_id, **tree} for tree in trees], GROWN_TREES_SCHEMA
        )

    sums_df = _reduce_partial_sums(
        blocks.where("NOT held_out").mapInArrow(
            sum_gradients, from_arrow_schema(SUMS_SCHEMA)
        ),
        parts,
    )
    tree_table = (
        sums_df.groupBy("fit", "first")
        .applyInArrow(grow_group_trees, from_arrow_schema(GROWN_TREES_SCHEMA))
        .toArrow()
    )
    layers = defaultdict(list)
    next_shapes = defaultdict(list)
    for model_id, target, leaves, values, next_conditions in (
        tree_table.sort_by("target").to_pandas().itertuples(index=False)
    ):
        layers[model_id].append(
            (shapes[model_id][target], leaves.astype(np.uint16), values)
        )
        next_shapes[model_id].append(list(next_conditions))
    return dict(layers), dict(next_shapes)


def _count_correct(
    blocks: DataFrame, recent: list[Broadcast], classes: Mapping[int, int]
) -> DataFrame:
    """Sum the weights of correctly classified rows by model and ``held_out`` after each recent layer (``step``)."""

    def evaluate_blocks(batches: Batches) -> Batches:
        for model_id, block, scores in unpack_blocks(batches, classes):
            for step, layers in enumerate(recent, 1):
                if model_id in layers.value:
                    block.rows.add_scores(scores, [layers.value[model_id]])
                    correct_weight = block.weights[
                        scores.argmax(axis=0) == block.targets
                    ].sum()
                    row = {
                        "fit": model_id,
                        "held_out": block.held_out,
                        "step": step,
                        "correct": correct_weight,
                    }
                    yield pa.RecordBatch.from_pylist([row])

    counts = blocks.mapInArrow(
        evaluate_blocks, "fit bigint, held_out boolean, step bigint, correct bigint"
    )
    return counts.groupBy("fit", "held_out", "step").sum("correct")


def _checkpoint_scores(
    blocks: DataFrame, recent: list[Broadcast], classes: Mapping[int, int]
) -> DataFrame:
    """Materialize the blocks of the models that are still training, with the recent layers added to their scores."""
    active_classes = {model_id: classes[model_id] for model_id in recent[-1].value}

    def update_scores(batches: Batches) -> Batches:
        for model_id, block, scores in unpack_blocks(batches, active_classes):
            block.rows.add_scores(scores, (layers.value[model_id] for layers in recent))
            yield block.packed([model_id], scores)

    return materialize(blocks.mapInArrow(update_scores, blocks.schema))


def _release_resources(blocks: DataFrame, recent: list[Broadcast]) -> None:
    blocks.unpersist()
    for layers in recent:
        layers.destroy()
