"""Inference and persistence for trained classifiers."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marque.functions.vins import section
from marque.learning import forests
from marque.learning.candidates import Candidate
from marque.learning.examples import FULL_SPLIT
from marque.learning.forests import (
    TREE_OVERHEAD_LEAVES,
    PREDICTION_STATE_SCHEMA,
    TREES_SCHEMA,
    apply_forest_slice,
    collect_forest_slice,
)
from marque.learning.vectorizers import VECTORIZERS
from marque.operators.vocabulary import Vocabulary
from marque.plans.ordering import with_exclusive_prefix_sum
from marque.plans.staging import materialize
from marque.schemas import CANDIDATE_SCHEMA

_LEAVES_PER_FILE = 1 << 20
_VOCABULARY_SCHEMA = "split string, gram string, idf double"


def _tree_size() -> Column:
    return F.size("leaves") + TREE_OVERHEAD_LEAVES


def _apply_trees(df: DataFrame, trees: Broadcast, num_outputs: int) -> DataFrame:
    """Apply the trees for all outputs in one Python round trip, so the features are serialized only once."""

    @F.arrow_udf(PREDICTION_STATE_SCHEMA)
    def update_state(
        splits: pa.Array, features: pa.Array, states: pa.Array
    ) -> pa.Array:
        return apply_forest_slice(trees.value, splits, features, states)

    return df.withColumns(
        {
            f"best_{n}": update_state(f"split_{n}", "features", f"best_{n}")
            for n in range(num_outputs)
        }
    )


@dataclass(frozen=True)
class Classifier:
    """A fitted vectorizer and a table of boosted ``trees``, with one forest per training split.

    Classes are indexed by frequency, so tied scores resolve to the more frequent class. ``size`` is an upper bound on
    the total size of the trees, in leaves. A small classifier is broadcast once and reused for all predictions. A
    larger one is applied in slices, with one pass over the data per slice.
    """

    candidate: Candidate
    vocabulary: Vocabulary | None
    trees: DataFrame
    size: int

    def predict(
        self,
        df: DataFrame,
        key: str = "vin",
        split: Column | None = None,
        output: str = "prediction",
    ) -> DataFrame:
        """Add the predicted label as a string column, without shuffling the input rows.

        ``split`` selects the forest for each row. The prediction is null if the split has no forest or the key is null.
        """
        return self.predict_each(
            df, {output: F.lit(FULL_SPLIT) if split is None else split}, key
        )

    def predict_each(
        self, df: DataFrame, splits: Mapping[str, Column], key: str = "vin"
    ) -> DataFrame:
        """Add one prediction column per entry in ``splits``, which maps output names to split columns."""
        if self.vocabulary and len(splits) > 1:
            # Each split has its own n-gram weights, so features cannot be shared.
            for output, split in splits.items():
                df = self.predict(df, key, split, output)
            return df

        split_cols = [
            F.when(F.col(key).isNotNull(), split.cast("string"))
            for split in splits.values()
        ]
        # Nest the input columns in a struct to avoid name collisions with the vectorizer's columns.
        text_df = df.select(
            F.struct("*").alias("row"),
            F.coalesce(*split_cols).alias("split"),
            F.when(F.coalesce(*split_cols).isNotNull(), section(key))
            .otherwise("")
            .alias("text"),
            *(split_col.alias(f"split_{n}") for n, split_col in enumerate(split_cols)),
        )
        initial_state = F.struct(F.lit(None), F.lit(float("-inf")), F.lit(0)).cast(
            PREDICTION_STATE_SCHEMA
        )
        features_df = VECTORIZERS[self.candidate.vectorizer].with_features(
            text_df, self.vocabulary
        )
        scored_df = self._judge(
            features_df.withColumns(
                {f"best_{n}": initial_state for n in range(len(splits))}
            ),
            len(splits),
        )
        return scored_df.select(
            "row.*",
            *(
                F.col(f"best_{n}.label").alias(output)
                for n, output in enumerate(splits)
            ),
        )

    def save(self, path: str) -> None:
        """Write the classifier to a new directory as queryable Parquet tables, with one row per tree or n-gram."""
        param_cols = (
            F.lit(value).alias(name) for name, value in self.candidate._asdict().items()
        )
        trees = self.trees.select(*param_cols, "*").withColumn(
            "learning_rate", F.col("learning_rate").cast("double")
        )
        trees.coalesce(1 + self.size // _LEAVES_PER_FILE).write.parquet(f"{path}/trees")
        if self.vocabulary:
            self.vocabulary.table.join(self.trees, "split", "left_semi").write.parquet(
                f"{path}/vocabulary"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by ``save``."""
        trees = spark.read.schema(f"{CANDIDATE_SCHEMA}, {TREES_SCHEMA}").parquet(
            f"{path}/trees"
        )
        *params, size = trees.agg(
            *map(F.first, Candidate._fields), F.sum(_tree_size())
        ).first()
        candidate, vocabulary = Candidate(*params), None
        if VECTORIZERS[candidate.vectorizer].fitted:
            vocabulary = Vocabulary(
                spark.read.schema(_VOCABULARY_SCHEMA).parquet(f"{path}/vocabulary")
            )
        return cls(candidate, vocabulary, trees.drop(*Candidate._fields), size)

    def _judge(self, df: DataFrame, num_outputs: int) -> DataFrame:
        slice_size = forests.LEAVES_AT_ONCE
        if self.size <= slice_size:
            return _apply_trees(df, self._whole, num_outputs)
        for start in range(0, self.size, slice_size):
            trees = self._broadcast(
                self._lined_up.filter(
                    F.col("before").between(start, start + slice_size - 1)
                )
            )
            df = materialize(_apply_trees(df, trees, num_outputs))
            trees.destroy()
        return df

    def _broadcast(self, trees: DataFrame) -> Broadcast:
        return trees.sparkSession.sparkContext.broadcast(
            collect_forest_slice(trees, self.candidate.iterations)
        )

    @cached_property
    def _whole(self) -> Broadcast:
        return self._broadcast(self.trees)

    @cached_property
    def _lined_up(self) -> DataFrame:
        trees_with_size = self.trees.withColumn("size", _tree_size())
        return with_exclusive_prefix_sum(
            trees_with_size, ["split", "target", "iteration"], "size", "before"
        )
