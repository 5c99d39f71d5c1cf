"""Quality filtering with two fixed rules, then boosted trees over the statistics of documents that pass them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marque.llm.batches import with_text_results
from marque.llm.monotone_trees import BoostingConfig, Forest, fit_forest
from marque.llm.text_statistics import (
    COUNTS,
    FEATURES,
    compute_text_statistics,
    build_feature_matrix,
)

_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in COUNTS)


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` labelled ids with the lowest hashes. Prefiltering keeps the sort small at any scale."""
    unit_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / float(1 << 63)
    valid_labels = labels.select("doc_id", "quality").dropna()
    candidates = valid_labels.filter(
        unit_hash <= (2 * size + 100) / max(valid_labels.count(), 1)
    )
    return (
        candidates.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(unit_hash, "doc_id")
        .limit(size)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    config: BoostingConfig = BoostingConfig(),
) -> Forest:
    """Train a document quality classifier on ``labels`` ``(doc_id, quality)``, where 0 is bad and 1 is good.

    At most ``sample_size`` labelled ids are broadcast, and only one row of counts per id is collected. Null labels
    and labels with no matching document are ignored. Duplicate ids resolve to the lowest label and to the document
    with the most words. The model does not depend on row order.
    """
    examples = docs.select("doc_id", "text").join(
        F.broadcast(_sample_labels(labels, sample_size)), "doc_id"
    )
    table = (
        with_text_results(examples, compute_text_statistics, _COUNTS_SCHEMA)
        .groupBy("doc_id", "quality")
        .agg(F.max(F.struct(*COUNTS)).alias("counts"))
        .select("doc_id", "quality", "counts.*")
        .toArrow()
        .sort_by("doc_id")
    )
    features = build_feature_matrix({name: table[name].to_numpy() for name in COUNTS})
    monotone_constraints = [direction for _, _, direction in FEATURES.values()]
    return fit_forest(
        features,
        (table["quality"].to_numpy() > 0).astype(np.float64),
        monotone_constraints,
        config,
    )


def score_quality(
    docs: DataFrame,
    model: Forest,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the counts from ``compute_text_statistics``, the model's ``quality_score``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with too few words or too many repeated words, so null or empty text fails. Other
    texts are kept if their score is at least ``threshold``. Rows are scored independently, without a shuffle.
    """

    def score_batch(texts: pa.Array) -> dict:
        counts = compute_text_statistics(texts)
        return counts | {
            "quality_score": model.probability(build_feature_matrix(counts))
        }

    n_words = F.col("n_words")
    return (
        with_text_results(docs, score_batch, f"{_COUNTS_SCHEMA}, quality_score double")
        .withColumn(
            "base_failed",
            (n_words < min_words)
            | (100 * F.col("n_repeat_words") > max_repeat_percent * n_words),
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality_score") >= threshold)
        )
    )
