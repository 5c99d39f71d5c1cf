"""Tests for text statistics, monotonic tree constraints and quality model accuracy on held-out documents."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marque.llm import quality
from marque.llm.monotone_trees import BoostingConfig, fit_forest
from marque.llm.quality import fit_quality_model, score_quality
from marque.llm.tables import read_table
from marque.llm.text_statistics import compute_text_statistics
from marque.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    generate_random_strings,
    generate_text,
    split_words,
)


@pytest.fixture(scope="module")
def wavy():
    """Return features and labels that trend up with feature 0 and down with feature 1, non-monotonically."""
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    trend = 4 * (features[:, 0] - features[:, 1]) + 2 * np.sin(14 * features).sum(
        axis=1
    )
    return features, (trend + rng.normal(size=4000) > 0).astype(float)


def test_word_counts_match_reference():
    texts = generate_random_strings(0, ["a", "b", "é", " ", " ", "\n"], 2000, 30)
    stats = compute_text_statistics(pa.array(texts))
    for index, words in enumerate(map(split_words, texts)):
        trigrams = list(zip(words, words[1:], words[2:]))
        trigram_counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
        actual = [
            stats[name][index]
            for name in ("n_words", "n_distinct_words", "n_repeat_words")
        ]
        assert actual == [len(words), len(set(words)), len(repeated_positions)]


def test_score_is_monotonic_in_constrained_features(wavy):
    def compute_score_deltas(forest, feature):
        grid = np.repeat(wavy[0][:100], 200, axis=0)
        grid[:, feature] = np.tile(np.linspace(-0.1, 1.1, 200), 100)
        return np.diff(forest.probability(grid).reshape(100, 200))

    constrained = fit_forest(*wavy, [1, -1, 0])
    unconstrained = fit_forest(*wavy, [0, 0, 0])
    assert (
        compute_score_deltas(constrained, 0).min()
        >= 0
        < compute_score_deltas(constrained, 0).max()
    )
    assert (
        compute_score_deltas(constrained, 1).max()
        <= 0
        > compute_score_deltas(constrained, 1).min()
    )
    assert (
        compute_score_deltas(constrained, 2).min()
        < 0
        < compute_score_deltas(constrained, 2).max()
    )
    assert (
        compute_score_deltas(unconstrained, 0).min()
        < 0
        < compute_score_deltas(unconstrained, 1).max()
    )


def test_vectorized_scoring_matches_per_row_tree_traversal(wavy):
    forest = fit_forest(*wavy, [1, -1, 0], BoostingConfig(trees=8, depth=6))

    def get_leaf_value(node, row):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    margins = np.array(
        [
            forest.bias + sum(get_leaf_value(root, row) for root in forest.roots)
            for row in wavy[0][:200]
        ]
    )
    assert forest.probability(wavy[0][:200]) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_model_is_accurate_on_held_out_documents(spark, folders):
    docs, labels = (
        read_table(spark, folders["sf0.01"], name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    scored_df = score_quality(
        docs.join(labels.filter("doc_id % 2 = 1"), "doc_id"), model
    ).filter("NOT base_failed")
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.98
    assert keep_rate_by_label[0] <= 0.1


def test_training_sample_is_bounded_and_independent_of_row_order(
    spark, folders, monkeypatch
):
    docs, labels = (
        read_table(spark, folders["sf0.01"], name) for name in ("documents", "labels")
    )
    monkeypatch.setattr(quality, "fit_forest", lambda features, *_: features)
    features = fit_quality_model(docs, labels, sample_size=50)
    assert len(features) == 50
    assert (
        fit_quality_model(docs.repartition(3), labels.repartition(5), sample_size=50)
        == features
    ).all()


def test_only_heuristic_filters_apply_without_labels(spark):
    half_repeated = f"{generate_text(1, 25, 10**6)} {generate_text(2, 50, 10**6)} {generate_text(1, 25, 10**6)}"
    docs = documents(
        spark,
        [
            generate_text(0, 50),
            generate_text(0, 49),
            half_repeated,
            generate_text(1, 30) + " " + generate_text(1, 30),
            None,
        ],
    )
    model = fit_quality_model(
        docs,
        create_local_dataframe(
            spark, [(0, None), (None, 0), (77, 0)], "doc_id long, quality int"
        ),
    )
    assert collect_by_doc_id(score_quality(docs, model), "kept") == [
        True,
        False,
        True,
        False,
        False,
    ]
