"""Tests that distributed boosting matches a row-by-row reference implementation, regardless of partitioning."""

import math
import random
import tracemalloc
from collections import Counter
from operator import length_hint
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, OneVsRest
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from marque.learning import boosting
from marque.learning.blocks import RowIndex, chunk_train_validation_rows
from marque.learning.candidates import Candidate
from marque.learning.classifier import Classifier
from marque.learning.examples import FULL_SPLIT, Examples, to_examples
from marque.learning.trainer import Fit, fit_classifier, train, train_in_batches
from marque.learning.vectorizers import VECTORIZERS
from marque.operators.features import with_ngrams
from marque.session import spark_settings
from marque.sources.tables import create_local_dataframe
from tests.awkward import EDGE_CASE_VINS
from tests.support import (
    MODEL_CODES,
    assert_same_rows,
    bigrams,
    grouped,
    make_learnable_pairs,
    get_physical_plan,
    table,
)

CANDIDATE = Candidate(learning_rate=0.3, depth=3, iterations=5)

# Learnable pairs plus edge-case VINs, a heavily duplicated VIN, and a class that appears only in the validation set.
PAIRS = [
    *make_learnable_pairs(400),
    *((1000 + n, vin, "Belto") for n, vin in enumerate(EDGE_CASE_VINS)),
    *((2000 + n, "QVEYYY7T1", "Cirra") for n in range(40)),
    (3000, "QVEYYY6P1", "Unseen"),
]
TRAINING = [(vin, model) for pair_id, vin, model in PAIRS if pair_id % 4]
HELD_OUT = [(vin, model) for pair_id, vin, model in PAIRS if not pair_id % 4]


@pytest.fixture(scope="module")
def pairs(spark):
    return table(spark, "training_pairs", PAIRS)


@pytest.fixture(scope="module")
def examples(pairs):
    return Examples(to_examples(pairs, "model", held_out=F.col("pair_id") % 4 == 0))


def fit_single_model(examples, candidate=CANDIDATE, **options):
    (outcome,) = train(
        examples, [Fit(FULL_SPLIT, candidate, keep=True)], both_sides=True, **options
    ).values()
    return outcome


@pytest.fixture(scope="module")
def outcome(examples):
    return fit_single_model(examples)


def extract_trees(classifier):
    trees = sorted(classifier.trees.collect())
    return list(
        grouped(
            (t.iteration, (t.tests, dict(zip(t.leaves, t.leaf_values)))) for t in trees
        ).values()
    )


def compute_training_accuracy(spark, examples, candidate):
    """Fit a classifier on synthetic ``(VIN section, label)`` pairs and return its training accuracy."""
    vins_df = create_local_dataframe(
        spark,
        [(f"QVE{text}", label) for text, label in examples],
        "vin string, label string",
    )
    classifier = fit_classifier(Examples(to_examples(vins_df, "label")), candidate)
    return fmean(
        row.label == row.prediction for row in classifier.predict(vins_df).collect()
    )


def assert_same_model(actual, expected):
    assert extract_trees(actual.classifier) == extract_trees(expected.classifier)
    assert (actual.train_curve, actual.valid_curve) == (
        expected.train_curve,
        expected.valid_curve,
    )


def reference_leaf_index(vin, splits):
    counts = Counter(bigrams(vin))
    conditions = (split.rsplit(" > ", 1) for split in splits)
    return sum(
        1 << level
        for level, (gram, threshold) in enumerate(conditions)
        if counts[gram] > int(threshold)
    )


def compute_expected_scores(vin, layers):
    scores = [0.0] * len(MODEL_CODES)
    for layer in layers:
        for class_index, (splits, leaf_values) in enumerate(layer):
            scores[class_index] += leaf_values.get(
                reference_leaf_index(vin, splits), 0.0
            )
    return scores


def compute_expected_label(vin, layers, labels):
    scores = compute_expected_scores(vin, layers)
    return labels[scores.index(max(scores))]


def test_leaf_values_match_newton_step(examples, outcome):
    layers = extract_trees(outcome.classifier)
    labels = examples.labels([FULL_SPLIT])[FULL_SPLIT]
    assert len(layers) == CANDIDATE.iterations
    for iteration, layer in enumerate(layers):
        exp_scores = [
            [
                math.exp(score)
                for score in compute_expected_scores(vin, layers[:iteration])
            ]
            for vin, _ in TRAINING
        ]
        for class_index, (splits, leaf_values) in enumerate(layer):
            assert len(splits) == CANDIDATE.depth
            rows_by_leaf = grouped(
                (
                    reference_leaf_index(vin, splits),
                    (model == labels[class_index], row[class_index] / sum(row)),
                )
                for (vin, model), row in zip(TRAINING, exp_scores)
            )
            for leaf, rows in rows_by_leaf.items():
                gradient = sum(
                    is_target - probability for is_target, probability in rows
                )
                step = gradient / (
                    sum(p * (1 - p) for _, p in rows) + 0.2 + 0.05 * abs(gradient)
                )
                assert leaf_values.get(leaf, 0.0) == pytest.approx(
                    CANDIDATE.learning_rate * step, abs=1e-3
                )


def test_first_iteration_leaf_values_scale_with_learning_rate(spark):
    vins_df = create_local_dataframe(
        spark,
        [(f"QVE{n % 40:02d}", str(n % 40)) for n in range(4000)],
        "vin string, label string",
    )
    fits = [
        Fit(FULL_SPLIT, Candidate(learning_rate=rate, iterations=1), keep=True)
        for rate in (0.1, 0.8)
    ]
    outcomes = train(Examples(to_examples(vins_df, "label")), fits)
    low_lr_values, high_lr_values = (
        [
            v
            for _, leaves in extract_trees(outcomes[fit].classifier)[0]
            for v in leaves.values()
        ]
        for fit in fits
    )
    assert high_lr_values == pytest.approx([8 * value for value in low_lr_values])
    assert max(high_lr_values) > 8


def test_splits_separate_distinct_bigram_counts(spark):
    examples = [("Y" * length, f"yy {length - 1} times") for length in (4, 7)] * 50
    assert compute_training_accuracy(spark, examples, Candidate(iterations=1)) == 1


def test_splits_separate_low_tfidf_weights_of_same_bigram(spark):
    # Both texts have the same two bigrams. The TF-IDF weights are 0.32 and 0.20 for "ab", and 0.95 and 0.98 for "aa".
    assert (
        compute_training_accuracy(
            spark,
            [("AAAAB", "short"), ("AAAAAAB", "long")] * 50,
            Candidate("TF-IDF", iterations=1),
        )
        == 1
    )


def test_split_thresholds_use_only_training_rows(pairs, examples):
    candidate = Candidate("Hash vectorizer", iterations=2)
    train_only_classifier = fit_classifier(
        Examples(to_examples(pairs.filter("pair_id % 4 > 0"), "model")), candidate
    )
    assert extract_trees(train_only_classifier) == extract_trees(
        fit_single_model(examples, candidate).classifier
    )


def test_first_tree_per_class_splits_on_model_code(examples, outcome):
    for label, (splits, _) in zip(
        examples.labels([FULL_SPLIT])[FULL_SPLIT], extract_trees(outcome.classifier)[0]
    ):
        assert f"{MODEL_CODES[label].lower()} > 0" in splits


def test_accuracy_curves_and_predictions_match_reference(pairs, examples, outcome):
    layers = extract_trees(outcome.classifier)
    labels = examples.labels([FULL_SPLIT])[FULL_SPLIT]
    for dataset, curve in (
        (TRAINING, outcome.train_curve),
        (HELD_OUT, outcome.valid_curve),
    ):
        for iteration, accuracy in enumerate(curve, 1):
            assert accuracy == fmean(
                compute_expected_label(vin, layers[:iteration], labels) == model
                for vin, model in dataset
            )
    expected = [
        (*pair, compute_expected_label(pair[1], layers, labels)) for pair in PAIRS
    ]
    assert_same_rows(outcome.classifier.predict(pairs), expected)


def test_validation_accuracy_is_comparable_to_spark_gbt(pairs, outcome):
    gbt = GBTClassifier(
        stepSize=CANDIDATE.learning_rate,
        maxDepth=CANDIDATE.depth,
        maxIter=CANDIDATE.iterations,
    )
    label_indexer = StringIndexer(
        inputCol="model", outputCol="label", handleInvalid="keep"
    )
    stages = [
        CountVectorizer(inputCol="grams", outputCol="features"),
        label_indexer,
        OneVsRest(classifier=gbt),
    ]
    df = with_ngrams(pairs).coalesce(1)
    predictions_df = (
        Pipeline(stages=stages)
        .fit(df.filter("pair_id % 4 > 0"))
        .transform(df.filter("pair_id % 4 = 0"))
    )
    assert (
        outcome.accuracy
        >= predictions_df.filter("label = prediction").count() / len(HELD_OUT) - 0.02
    )


def test_block_row_limit_does_not_change_model(spark, pairs, outcome, monkeypatch):
    monkeypatch.setattr("marque.learning.examples.MAX_BLOCK_ROWS", 30)
    monkeypatch.setattr("marque.learning.examples.MIN_SCORES_PER_TASK", 5000)
    examples = Examples(to_examples(pairs, "model", held_out=F.col("pair_id") % 4 == 0))
    assert (
        examples.blocks(
            [(FULL_SPLIT, CANDIDATE.vectorizer)], examples.labels([FULL_SPLIT])
        )
        .filter("NOT held_out")
        .count()
        > 10
    )
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_same_model(fit_single_model(examples), outcome)


def test_partition_is_read_lazily_in_bounded_chunks():
    rows = [
        {"row": n, "held_out": n % 3 == 0, "features": [n] * (n % 7)}
        for n in range(1000)
    ]
    batches = iter(pa.Table.from_pylist(rows).to_batches(100))
    chunks = chunk_train_validation_rows(batches, 50)
    first_chunk = next(chunks)
    assert length_hint(batches) == 9
    chunks = [chunk.to_pylist() for chunk in (first_chunk, *chunks)]
    assert all(len({row["held_out"] for row in chunk}) == 1 for chunk in chunks)
    assert all(
        sum(1 + len(row["features"]) for row in chunk[:-1]) < 50 for chunk in chunks
    )
    assert sorted(sum(chunks, []), key=lambda row: row["row"]) == rows


@pytest.mark.parametrize("vectorizer", VECTORIZERS)
def test_block_entry_limit_does_not_change_model(
    pairs, examples, vectorizer, monkeypatch
):
    candidate = Candidate(vectorizer, depth=3, iterations=2)
    expected = fit_single_model(examples, candidate)
    monkeypatch.setattr("marque.learning.examples.MAX_BLOCK_ENTRIES", 200)
    chunked = Examples(to_examples(pairs, "model", held_out=F.col("pair_id") % 4 == 0))
    sizes = [
        len(block.rows)
        for block in chunked.blocks(
            [(FULL_SPLIT, vectorizer)], chunked.labels([FULL_SPLIT])
        ).collect()
    ]
    assert max(sizes) < 220 and sum(sizes) > 2000
    assert_same_model(fit_single_model(chunked, candidate), expected)


@pytest.mark.parametrize("vectorizer", VECTORIZERS)
def test_block_packing_uses_one_python_worker_per_task(examples, vectorizer):
    stages = get_physical_plan(
        examples._pack(vectorizer, {FULL_SPLIT: 3}, examples.labels([FULL_SPLIT]))
    ).split("Exchange")
    assert (
        max(stage.count("MapInArrow") + stage.count("EvalPython") for stage in stages)
        == 1
    )


def test_indexing_memory_per_feature_is_bounded():
    num_rows = 20_000
    features_per_row = 6
    pool = pa.default_memory_pool()
    features = pa.array(
        [
            [
                {"term": f"{(row + n) % 256:x}", "value": 1}
                for n in range(features_per_row)
            ]
            for row in range(num_rows)
        ]
    )
    bytes_before = pool.total_bytes_allocated()
    tracemalloc.start()
    try:
        index = RowIndex.of_features(features, None)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(index.rows) == num_rows * features_per_row
    assert (peak_bytes + pool.total_bytes_allocated() - bytes_before) / (
        num_rows * features_per_row
    ) < 160


def test_duplicate_terms_in_row_are_summed_before_indexing():
    rows = [
        [("a", 1), ("b", -1), ("a", 1)],
        None,
        [("c", 1), ("c", -1)],
        [],
        [("b", 1), ("a", 1)],
    ]
    features = pa.array(
        rows, pa.list_(pa.struct({"term": pa.string(), "value": pa.int32()}))
    )
    index = RowIndex.of_features(features, None)
    assert index.questions.to_pylist() == ["a >", "a >", "b <", "b >"]
    assert [
        sorted(index.passing(condition))
        for condition in ("a > 0", "a > 1", "b < 0", "b > 0")
    ] == [[0, 4], [0], [0], [4]]
    assert all(
        not len(RowIndex.of_features(features[1:end], [0.0]).rows) for end in (1, 2, 4)
    )


def test_aggregation_fan_in_is_bounded_with_many_blocks(pairs, outcome, monkeypatch):
    monkeypatch.setattr("marque.learning.examples.MAX_BLOCK_ROWS", 2)
    monkeypatch.setattr("marque.learning.examples.MIN_SCORES_PER_TASK", 1)
    monkeypatch.setattr("marque.learning.boosting.SUMS_PER_GROUP", 6)
    original_apply = GroupedData.applyInArrow
    group_size_stats = []

    def apply_spy(groups, *args):
        if len(group_size_stats) < 3:
            group_size_stats.append(
                groups.count().agg(F.max("count"), F.sum("count")).first()
            )
        return original_apply(groups, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", apply_spy)
    examples = Examples(to_examples(pairs, "model", held_out=F.col("pair_id") % 4 == 0))
    assert (
        extract_trees(
            fit_single_model(examples, CANDIDATE._replace(iterations=1)).classifier
        )
        == extract_trees(outcome.classifier)[:1]
    )
    assert group_size_stats[0][1] > 100
    assert (
        all(max_size <= 6 for max_size, _ in group_size_stats)
        and group_size_stats[-1][1] <= 6
    )


def test_blocks_are_packed_once_per_split_and_vectorizer(
    examples, outcome, monkeypatch
):
    monkeypatch.delattr(Examples, "_pack")
    assert (
        fit_single_model(examples, CANDIDATE._replace(depth=2, iterations=1)).accuracy
        > 0.8
    )


def test_score_checkpointing_does_not_change_model(examples, outcome, monkeypatch):
    monkeypatch.setattr("marque.learning.boosting.LAYERS_PER_CHECKPOINT", 2)
    fit = Fit(FULL_SPLIT, CANDIDATE, keep=True)
    shorter_fit = Fit(FULL_SPLIT, Candidate(depth=1, iterations=3))
    outcomes = train(examples, [fit, shorter_fit], both_sides=True)
    assert_same_model(outcomes[fit], outcome)
    assert outcomes[shorter_fit].accuracy > 0.8


def test_clearing_cache_before_each_pass_does_not_change_model(
    spark, examples, outcome, monkeypatch
):
    original_grow_layers = boosting._grow_layers

    def clear_cache_and_grow_layers(*args):
        spark.catalog.clearCache()
        return original_grow_layers(*args)

    monkeypatch.setattr(boosting, "_grow_layers", clear_cache_and_grow_layers)
    assert_same_model(fit_single_model(examples), outcome)


def test_fits_are_batched_and_share_initial_iterations(examples, outcome, monkeypatch):
    monkeypatch.setattr("marque.learning.forests.LEAVES_AT_ONCE", 1100)
    full_fit = Fit(FULL_SPLIT, CANDIDATE, keep=True)
    prefix_fit = Fit(FULL_SPLIT, CANDIDATE._replace(iterations=2), keep=True)
    other_fit = Fit(FULL_SPLIT, Candidate(iterations=1, depth=2))
    first_batch, second_batch = train_in_batches(
        examples, [full_fit, prefix_fit, other_fit], both_sides=True
    )
    assert first_batch.keys() == {other_fit}
    assert_same_model(second_batch[full_fit], outcome)
    assert (
        extract_trees(second_batch[prefix_fit].classifier)
        == extract_trees(outcome.classifier)[:2]
    )


def test_model_over_leaf_limit_is_trained_saved_and_applied_in_chunks(
    spark, tmp_path, pairs, examples, outcome, monkeypatch
):
    expected = outcome.classifier.predict(pairs).collect()
    original_broadcast = spark.sparkContext.broadcast
    tree_counts = []

    def broadcast_spy(trees):
        tree_counts.append(sum(map(len, trees.values())))
        return original_broadcast(trees)

    monkeypatch.setattr("marque.learning.forests.LEAVES_AT_ONCE", 250)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    chunked_outcome = fit_single_model(examples)
    assert_same_model(chunked_outcome, outcome)
    chunked_outcome.classifier.save(str(tmp_path))
    assert_same_rows(Classifier.load(spark, str(tmp_path)).predict(pairs), expected)
    assert chunked_outcome.classifier.size > 4 * 250 and max(tree_counts) <= 4


def test_predict_each_reuses_broadcast_and_scores_in_one_pass(
    spark, pairs, outcome, monkeypatch
):
    predictions = outcome.classifier.predict(pairs).collect()
    expected = [
        (*row, row.prediction if row.pair_id % 2 else None) for row in predictions
    ]
    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    actual_df = outcome.classifier.predict_each(
        pairs,
        {
            "all": F.lit(FULL_SPLIT),
            "odd": F.when(F.col("pair_id") % 2 == 1, FULL_SPLIT),
        },
    )
    assert get_physical_plan(actual_df).count("ArrowEvalPython") == 1
    assert_same_rows(actual_df, expected)


def test_different_seed_produces_different_trees(examples, outcome):
    assert extract_trees(
        fit_single_model(examples, seed=2).classifier
    ) != extract_trees(outcome.classifier)


def test_deeper_trees_learn_bigram_interactions(spark):
    # The label is "odd" when exactly one of two bigrams is present (XOR). The other hundred or so bigrams are noise.
    rng = random.Random(0)
    templates = ["AB.CD"] * 60 + ["AB."] * 150 + [".CD"] * 150 + ["."] * 600
    texts = [
        template.replace(".", "".join(rng.choices("0123456789", k=8 - len(template))))
        for template in templates
    ]
    examples = [
        (text, "odd" if len(template) == 3 else "even")
        for text, template in zip(texts, templates)
    ]
    assert (
        compute_training_accuracy(spark, examples, Candidate(depth=2, iterations=1))
        == 1
    )
    assert (
        compute_training_accuracy(spark, examples, Candidate(depth=1, iterations=4))
        < 0.95
    )


@pytest.mark.parametrize("vectorizer", VECTORIZERS)
def test_classifier_trains_and_round_trips_with_each_vectorizer(
    spark, tmp_path, pairs, examples, vectorizer
):
    outcome = fit_single_model(examples, Candidate(vectorizer, depth=3, iterations=2))
    assert outcome.accuracy > 0.85
    outcome.classifier.save(str(tmp_path))
    loaded = Classifier.load(spark, str(tmp_path))
    assert loaded.candidate == outcome.classifier.candidate
    assert extract_trees(loaded) == extract_trees(outcome.classifier)

    predictions = loaded.predict(pairs).collect()
    assert_same_rows(predictions, outcome.classifier.predict(pairs))
    assert (
        fmean(row.model == row.prediction for row in predictions if not row.pair_id % 4)
        == outcome.accuracy
    )


def test_joined_and_broadcast_vocabularies_produce_same_classifier(request, pairs):
    def fit_tfidf_classifier():
        return fit_classifier(
            Examples(to_examples(pairs, "model")), Candidate("TF-IDF", iterations=1)
        )

    broadcast_classifier = fit_tfidf_classifier()
    request.getfixturevalue("large_scale_plans")
    join_classifier = fit_tfidf_classifier()
    assert not join_classifier.vocabulary.is_broadcast
    assert extract_trees(join_classifier) == extract_trees(broadcast_classifier)
    assert_same_rows(
        join_classifier.predict(pairs.select("vin")),
        broadcast_classifier.predict(pairs.select("vin")),
    )


def test_vocabulary_uses_only_training_rows(examples):
    doc_freqs = Counter(gram for vin, _ in TRAINING for gram in set(bigrams(vin)))
    expected = [
        (FULL_SPLIT, gram, math.log((1 + len(TRAINING)) / (1 + count)) + 1)
        for gram, count in doc_freqs.items()
    ]
    assert_same_rows(examples.vocabulary("TF-IDF").table, expected)


@pytest.mark.parametrize("vectorizer", ["Bigrams", "TF-IDF"])
def test_predicts_majority_class_when_trained_without_bigrams(
    spark, tmp_path, vectorizer
):
    short_vins_df = table(
        spark,
        "training_pairs",
        [(1, "QKA", "Anvo"), (2, "", "Belto"), (3, "QKAZ", "Belto")],
    )
    classifier = fit_classifier(
        Examples(to_examples(short_vins_df, "model")),
        Candidate(vectorizer, iterations=1),
    )
    classifier.save(str(tmp_path))
    input_df = create_local_dataframe(
        spark,
        [("QKAZZZ", "kept"), ("", "kept"), (None, "kept")],
        "vin string, text string",
    )
    expected = [
        ("QKAZZZ", "kept", "Belto"),
        ("", "kept", "Belto"),
        (None, "kept", None),
    ]
    assert_same_rows(Classifier.load(spark, str(tmp_path)).predict(input_df), expected)


@pytest.mark.parametrize(
    "wrong",
    [{"vectorizer": "Words"}, {"learning_rate": 0.0}, {"depth": 17}, {"iterations": 0}],
)
def test_rejects_invalid_hyperparameters(examples, wrong):
    with pytest.raises(ValueError):
        fit_single_model(examples, Candidate(**wrong))


def test_class_limit_is_enforced_per_split(pairs, monkeypatch):
    monkeypatch.setattr("marque.learning.examples.MAX_CLASSES", 100)
    assert (
        len(Examples(to_examples(pairs, "pair_id", split=F.col("pair_id") % 5)).splits)
        == 5
    )
    with pytest.raises(ValueError, match="classes"):
        Examples(to_examples(pairs, "pair_id"))
