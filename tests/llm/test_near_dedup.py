"""Tests that near-duplicate clusters match an all-pairs reference and that sketches have the expected statistics."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marque.llm import near_dedup
from marque.llm.components import connected_components
from marque.llm.crowds import split_skewed_buckets
from marque.llm.near_dedup import SimilarityConfig, near_duplicate_clusters
from marque.llm.setsketch import JointLikelihood, band_keys, merge, sketch
from marque.llm.tiles import compare_in_tiles
from marque.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    lower,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, grouped


def find_connected_components(n_nodes, edges):
    component_ids = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        if low != high:
            component_ids = [low if label == high else label for label in component_ids]
    return component_ids


def reference_duplicate_clusters(texts, width):
    shingle_sets = []
    for words in (split_words(lower(text)) for text in texts):
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    return list(
        zip(map(len, shingle_sets), find_connected_components(len(shingle_sets), edges))
    )


def build_sketches(hash_sets, n_registers=252):
    return sketch(
        np.concatenate(hash_sets), np.cumsum([0, *map(len, hash_sets)]), n_registers
    )


def generate_hash_set_pairs(n_pairs, n_shared, n_left_only, n_right_only):
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + n_left_only + n_right_only), np.uint64
    )
    return list(hashes[:, : n_shared + n_left_only]), list(hashes[:, n_left_only:])


@pytest.mark.parametrize("cost", [0, 10**9], ids=["by shingle", "by band"])
def test_skewed_buckets_near_threshold_match_reference_with_small_tiles(
    spark, large_scale_plans, monkeypatch, cost
):
    monkeypatch.setattr("marque.llm.crowds.SHINGLE_MEETING_COST", cost)
    monkeypatch.setattr("marque.llm.near_dedup.TILE_SKETCHES", 16)
    monkeypatch.setattr("marque.llm.near_dedup.TILE_SHINGLES", 1500)
    monkeypatch.setattr("marque.llm.near_dedup.CROWD", 24)
    variants = [
        replace_random_words(generate_text(0, 120), seed, 2 + seed % 6)
        for seed in range(150)
    ]
    boilerplate = [
        f"{generate_text(1, 70)} {generate_text(seed, 8 + seed % 9)}"
        for seed in range(100, 160)
    ]
    texts = [*variants, *boilerplate, *[variants[5]] * 100]
    random.Random(0).shuffle(texts)
    expected = reference_duplicate_clusters(texts, 2)
    assert 20 < len({component_id for _, component_id in expected}) < 150
    clusters_df = near_duplicate_clusters(
        documents(spark, texts), SimilarityConfig(shingle_words=2)
    )
    assert collect_by_doc_id(clusters_df, "n_shingles", "component_id") == expected


@pytest.mark.parametrize(
    "passage", [150, 170], ids=["below the threshold's share", "above it"]
)
def test_documents_sharing_only_boilerplate_are_not_compared(
    spark, monkeypatch, passage
):
    original_remaining_candidates = near_dedup._remaining_candidates
    max_bucket_sizes = []

    def record_max_bucket_size(members, *args):
        max_bucket_sizes.append(
            members.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return original_remaining_candidates(members, *args)

    monkeypatch.setattr(near_dedup, "CROWD", 16)
    monkeypatch.setattr(near_dedup, "_remaining_candidates", record_max_bucket_size)
    texts = [
        f"{generate_text(0, passage)} {generate_text(seed, 200 - passage, 10**6)}"
        for seed in range(1, 1500)
    ]
    clusters_df = near_duplicate_clusters(
        documents(spark, [*texts, replace_random_words(texts[700], 0, 1)])
    )
    assert collect_by_doc_id(clusters_df, "component_id") == [*range(len(texts)), 700]
    assert max_bucket_sizes[0] <= 18


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_splitting_skewed_buckets_preserves_all_cross_component_edges(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr("marque.llm.crowds.SHINGLE_MEETING_COST", 0)
    rng = random.Random(3)
    meets_threshold = SimilarityConfig(threshold=threshold).is_reached
    shingle_sets = [
        {0, *(n for n in range(1, 25) if rng.random() < 5 / n)} for _ in range(400)
    ]
    component_ids = [0 if n % 3 == 0 else n for n in range(len(shingle_sets))]
    members = [
        (0, 0, n, component_ids[n], 0, [False, True]) for n in range(len(shingle_sets))
    ]
    profiles = [
        (n, len(shingles), np.array(sorted(shingles), np.int64).tobytes())
        for n, shingles in enumerate(shingle_sets)
    ]
    schema = "bucket bigint, band int, doc_id bigint, component_id bigint, pivot bigint, roles array<boolean>"
    split_rows = split_skewed_buckets(
        create_local_dataframe(spark, members, schema),
        create_local_dataframe(
            spark, profiles, "doc_id bigint, n_shingles bigint, shingles binary"
        ),
        meets_threshold,
    ).collect()

    build_side = grouped(
        (row.bucket, row.doc_id) for row in split_rows if False in row.roles
    )
    candidate_pairs = {
        frozenset((row.doc_id, build_id))
        for row in split_rows
        if True in row.roles
        for build_id in build_side.get(row.bucket, ())
    }
    cross_component_pairs = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if component_ids[a] != component_ids[b]
    ]
    edges = {
        frozenset((a, b))
        for a, b in cross_component_pairs
        if meets_threshold(
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
    }
    assert len(edges) > 100
    assert edges <= candidate_pairs
    assert len(candidate_pairs) < len(cross_component_pairs)


def test_two_large_clusters_merge_using_only_pivots(spark, monkeypatch):
    original_best_pivots = near_dedup._best_pivots
    calls = []
    monkeypatch.setattr(near_dedup, "CROWD", 16)
    monkeypatch.setattr(
        near_dedup,
        "_best_pivots",
        lambda *args: calls.append(1) or original_best_pivots(*args),
    )
    monkeypatch.delattr(near_dedup, "_remaining_candidates")
    # Clusters A and B are connected, but B's first document has too much unique text to match any document in A.
    shared = generate_text(0, 904, 10**6)
    base_a, base_b = (f"{shared} {generate_text(seed, 105, 10**6)}" for seed in (1, 2))
    texts = [
        base_a,
        f"{base_b} {generate_text(3, 30, 10**6)}",
        *(f"{base} end{n}" for n in range(200) for base in (base_a, base_b)),
    ]
    assert set(
        collect_by_doc_id(
            near_duplicate_clusters(documents(spark, texts)), "component_id"
        )
    ) == {0}
    assert len(calls) == 2


def test_clustering_handles_chains_edge_cases_and_pairs_at_threshold(spark):
    chain = [generate_text(2, 300)]
    for seed in range(25):
        chain.append(replace_random_words(chain[-1], seed, 5))
    random.Random(1).shuffle(chain)
    # The truncated texts keep 40 and 39 of 50 shingles, so only the first pair reaches a similarity of exactly 0.8.
    at_threshold, below_threshold = (
        generate_text(seed, 54, 10**6).split() for seed in (3, 4)
    )
    borderline = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:44],
            below_threshold,
            below_threshold[:43],
        )
    ]
    long_text = generate_text(5, 300_000, 10**6)
    texts = [
        *borderline,
        *chain,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 2000),
    ]

    actual = collect_by_doc_id(
        near_duplicate_clusters(documents(spark, texts)),
        "n_shingles",
        "component_id",
        "kept",
    )
    assert [component_id for _, component_id, _ in actual[:30]] == [
        0,
        0,
        2,
        3,
        *[4] * 26,
    ]
    assert actual == [
        (*row, row[1] == n)
        for n, row in enumerate(reference_duplicate_clusters(texts, 5))
    ]


def test_merged_sketches_equal_sketch_of_union():
    left_sets, right_sets = generate_hash_set_pairs(5, 30, 70_000, 20)
    unions = [np.union1d(left, right) for left, right in zip(left_sets, right_sets)]
    assert (
        merge(build_sketches(left_sets), build_sketches(right_sets))
        == build_sketches(unions)
    ).all()


@pytest.mark.parametrize("sizes", [(8, 1, 1), (80, 20, 0), (400, 50, 50)])
def test_pairs_at_threshold_share_a_band_and_pass_likelihood_filter(sizes):
    left_sets, right_sets = generate_hash_set_pairs(3000, *sizes)
    left = build_sketches(left_sets)
    right = build_sketches(right_sets)
    shared_bands = (band_keys(left, 42) == band_keys(right, 42)).sum(axis=1)
    assert shared_bands.min() > 0
    assert shared_bands.mean() == pytest.approx(42 * 0.8**6, rel=0.03)
    assert shared_bands.var() == pytest.approx(42 * 0.8**6 * (1 - 0.8**6), rel=0.15)
    likelihood = JointLikelihood(
        left, right, np.full(3000, len(left_sets[0])), np.full(3000, len(right_sets[0]))
    )
    assert not np.isnan(likelihood.screen(0.8, 5)).any()


def test_joint_estimate_has_lower_variance_than_register_match_rate():
    left_sets, right_sets = generate_hash_set_pairs(500, 200, 190, 10)
    left = build_sketches(left_sets)
    right = build_sketches(right_sets)
    likelihood = JointLikelihood(left, right, np.full(500, 390), np.full(500, 210))
    assert likelihood.estimate().mean() == pytest.approx(0.5, abs=0.005)
    assert likelihood.estimate().std() < 0.6 * (left == right).mean(axis=1).std()
    assert np.isnan(likelihood.screen(0.8, 5)).all()


def test_connected_components_on_path_star_and_random_graphs(spark, large_scale_plans):
    rng = random.Random(2)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((1999, n) for n in range(1000, 1999))]
    edges += [rng.sample(range(100, 400), 2) for _ in range(150)]
    edges_df = create_local_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(2000, edges))
        if node != root
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_tiles_are_bounded_and_cover_each_probe_build_pair_once(spark):
    members_df = spark.range(3000).toDF("doc_id")
    assignments_df = members_df.withColumns(
        {
            "group": (F.col("doc_id") < 2990).cast("bigint"),
            "visitor": F.col("doc_id") % 5 == 0,
        }
    )

    def count_rows_per_side(rows, bounds):
        probe_counts = np.add.reduceat(
            rows["visitor"].to_numpy().astype(np.int64), bounds[:-1]
        )
        yield pa.record_batch(
            {"visitors": probe_counts, "hosts": np.diff(bounds) - probe_counts}
        )

    tiles = compare_in_tiles(
        assignments_df,
        members_df,
        F.lit(1),
        100,
        count_rows_per_side,
        "visitors bigint, hosts bigint",
    ).collect()
    assert sum(n_probe * n_build for n_probe, n_build in tiles) == 598 * 2392 + 2 * 8
    assert max(map(max, tiles)) < 150


@pytest.mark.parametrize(
    "wrong", [{"shingle_words": 0}, {"threshold": 0}, {"threshold": 1.1}, {"bands": 0}]
)
def test_rejects_invalid_similarity_config(wrong):
    with pytest.raises(ValueError):
        SimilarityConfig(**wrong)
