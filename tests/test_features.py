"""Tests for VIN substrings, n-grams, feature hashing and vocabularies against pure Python reference results."""

import math
import random
from collections import Counter

import pytest

from marque.functions.hashing import murmur3
from marque.functions.vins import char_ngrams, vehicle_attrs, wmi
from marque.operators.features import (
    HASH_BUCKETS,
    explode_features,
    with_ngrams,
    with_hashed_features,
)
from marque.operators.vocabulary import Vocabulary
from marque.queries.features import hashed_bigrams
from marque.sources.tables import read_table, create_local_dataframe
from tests.awkward import EDGE_CASE_VINS
from tests.support import assert_same_rows, bigrams, read_table_rows


def vins(spark, *values):
    return create_local_dataframe(spark, zip(values), "vin string")


def test_substrings_and_bigrams_use_unicode_code_points(spark):
    # Lowercasing expands the dotted I to two code points and maps final and non-final sigma to different letters.
    edge_cases = [*EDGE_CASE_VINS, "QKAİİAΣAAΣ"]
    actual_df = with_ngrams(vins(spark, *edge_cases)).select(
        "vin", wmi("vin"), vehicle_attrs("vin"), "grams"
    )
    assert_same_rows(
        actual_df, [(vin, vin[:3], vin[3:10], bigrams(vin)) for vin in edge_cases]
    )


def test_char_ngrams_supports_length_range(spark):
    ngrams_df = vins(spark, "abc", "a", "", None).select(char_ngrams("vin", 1, 3))
    assert_same_rows(
        ngrams_df, [(["a", "b", "c", "ab", "bc", "abc"],), (["a"],), ([],), (None,)]
    )
    with pytest.raises(ValueError):
        char_ngrams("vin", 3, 2)


def test_murmur3_matches_commons_codec(spark):
    reference_hash = spark._jvm.org.apache.commons.codec.digest.MurmurHash3.hash32x86
    rng = random.Random(1)
    for data in (rng.randbytes(length % 14) for length in range(200)):
        assert murmur3(data) == reference_hash(bytearray(data))


def compute_expected_hashed_features(pairs, num_buckets):
    for pair in pairs:
        bucket_sums = Counter()
        for hash_value in (murmur3(gram.encode()) for gram in bigrams(pair["vin"])):
            bucket_sums[abs(hash_value) % num_buckets] += 1 if hash_value >= 0 else -1
        l2_norm = math.hypot(*bucket_sums.values())
        yield from (
            (pair["pair_id"], bucket, total / l2_norm)
            for bucket, total in bucket_sums.items()
            if total
        )


@pytest.mark.parametrize("tables", ["sf0.01", "awkward", "empty"])
def test_hashed_bigrams(spark, folders, tables):
    expected = compute_expected_hashed_features(
        read_table_rows(folders[tables], "training_pairs"), HASH_BUCKETS
    )
    assert_same_rows(hashed_bigrams(spark, folders[tables]), expected)


def test_hash_collisions_sum_signed_counts(spark, folders):
    hashed_df = with_hashed_features(
        with_ngrams(read_table(spark, folders["awkward"], "training_pairs")), buckets=3
    )
    expected = compute_expected_hashed_features(
        read_table_rows(folders["awkward"], "training_pairs"), 3
    )
    assert_same_rows(
        explode_features(hashed_df, ["pair_id"], "bucket", "weight"), expected
    )


def test_batch_without_ngrams_has_empty_features(spark):
    assert_same_rows(
        with_hashed_features(with_ngrams(vins(spark, "QKA", None))).select("features"),
        [([],), ([],)],
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_count_vectors_preserve_duplicate_rows_and_exclude_unseen_ngrams(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("large_scale_plans")
    vocabulary = Vocabulary.fit(with_ngrams(vins(spark, "QKAZZZ", "QKAAZ")))
    assert (vocabulary.size, vocabulary.is_broadcast) == (2, broadcast)
    vectors_df = vocabulary.with_count_vectors(
        with_ngrams(vins(spark, "QKAZZZAZ", "QKAZZZAZ", "QKA12", "Q"))
    )
    expected = [([0, 1], [1, 2], 1), ([0, 1], [1, 2], 1), ([], [], 1), ([], [], 0)]
    assert_same_rows(vectors_df.select("indices", "counts", "unseen"), expected)
