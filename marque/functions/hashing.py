"""Signed feature hashing (the hashing trick) for n-grams, which avoids fitting a vocabulary.

Buckets use standard MurmurHash3 (x86, 32-bit, seed 0) for compatibility with other tools. Spark's ``hash`` and
``HashingTF`` hard-code the seed to 42, so this is implemented as an Arrow UDF. It hashes each distinct n-gram once
per batch and vectorizes the remaining steps.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard MurmurHash3 constants: block multipliers, the increment and the finalization multipliers.
_C1, _C2 = 0xCC9E2D51, 0x1B873593
_MURMUR3_INCREMENT = 0xE6546B64
_FINAL_1, _FINAL_2 = 0x85EBCA6B, 0xC2B2AE35

_UINT32_MASK = 0xFFFFFFFF


def _rotate_left(word: int, bits: int) -> int:
    return (word << bits | word >> 32 - bits) & _UINT32_MASK


def murmur3(data: bytes) -> int:
    """Return the MurmurHash3 of ``data`` as a signed 32-bit integer."""
    state = 0
    for start in range(0, len(data), 4):
        block = data[start : start + 4]
        state ^= (
            _rotate_left(int.from_bytes(block, "little") * _C1 & _UINT32_MASK, 15) * _C2
            & _UINT32_MASK
        )
        if len(block) == 4:
            state = _rotate_left(state, 13) * 5 + _MURMUR3_INCREMENT & _UINT32_MASK
    state ^= len(data)
    state = (state ^ state >> 16) * _FINAL_1 & _UINT32_MASK
    state = (state ^ state >> 13) * _FINAL_2 & _UINT32_MASK
    state ^= state >> 16
    return state - (state >> 31 << 32)


def _hash_batch(ngrams: pa.ListArray, num_buckets: int) -> pa.ListArray:
    encoded = ngrams.flatten().dictionary_encode()
    hashes = np.array(
        [murmur3(ngram.encode()) for ngram in encoded.dictionary.to_pylist()], np.int64
    )
    hashes = hashes[encoded.indices.to_numpy()]

    flat_indices = (
        ngrams.value_parent_indices().to_numpy() * num_buckets
        + np.abs(hashes) % num_buckets
    )
    unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
    sums = np.bincount(inverse, weights=np.where(hashes >= 0, 1.0, -1.0))
    row_indices, terms = np.divmod(unique_indices[sums != 0], num_buckets)
    sums = sums[sums != 0]

    values = sums / np.sqrt(np.bincount(row_indices, weights=sums**2))[row_indices]
    features = pa.StructArray.from_arrays(
        [terms.astype(np.int32), values], ["term", "value"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(len(ngrams) + 1)), features
    )


def hashed_features(ngrams: Column | str, num_buckets: int) -> Column:
    """Hash n-grams into an L2-normalized array of ``(term, value)``, where ``term`` is the bucket index.

    The sign of an n-gram's hash determines whether it increments or decrements its bucket, so collisions cancel out
    on average. Buckets that sum to zero are omitted.
    """

    @F.arrow_udf("array<struct<term: int, value: double>>")
    def hash_ngrams(batch: pa.Array) -> pa.Array:
        return _hash_batch(batch, num_buckets)

    return hash_ngrams(ngrams)


# Pickle this module by value so that the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
