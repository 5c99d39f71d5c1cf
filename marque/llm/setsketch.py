"""Word shingle sets and their SetSketches (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog").

Each register applies its own exponentially distributed hash to the set and stores the minimum, quantized to a power
of ``BASE``. Quantization is monotonic, so the sketch of a union is the element-wise maximum of the registers, and the
probability that two sets collide in a register is at least their Jaccard similarity.
"""

import numpy as np
import pyarrow as pa
import xxhash

from marque.llm.batches import (
    to_python_list,
    counts_to_offsets,
    offsets_to_segment_ids,
    split_words,
)

BASE = 1.001
RATE = 20.0
MAX_REGISTER_VALUE = np.iinfo(np.uint16).max

# Shingles are hashed for all registers in chunks of this size, so that they stay in the CPU cache.
_STRIDE = 1 << 16
_SEARCH_STEPS = 16

# The published multipliers of the SplitMix64 finalizer.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _MIX_1
    values = (values ^ values >> np.uint64(27)) * _MIX_2
    return values ^ values >> np.uint64(31)


def shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, as a flat array and per-text offsets.

    A text with fewer than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    word_bytes = to_python_list(words.distinct.cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )[words.codes]
    lengths = np.diff(words.bounds)
    offsets = counts_to_offsets(np.maximum(lengths - shingle_size + 1, lengths > 0))
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.arange(offsets[-1]) + (words.bounds - offsets)[text_ids]
    n_words = lengths[text_ids]

    shingles = _mix_hashes(hashes[starts])
    for step in range(1, shingle_size):
        shingles = np.where(
            step < n_words,
            _mix_hashes(shingles + hashes.take(starts + step, mode="clip")),
            shingles,
        )
    for start, end in zip(offsets, offsets[1:]):
        shingles[start:end].sort()
    is_distinct = np.ones(len(shingles), bool)
    is_distinct[1:] = (shingles[1:] != shingles[:-1]) | (text_ids[1:] != text_ids[:-1])
    return shingles[is_distinct], counts_to_offsets(
        np.bincount(text_ids[is_distinct], minlength=len(texts))
    )


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge pairs of sketches into the sketches of their sets' unions."""
    return np.maximum(left, right)


def _quantize_minima(minima: np.ndarray) -> np.ndarray:
    """Apply the deferred exponential transform to uniform 32-bit hash minima and quantize them to register values."""
    exponential = -np.log1p(-(minima + 0.5) / 2**32) / RATE
    return np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)), 0, MAX_REGISTER_VALUE
    ).astype("<u2")


def sketch(shingles: np.ndarray, offsets: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set by merging per-chunk sketches. An empty set has all-zero registers."""
    multipliers = (
        _mix_hashes(np.arange(1, n_registers + 1, dtype=np.uint64)) | np.uint64(1)
    ).astype(np.uint32)
    odd_hashes = (shingles | np.uint64(1)).astype(np.uint32)
    set_ids = offsets_to_segment_ids(offsets)
    sketches = np.zeros((len(offsets) - 1, n_registers), "<u2")
    for start in range(0, len(odd_hashes), _STRIDE):
        chunk = odd_hashes[start : start + _STRIDE]
        chunk_set_ids, set_starts = np.unique(
            set_ids[start : start + _STRIDE], return_index=True
        )
        minima = np.stack(
            [np.minimum.reduceat(chunk * factor, set_starts) for factor in multipliers],
            axis=1,
        )
        sketches[chunk_set_ids] = merge(
            sketches[chunk_set_ids], _quantize_minima(minima)
        )
    return sketches


def band_keys(registers: np.ndarray, n_bands: int) -> np.ndarray:
    """Return a 64-bit LSH key per sketch and band, hashed from the band's index and register values."""
    keys = np.broadcast_to(
        _mix_hashes(np.arange(1, n_bands + 1, dtype=np.uint64)),
        (len(registers), n_bands),
    )
    for start in range(0, registers.shape[1], n_bands):
        keys = _mix_hashes(keys + registers[:, start : start + n_bands])
    return keys.view(np.int64)


class JointLikelihood:
    """Maximum-likelihood Jaccard similarity estimator for pairs of sketches with known set sizes.

    It uses the counts of registers that are greater on the left, greater on the right, and equal. This is more
    accurate than the fraction of equal registers alone, especially for sets of different sizes.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ):
        self.greater = (left > right).sum(axis=1)
        self.less = (left < right).sum(axis=1)
        self.equal = left.shape[1] - self.greater - self.less
        self.left_share = left_sizes / (left_sizes + right_sizes)
        self.highest = np.minimum(left_sizes, right_sizes) / np.maximum(
            left_sizes, right_sizes
        )

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood at the given similarity."""

        def compute_p_greater(size_fraction: np.ndarray) -> np.ndarray:
            exclusive_fraction = np.maximum(
                size_fraction - (1 - size_fraction) * similarity, 0
            )
            return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

        p_greater = compute_p_greater(self.left_share)
        p_less = compute_p_greater(1 - self.left_share)
        outcomes = (
            (self.greater, p_greater),
            (self.less, p_less),
            (self.equal, 1 - p_greater - p_less),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity. The likelihood is unimodal, so ternary search applies."""
        low = np.zeros_like(self.highest)
        high = self.highest
        for _ in range(_SEARCH_STEPS):
            mid_low = (2 * low + high) / 3
            mid_high = (low + 2 * high) / 3
            is_increasing = self.log_at(mid_low) < self.log_at(mid_high)
            low = np.where(is_increasing, mid_low, low)
            high = np.where(is_increasing, high, mid_high)
        return (low + high) / 2

    def screen(self, threshold: float, sigmas: float) -> np.ndarray:
        """Return the estimates, with NaN where set sizes or a likelihood-ratio test rule out reaching the threshold."""
        estimate = self.estimate()
        is_close = 2 * (self.log_at(estimate) - self.log_at(threshold)) <= sigmas**2
        return np.where(
            (self.highest >= threshold - 1e-9) & ((estimate >= threshold) | is_close),
            estimate,
            np.nan,
        )
