"""Per-document text statistics and the features derived from them for the quality model."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marque.llm.batches import (
    Words,
    count_per_segment,
    is_space,
    offsets_to_segment_ids,
    get_byte_buffer,
    split_words,
)

_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_shouts": "!?",
    "n_stops": ".,;:",
}

COUNTS = (
    "n_words",
    "word_chars",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_CLASSES,
)

# Maps each feature to (numerator, denominator, monotonic constraint). The constraint is 1 if higher values can only
# increase quality, -1 if they can only decrease it, and 0 if the feature is unconstrained.
FEATURES = {
    "length": ("n_words", None, 1),
    "word_length": ("word_chars", "n_words", 0),
    "line_length": ("n_words", "n_lines", 0),
    "variety": ("n_distinct_words", "n_words", 0),
    "repetition": ("n_repeat_words", "n_words", -1),
    "repeated_lines": ("n_dup_lines", "n_lines", -1),
    "symbols": ("n_symbols", "word_chars", -1),
    "capitals": ("n_capitals", "word_chars", 0),
    "digits": ("n_digits", "word_chars", 0),
    "shouts": ("n_shouts", "n_words", -1),
    "stops": ("n_stops", "n_words", 0),
}


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs of 31-bit integers, assigning one dense code to each distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 31 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    """Flag each code's first occurrence. Codes are assigned in order of appearance, so a new code is a new maximum."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _word_counts(words: Words) -> dict:
    text_ids = offsets_to_segment_ids(words.bounds)
    word_codes = _encode_pairs(text_ids, words.codes)
    # Word codes are now scoped to their text, so a trigram that spans two texts cannot match any other.
    trigrams = _encode_pairs(
        _encode_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    is_repeated = np.bincount(trigrams)[trigrams] > 1
    in_repeated_trigram = np.zeros(len(word_codes), bool)
    for shift in range(3):
        in_repeated_trigram[shift : shift + len(is_repeated)] |= is_repeated
    return {
        "n_words": np.diff(words.bounds),
        "n_distinct_words": count_per_segment(
            _is_first_occurrence(word_codes), words.bounds
        ),
        "n_repeat_words": count_per_segment(in_repeated_trigram, words.bounds),
    }


def _line_counts(texts: pa.Array) -> dict:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = lines_per_text.offsets.to_numpy()
    non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    is_first = _is_first_occurrence(
        _encode_pairs(
            offsets_to_segment_ids(offsets),
            lines.dictionary_encode().indices.to_numpy(),
        )
    )
    return {
        "n_lines": count_per_segment(non_blank, offsets),
        "n_dup_lines": count_per_segment(non_blank & ~is_first, offsets),
    }


def _character_counts(texts: pa.Array) -> dict:
    data, offsets = get_byte_buffer(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(chars.encode())] = class_id
    classes = byte_to_class.take(data)
    counts = {
        name: count_per_segment(classes == class_id, offsets)
        for class_id, name in enumerate(_CHARACTER_CLASSES, 1)
    }
    return counts | {
        "word_chars": pc.utf8_length(texts).to_numpy()
        - count_per_segment(is_space(data), offsets)
    }


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the exact ``COUNTS`` for each text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. ``n_repeat_words`` counts the
    words in trigrams that occur more than once in the text. Blank lines are ignored, and ``n_dup_lines`` counts the
    lines that duplicate an earlier line.
    """
    return (
        _word_counts(split_words(texts))
        | _line_counts(texts)
        | _character_counts(texts)
    )


def build_feature_matrix(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per feature, in ``FEATURES`` order."""
    return np.column_stack(
        [
            counts[num] / (np.maximum(counts[denom], 1) if denom else 1)
            for num, denom, _ in FEATURES.values()
        ]
    )
