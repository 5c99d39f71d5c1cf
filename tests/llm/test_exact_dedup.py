"""Tests for exact deduplication, including fingerprint collisions, and for content-defined chunking."""

import numpy as np
import pytest

from marque.llm.exact_dedup import ChunkingConfig, exact_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    replace_random_words,
    generate_random_strings,
    generate_text,
    split_words,
)
from tests.support import grouped


def reference_duplicate_groups(texts):
    members = grouped(
        ("".join(split_words(text)), (-len(text or ""), n))
        for n, text in enumerate(texts)
    )
    return [
        (min(group)[1], len(group))
        for group in (members["".join(split_words(text))] for text in texts)
    ]


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_duplicate_groups_match_reference(spark, large_scale_plans, fingerprint_bits):
    long_text = generate_text(0, 3000)
    shared_chunk_texts = ["a" * 64 + "b" * 64, "b" * 64 + "a" * 64, "a" * 128, "a" * 64]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(0, "ab \n", 400, 7),
        long_text,
        f" {long_text}",
        replace_random_words(long_text, 0, 1),
        *shared_chunk_texts,
        *["h o t"] * 600,
    ]
    groups_df = exact_duplicate_groups(
        documents(spark, texts), ChunkingConfig(16, 16, 64, fingerprint_bits)
    )
    assert collect_by_doc_id(
        groups_df, "keep_id", "group_size"
    ) == reference_duplicate_groups(texts)


def chunk_texts(*texts):
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    return ChunkingConfig().cut(data, np.cumsum([0, *map(len, texts)])).to_pylist()


def test_chunking_is_lossless_size_bounded_and_independent_of_adjacent_texts():
    text = generate_text(1, 50_000)
    (chunks,), (_, empty_chunks, batched_chunks, uniform_chunks) = chunk_texts(
        text
    ), chunk_texts("before", "", text, "x" * 20_000)
    assert chunks == batched_chunks and empty_chunks == []
    assert b"".join(chunks) == text.encode()
    assert all(512 <= len(chunk) <= 8192 for chunk in chunks[:-1] + uniform_chunks[:-1])
    assert 1000 < len(text) / len(chunks) < 2500


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 50_000)
    before, after = chunk_texts(text, f"{text[:1000]}inserted{text[1000:]}")
    assert len(set(after) - set(before)) <= 3
