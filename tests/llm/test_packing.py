"""Tests that pieces match the tokenizer's ids and that packing is valid and as efficient as best-fit decreasing."""

import random
from bisect import bisect_left, insort

import numpy as np
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from marque.llm import packing
from marque.llm.packing import assemble_sequences, pack, min_sequences_needed
from marque.llm.stages import TOKENIZER
from marque.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from marque.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_strings,
    generate_text,
)
from tests.support import assert_same_rows, grouped

RNG = random.Random(0)
LENGTHS = {
    "like documents": [
        min(2048, 1 + int(RNG.lognormvariate(6.3, 1))) for _ in range(4000)
    ],
    "all short": [RNG.randint(1, 100) for _ in range(6000)],
    "all empty": [1] * 9000,
    "two to a sequence": [700] * 1001,
    "halves and wholes": [1024, 1024, 1024, 1025, 1023, 2048],
}


def create_pieces_df(spark, lengths):
    return create_local_dataframe(
        spark,
        [(n, 0, size) for n, size in enumerate(lengths)],
        "doc_id long, piece int, length long",
    )


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity):
    sequences = grouped((row.sequence_id, (row.offset, row.length)) for row in rows)
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", LENGTHS)
def test_packing_matches_best_fit_efficiency_in_few_sweeps(spark, name, monkeypatch):
    lengths = LENGTHS[name]
    calls = []
    original_sweep = packing._sweep
    monkeypatch.setattr(
        packing, "_sweep", lambda *args: calls.append(1) or original_sweep(*args)
    )
    rows = pack(create_pieces_df(spark, lengths)).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert count_valid_sequences(rows, 2048) <= 1.002 * best_fit_decreasing(
        lengths, 2048
    )
    assert len(calls) <= 10


def test_packing_is_independent_of_partitioning(spark, request):
    pieces_df = create_pieces_df(spark, [1 + n * n % 16 for n in range(300)])
    single_partition_rows = pack(pieces_df.coalesce(1), 16).collect()
    request.getfixturevalue("large_scale_plans")
    assert_same_rows(pack(pieces_df.repartition(5), 16), single_partition_rows)


@pytest.mark.parametrize("length", [0, 17, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(PySparkException, match="length from 1 to 16"):
        pack(create_pieces_df(spark, [3, length]), 16)


def test_sequence_lower_bound_accounts_for_total_length_and_piece_count():
    def histogram(**by_size):
        return np.array([by_size.get(f"of_{size}", 0) for size in range(11)])

    assert min_sequences_needed(histogram(of_4=7), histogram()) == 4
    assert min_sequences_needed(histogram(of_4=7), histogram(of_3=50, of_9=1)) == 3
    assert min_sequences_needed(histogram(of_1=5, of_5=2), histogram()) == 2
    assert min_sequences_needed(histogram(of_2=2), histogram(of_4=9)) == 0


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_pieces_match_tokenizer_ids_split_at_capacity(spark, name, monkeypatch):
    monkeypatch.setattr("marque.llm.word_memo.MEMO_BYTES", 2000)
    monkeypatch.setattr("marque.llm.tokens.LOOKUP_BYTES", 500)
    fragments = [
        *"ab'sÉİΣς1 \n\t\x00\u00a0\u0301\u0323\u0344\u0958\u1100\u1161\u2000한🚗.-",
        "'ll",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(0, fragments, 1500, 30),
        generate_text(0, 250_000),
        generate_text(1),
    ]
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 500)):
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    len(ids[start : start + 500]),
                    ids[start : start + 500].tobytes(),
                )
            )
    pieces_df = tokenize_into_pieces(
        documents(spark, texts).coalesce(2), get_tokenizer_path(name), 500
    )
    assert_same_rows(
        pieces_df.select("doc_id", "piece", "start", "length", "token_ids"), expected
    )


def test_document_exactly_at_capacity_is_not_split(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, ["a " * 3, "a " * 4, "a " * 7]),
        get_tokenizer_path(TOKENIZER),
        4,
    )
    assert_same_rows(
        pieces_df.select("doc_id", "length"), [(0, 4), (1, 4), (1, 1), (2, 4), (2, 4)]
    )


def test_assembled_sequences_contain_each_piece_at_its_offset(spark):
    docs = documents(spark, [generate_text(seed, 1 + seed) for seed in range(40)])
    packed_df = pack(tokenize_into_pieces(docs, get_tokenizer_path(TOKENIZER), 64), 64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)
    assert sum(len(row.token_ids) for row in sequences.values()) == sum(
        len(row.token_ids) for row in pieces
    )
