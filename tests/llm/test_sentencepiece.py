"""Tests that encoding and decoding match the SentencePiece library. Most inputs are random strings."""

import random
import struct

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from marque.llm.piece_lattice import suffix_array
from marque.llm.piece_model import (
    BPE,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from marque.llm.pieces import decode_ids, encode_texts
from marque.llm.queries import PIECE_MODEL, sentencepiece_ids
from marque.llm.tokens import get_tokenizer_path
from marque.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_random_strings,
    generate_text,
)
from tests.support import read_table_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL))


def load_reference_processor(model):
    return SentencePieceProcessor(model_proto=model.serialized)


def write_synthetic_model(path, algorithm, pieces):
    """Write and load a model of ``(text, score, kind)`` pieces, with the default normalizer and no byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, kind),
        )
        for text, score, kind in [("<unk>", 0, UNKNOWN), *pieces]
    ]
    path.write_bytes(
        b"".join(
            [
                *entries,
                encode_field(2, bytes([3 << 3, algorithm])),
                encode_field(3, b""),
            ]
        )
    )
    return PieceModel.load(path)


def test_sample_encoding_matches_reference_and_round_trips(spark, folders, model):
    texts = [
        row["text"]
        for row in sorted(
            read_table_rows(folders["sf0.01"], "documents"),
            key=lambda row: row["doc_id"],
        )
    ]
    expected = [
        (len(ids), ids, True) for ids in load_reference_processor(model).encode(texts)
    ]
    assert (
        collect_by_doc_id(
            sentencepiece_ids(spark, folders["sf0.01"]), "n_tokens", "ids", "round_trip"
        )
        == expected
    )


def test_edge_case_encoding_matches_reference_and_round_trips(spark, model):
    pieces = [
        *"aeinst  \n\t\x00=-0é語🚗\U000e0041",
        " " * 7,
        *random.Random(0).sample(model.pieces[259:], 300),
    ]
    random_texts = [
        text.replace("▁", " ") for text in generate_random_strings(0, pieces, 3000, 25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *(" " * n + "a" for n in range(70)),
        generate_text(0, 300_000),
    ]
    encoded_df = encode_texts(documents(spark, texts), model, check=True)
    non_null_texts = [text or "" for text in texts]
    expected = [
        (ids, "▁" not in text)
        for ids, text in zip(
            load_reference_processor(model).encode(non_null_texts), non_null_texts
        )
    ]
    assert collect_by_doc_id(encoded_df, "ids", "round_trip") == expected
    assert collect_by_doc_id(decode_ids(encoded_df.drop("text"), model), "text") == [
        text.replace("▁", " ") for text in non_null_texts
    ]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
def test_random_models_with_tied_scores_match_reference_across_small_windows(
    spark, tmp_path, monkeypatch, algorithm
):
    monkeypatch.setattr("marque.llm.piece_lattice.WINDOW_BYTES", 101)
    rng = random.Random(algorithm)
    vocabulary = {
        *"▁abé",
        *(
            rng.choice(["", "▁"]) + text
            for text in generate_random_strings(1, "abé", 150, 5)
            if text
        ),
    }
    pieces = [(text, -rng.randrange(1, 30) / 2, NORMAL) for text in sorted(vocabulary)]
    model = write_synthetic_model(tmp_path / "random.model", algorithm, pieces)
    texts = generate_random_strings(2, "aaabbbé z", 2000, 40)
    expected = load_reference_processor(model).encode(texts)
    decoded_df = decode_ids(encode_texts(documents(spark, texts), model), model)
    assert collect_by_doc_id(decoded_df, "ids", "text") == [
        (ids, load_reference_processor(model).decode(ids) if ids else "")
        for ids in expected
    ]


def test_decode_handles_null_control_and_invalid_ids(spark, model):
    word_id = model.pieces.index("▁the")
    lead_byte_id = model.pieces.index("<0xE2>")
    id_lists = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, -1],
        [len(model.pieces)],
        [lead_byte_id, word_id],
    ]
    df = create_local_dataframe(
        spark, enumerate(id_lists), "doc_id bigint, ids array<bigint>"
    )
    assert collect_by_doc_id(decode_ids(df, model), "text") == [
        "",
        "",
        "the the",
        "the ⁇  ⁇ ",
        " ⁇ ",
        "\ufffd the",
    ]


@pytest.mark.parametrize(
    "piece", [("a▁a", 0, NORMAL), ("ab", 0, NORMAL), ("aa", 0, USER_DEFINED)]
)
def test_rejects_models_with_unsupported_pieces(tmp_path, piece):
    with pytest.raises(ValueError):
        write_synthetic_model(
            tmp_path / "odd.model", BPE, [("▁", 0, NORMAL), ("a", 0, NORMAL), piece]
        )


@pytest.mark.parametrize("depth", [4, 8, 11])
def test_suffix_array_is_sorted_to_requested_depth(depth):
    text = "bananaébandana".encode()
    offsets, _ = suffix_array(text, np.arange(len(text)), depth)
    assert offsets.tolist() == sorted(
        range(len(text)), key=lambda offset: (text[offset:] + b"\xff" * depth)[:depth]
    )
