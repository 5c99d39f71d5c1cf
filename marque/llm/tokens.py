"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Ids are stored as binary values of little-endian uint32, the format that trainers memory-map.
"""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marque.llm.batches import (
    to_python_list,
    counts_to_offsets,
    to_binary_array,
    cache_per_worker,
    offsets_to_segment_ids,
    split_words,
    with_text_results,
)
from marque.llm.word_memo import ID_BYTES, LOOKUP_BYTES, WordTokenCache

_WORD_BATCH_SIZE = 64


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class _Encoder:
    """Tokenizer wrapper that encodes and caches individual words if the tokenizer discards whitespace between them."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_token_text = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        per_word_ids = self._each(["a", "b.", "c", "d"])[0]
        full_text_ids = self._each([" a  b.\n\tc d\r\n"])[0]
        can_cache_words = np.array_equal(per_word_ids, full_text_ids) and not any(
            map(str.isspace, added_token_text)
        )
        self._memo = WordTokenCache(self._words) if can_cache_words else None

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return (
            self._memo.ids(split_words(texts))
            if self._memo
            else self._each(to_python_list(texts))
        )

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per batch to limit the tokenizer to the task's single core.
        encode = self._tokenizer.encode_batch_fast
        ids_per_text = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts
        ]
        return np.concatenate(ids_per_text), counts_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches to amortize call overhead, mapping tokens back to words by character offset."""
        word_offsets = counts_to_offsets([len(word) + 1 for word in words])
        ids = []
        token_offsets = []
        for i, base_offset in zip(
            range(0, len(words), _WORD_BATCH_SIZE),
            word_offsets[::_WORD_BATCH_SIZE].tolist(),
        ):
            encoding = self._tokenizer.encode(
                " ".join(words[i : i + _WORD_BATCH_SIZE]), add_special_tokens=False
            )
            ids += encoding.ids
            token_offsets += [base_offset + start for start, _ in encoding.offsets]
        return np.array(ids, np.uint32), np.searchsorted(token_offsets, word_offsets)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: Path | str, max_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Return one row per piece, replacing the text with ``piece`` (0-based), ``start``, ``length`` and ``token_ids``.

    Each document is encoded without adding special tokens and terminated with ``eos_id``, so a null or empty text
    yields a single one-token piece. Only documents longer than ``max_length`` tokens are split, into full pieces and a
    remainder. Each row is treated as a separate document, regardless of its id. The tokenizer file is read on the
    client and shipped with the tasks.
    """
    if max_length < 1:
        raise ValueError("A piece must have room for a token.")
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(_Encoder, Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def tokenize_batch(texts: pa.Array) -> dict:
        ids, offsets = get_encoder().ids(texts)
        ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
        offsets = offsets + np.arange(len(offsets))
        piece_offsets = counts_to_offsets(-(-np.diff(offsets) // max_length))
        doc_idx = offsets_to_segment_ids(piece_offsets)
        splits = np.append(
            offsets[doc_idx]
            + (np.arange(piece_offsets[-1]) - piece_offsets[doc_idx]) * max_length,
            offsets[-1],
        )
        return {
            "token_ids": pa.LargeListArray.from_arrays(
                piece_offsets, to_binary_array(ids, splits * ID_BYTES)
            )
        }

    tokenized = with_text_results(
        docs, tokenize_batch, "token_ids array<binary>", LOOKUP_BYTES
    )
    # Temporarily name the array "start". That column is about to be overwritten, so the name cannot collide.
    return (
        tokenized.drop("text", "piece", "start", "length")
        .withColumnRenamed("token_ids", "start")
        .select("*", F.posexplode("start").alias("piece", "token_ids"))
        .withColumn("start", F.col("piece").cast("bigint") * max_length)
        .withColumn("length", (F.octet_length("token_ids") / ID_BYTES).cast("bigint"))
    )
