"""SentencePiece encoding and decoding of whole documents. The model is shipped to the executors with the tasks."""

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from marque.llm.batches import (
    Words,
    to_python_list,
    to_binary_array,
    cache_per_worker,
    get_byte_buffer,
    with_batch_results,
    with_text_results,
)
from marque.llm.piece_lattice import Segmenter
from marque.llm.piece_model import BYTE, CONTROL, NORMAL, SPACE_MARK, PieceModel
from marque.llm.word_memo import LOOKUP_BYTES, WordTokenCache

# Decoded text for the unknown piece.
_UNKNOWN_TEXT = " ⁇ "


def _split_on_space_marks(texts: pa.Array) -> Words:
    """Split normalized texts before each run of space marks. Pieces never span these boundaries."""
    data, offsets = get_byte_buffer(texts)
    first, second, third = SPACE_MARK.encode()
    mark_positions = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[mark_positions[np.diff(mark_positions, prepend=-4) > 3]] = is_boundary[
        offsets
    ] = True
    splits = np.flatnonzero(is_boundary)
    words = to_binary_array(data, splits).dictionary_encode()
    return Words(
        words.dictionary.cast(pa.large_string()),
        words.indices.to_numpy(),
        np.searchsorted(splits, offsets),
    )


class _Codec:
    """Encoder and decoder for a SentencePiece model. Lookup tables are built lazily."""

    def __init__(self, model: PieceModel):
        self._model = model

    @cached_property
    def _normalize(self) -> Callable[[list[str]], list[str]]:
        return SentencePieceProcessor(model_proto=self._model.serialized).normalize

    @cached_property
    def _memo(self) -> WordTokenCache:
        return WordTokenCache(Segmenter(self._model).encode)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table of the decoded bytes for each token id, followed by the start-of-text variants."""
        model = self._model
        id_to_byte = {
            token_id: bytes([byte]) for byte, token_id in self._model.byte_ids().items()
        }

        def to_bytes(token_id: int, at_start: bool) -> bytes:
            if model.kinds[token_id] == NORMAL:
                return (
                    model.pieces[token_id]
                    .removeprefix(SPACE_MARK * at_start)
                    .replace(SPACE_MARK, " ")
                    .encode()
                )
            return {BYTE: id_to_byte.get(token_id), CONTROL: b""}.get(
                model.kinds[token_id], _UNKNOWN_TEXT.encode()
            )

        decoded = [
            to_bytes(i, at_start)
            for at_start in (False, model.leading_space)
            for i in range(len(model.pieces))
        ]
        return pa.array(decoded, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids, offsets = self._memo.ids(
            _split_on_space_marks(
                pa.array(self._normalize(to_python_list(texts)), pa.large_string())
            )
        )
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self._model.pieces)
        offsets = id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._model.unknown_id())
        non_control = np.flatnonzero((self._model.kinds != CONTROL).take(ids))
        text_starts = np.searchsorted(non_control, offsets)
        ids[non_control[text_starts[:-1][np.diff(text_starts) > 0]]] += vocab_size
        data, byte_offsets = get_byte_buffer(self._spellings.take(ids))
        texts = to_python_list(to_binary_array(data, byte_offsets[offsets]))
        return pa.array(
            [text.decode(errors="replace") for text in texts], pa.large_string()
        )


def encode_texts(docs: DataFrame, model: PieceModel, check: bool = False) -> DataFrame:
    """Add an ``ids`` column that matches SentencePiece's output. Null or empty text yields an empty array.

    With ``check``, also decode the ids and add ``round_trip``, which is true if the result equals the text. It is
    false if the model's normalization is lossy or the text contains the space mark. Each task encodes each distinct
    word once. Rows are processed independently, without a shuffle.
    """
    get_codec = cache_per_worker(docs.sparkSession, partial(_Codec, model))

    def encode_batch(texts: pa.Array) -> dict:
        ids = get_codec().encode(texts)
        return {
            "ids": ids,
            "round_trip": pc.equal(get_codec().decode(ids), texts) if check else None,
        }

    return with_text_results(
        docs,
        encode_batch,
        "ids array<int>" + ", round_trip boolean" * check,
        LOOKUP_BYTES,
    )


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column.

    A null array is treated as empty, and control ids produce no output. Null or out-of-vocabulary ids decode as the
    unknown piece, and invalid UTF-8 bytes become the replacement character.
    """
    get_codec = cache_per_worker(df.sparkSession, partial(_Codec, model))
    ids = F.coalesce(F.col("ids").try_cast("array<int>"), F.array())
    return with_batch_results(
        df, ids, lambda id_lists: {"text": get_codec().decode(id_lists)}, "text string"
    )
