"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np

SPACE_MARK = "▁"

# Protobuf enum values for model types and piece types.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)

# Protobuf field numbers read from the model, piece, trainer spec and normalizer spec messages, respectively.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX = 3, 24
_DUMMY_PREFIX, _TRIMS_SPACES = 3, 4


def _read_varint(data: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while data[pos] & 0x80:
        value = value | (data[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | data[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field number, value)`` for each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """Pieces, scores and piece types, indexed by id. ``serialized`` is the whole file, including the normalizer."""

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    algorithm: int
    leading_space: bool
    serialized: bytes

    @classmethod
    def load(cls, path: Path | str) -> "PieceModel":
        """Load a unigram or BPE model. Raise ``ValueError`` if its tokenization cannot be reproduced exactly."""
        serialized = Path(path).read_bytes()
        fields = list(_fields(serialized))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        model = cls(
            [entry[_TEXT].decode() for entry in entries],
            np.array(
                [
                    struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0]
                    for entry in entries
                ],
                np.float32,
            ),
            np.array([entry.get(_KIND, NORMAL) for entry in entries]),
            trainer.get(_ALGORITHM, UNIGRAM),
            bool(
                normalizer.get(_DUMMY_PREFIX, True)
                or normalizer.get(_TRIMS_SPACES, True)
            ),
            serialized,
        )
        vocab = model.ordinary()
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or np.isin(model.kinds, (USER_DEFINED, UNUSED)).any()
        ):
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported."
            )
        if trainer.get(_SPACE_AS_SUFFIX) or any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab
        ):
            raise ValueError("Pieces may have spaces only at their start.")
        if not set("".join(vocab)) | {SPACE_MARK} <= vocab.keys():
            raise ValueError(
                "The space, and every character of a piece, must be a piece too."
            )
        return model

    def ordinary(self) -> dict[str, int]:
        """Return a mapping from piece text to id for all ``NORMAL`` pieces."""
        return {
            self.pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(self.kinds == NORMAL).tolist()
        }

    def byte_ids(self) -> dict[int, int]:
        """Return a mapping from byte value to piece id, which is empty if the model has no byte fallback."""
        return {
            int(self.pieces[piece_id][1:-1], 16): piece_id
            for piece_id in np.flatnonzero(self.kinds == BYTE).tolist()
        }

    def unknown_id(self) -> int:
        """Return the id used for out-of-vocabulary text."""
        return int(np.flatnonzero(self.kinds == UNKNOWN)[0])
