"""SentencePiece word segmentation using suffix-array matching and edge relaxation over the resulting lattice.

The words in a batch are concatenated and their suffixes sorted. Two binary searches per piece find the suffixes that
start with it, and each match is an edge from that position to the end of the piece. Edges are relaxed from left to
right by end position, which gives the last piece of the best encoding at every position.
"""

import math
from array import array
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marque.llm.batches import concat_ranges
from marque.llm.piece_model import BPE, PieceModel

# Sentinel piece ids for the word separator (a byte that never occurs in UTF-8) and for out-of-vocabulary characters.
_BREAK, _STRANGER = -1, -2
_BREAK_BYTE = b"\xff"

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = np.float32(10)

_PAIR_CACHE_SIZE = 1 << 19

# Edges are built for this many bytes at a time, to keep memory use low even for extremely long words.
WINDOW_BYTES = 3 << 17

# Prefixes of this length sort as a single integer. Suffixes are sorted deeper only where a longer piece may start.
_SHORT_PREFIX_BYTES = 8

# Relaxation is vectorized across words for this many bytes. The few longer words continue one edge at a time.
_LOCKSTEP_BYTES = 255


class _Edges(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> "_Edges":
        return self._make(column[indexer] for column in self)

    def one_by_one(self) -> zip:
        """Iterate over the edges by end position, longest first on ties."""
        return zip(*map(memoryview, self.take(np.lexsort((self.start, self.end)))))


def _to_sort_keys(prefixes: np.ndarray) -> np.ndarray:
    return (
        prefixes.view(">u8").astype(np.uint64)
        if prefixes.itemsize == _SHORT_PREFIX_BYTES
        else prefixes
    )


def _next_char_boundary(text: bytes, pos: int) -> int:
    """Return the first UTF-8 character boundary at or after ``pos``."""
    while pos < len(text) and text[pos] & 0xC0 == 0x80:
        pos += 1
    return min(pos, len(text))


def suffix_array(
    text: bytes, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``positions`` sorted by the first ``depth`` bytes of their suffixes, along with those prefixes."""
    windows = np.ndarray(len(text), f"S{depth}", text + _BREAK_BYTE * depth, strides=1)
    prefixes = _to_sort_keys(windows[positions])
    order = np.argsort(prefixes)
    return positions[order], prefixes[order]


class _PrefixSearch:
    """Finds the start positions of patterns, comparing only their first ``depth`` bytes."""

    def __init__(self, patterns: Sequence[bytes], depth: int):
        self.depth = depth
        self._lowest, self._highest = (
            _to_sort_keys(
                np.array(
                    [pattern.ljust(depth, pad_byte) for pattern in patterns],
                    f"S{depth}",
                )
            )
            for pad_byte in (b"\x00", b"\xff")
        )

    def among(
        self, text: bytes, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and pattern index of each match that starts at one of ``positions``."""
        positions, prefixes = suffix_array(text, positions, self.depth)
        starts = np.searchsorted(prefixes, self._lowest)
        counts = np.searchsorted(prefixes, self._highest, side="right") - starts
        return positions[concat_ranges(starts, counts)], np.repeat(
            np.arange(len(counts)), counts
        )


class _BpePairValidator(dict):
    """Caches whether two pieces can be adjacent in a BPE encoding, indexed by the pair's ``key``.

    BPE merges the highest-scoring adjacent pair, leftmost first, until no pair forms a piece. A sequence of pieces is
    the encoding of its text if and only if every adjacent pair, encoded in isolation, yields the same two pieces.
    """

    def __init__(self, model: PieceModel):
        self._pieces = model.pieces
        self._span = len(model.pieces) - _STRANGER | 1
        self._scores = {
            piece: float(model.scores[piece_id])
            for piece, piece_id in model.ordinary().items()
        }
        self._histories = {}

    def key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * self._span + (right - _STRANGER)

    def __missing__(self, key: int) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        left = key // self._span
        right = key % self._span + _STRANGER
        return self.setdefault(key, right < 0 or self._may_follow(left, right))

    def _history(self, piece_id: int) -> list[tuple[str, str, float]] | None:
        """Return ``(first part, last part, merge score)`` before each merge of a piece, or None if it is unreachable."""
        if piece_id not in self._histories:
            parts, steps = list(self._pieces[piece_id]), []
            while True:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in zip(parts, parts[1:])
                ]
                steps.append(
                    (parts[0], parts[-1], best_score := max(scores, default=-math.inf))
                )
                if best_score == -math.inf:
                    break
                pos = scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            self._histories[piece_id] = steps if len(parts) == 1 else None
        return self._histories[piece_id]

    def _may_follow(self, left: int, right: int) -> bool:
        """Replay both pieces' merges in priority order and check that no merge across their boundary comes first."""
        right_history = self._history(right)
        if left < 0 or not right_history:
            return bool(right_history)
        left_history = self._history(left)
        left_idx = 0
        right_idx = 0
        while True:
            (_, left_suffix, left_score), (right_prefix, _, right_score) = (
                left_history[left_idx],
                right_history[right_idx],
            )
            boundary_score = self._scores.get(left_suffix + right_prefix, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_idx += 1
            else:
                right_idx += 1


class Segmenter:
    """Encodes normalized words (spaces replaced by the space mark), exactly matching the model's algorithm."""

    def __init__(self, model: PieceModel):
        vocab = {
            piece.encode(): piece_id for piece, piece_id in model.ordinary().items()
        }
        long_pieces = sorted(
            piece for piece in vocab if len(piece) > _SHORT_PREFIX_BYTES
        )
        # Prefixes of long pieces come last. They produce no edges and only mark where to run the deep search.
        short_pieces = sorted(vocab.keys() - set(long_pieces))
        prefixes = sorted({piece[:_SHORT_PREFIX_BYTES] for piece in long_pieces})
        self._shallow = _PrefixSearch(short_pieces + prefixes, _SHORT_PREFIX_BYTES)
        self._deep = _PrefixSearch(long_pieces, max(map(len, vocab)))
        self._short = len(short_pieces)
        self._ids = np.array([vocab[piece] for piece in short_pieces + long_pieces])
        self._lengths = np.array([len(piece) for piece in short_pieces + long_pieces])
        self._is_character = np.array(
            [len(piece.decode()) == 1 for piece in short_pieces + long_pieces]
        )

        self._byte_ids = model.byte_ids()
        self._unknown_id = model.unknown_id()
        self._scores = [
            *model.scores,
            model.scores[self._ids].min() - _UNKNOWN_PENALTY,
            np.float32(0),
        ]
        self._neighbours = _BpePairValidator(model)
        self._relax = (
            self._relax_by_merge_order
            if model.algorithm == BPE
            else self._relax_by_score
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the word offsets into them."""
        text = _BREAK_BYTE.join([*map(str.encode, words), b""])
        last_piece, prev_pos = self._relax(self._windows(text), len(text))

        reversed_ids, pos = array("i"), len(text)
        while pos:
            if last_piece[pos] != _STRANGER:
                reversed_ids.append(last_piece[pos])
            elif self._byte_ids:
                reversed_ids.extend(
                    self._byte_ids[byte] for byte in reversed(text[prev_pos[pos] : pos])
                )
            elif reversed_ids[-1] != self._unknown_id:
                reversed_ids.append(self._unknown_id)
            pos = prev_pos[pos]
        ids = np.array(reversed_ids[::-1], np.int32)
        ends = np.flatnonzero(ids == _BREAK)
        return np.delete(ids, ends), np.concatenate([[0], ends - np.arange(len(ends))])

    def _windows(self, text: bytes) -> Iterator[tuple[int, _Edges]]:
        """Yield each window's start offset and the edges that end in it."""
        offset = 0
        while offset < len(text):
            start, end = (
                _next_char_boundary(text, max(offset + delta, 0))
                for delta in (-self._deep.depth, WINDOW_BYTES)
            )
            starts, ends, pieces = self._edges(text[start:end])
            yield offset, _Edges(starts + start, ends + start, pieces).take(
                ends + start > offset if offset else slice(None)
            )
            offset = end

    def _edges(self, text: bytes) -> _Edges:
        """Return edges for all piece matches, followed by edges for out-of-vocabulary characters in text order."""
        data = np.frombuffer(text, np.uint8)
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        starts, matches = self._shallow.among(text, char_starts)
        n_short = np.searchsorted(matches, self._short)
        long_starts, long_matches = self._deep.among(text, starts[n_short:])
        starts = np.append(starts[:n_short], long_starts)
        matches = np.append(matches[:n_short], long_matches + self._short)

        in_vocab = np.zeros(len(text), bool)
        in_vocab[starts[self._is_character[matches]]] = True
        oov_idx = np.flatnonzero(~in_vocab[char_starts])
        return _Edges(
            np.append(starts, char_starts[oov_idx]),
            np.append(
                starts + self._lengths[matches],
                np.append(char_starts, len(text))[oov_idx + 1],
            ),
            np.append(
                self._ids[matches],
                np.where(
                    data[char_starts[oov_idx]] == _BREAK_BYTE[0], _BREAK, _STRANGER
                ),
            ),
        )

    def _relax_by_score(
        self, windows: Iterator, size: int
    ) -> tuple[Sequence, Sequence]:
        """Run Viterbi for a unigram model, choosing at each position the edge with the highest total path score."""
        last_piece = [None] * (size + 1)
        prev_pos = [0] * (size + 1)
        best_score = [np.float32(0)] * (size + 1)
        for start, end, piece in (
            edge for _, edges in windows for edge in edges.one_by_one()
        ):
            score = best_score[start] + self._scores[piece]
            if last_piece[end] is None or score > best_score[end]:
                last_piece[end], prev_pos[end], best_score[end] = (
                    piece,
                    start,
                    np.float32(0) if piece == _BREAK else score,
                )
        return last_piece, prev_pos

    def _relax_by_merge_order(
        self, windows: Iterator, size: int
    ) -> tuple[Sequence, Sequence]:
        """Choose the only edge that can follow its preceding piece. BPE scores are ranks and cannot be summed."""
        last_piece = np.full(size + 1, _BREAK)
        prev_pos = np.zeros(size + 1, np.int64)
        for offset, edges in windows:
            self._relax_window(offset, edges, last_piece, prev_pos)
        return memoryview(last_piece), memoryview(prev_pos)

    def _relax_window(
        self, offset: int, edges: _Edges, last_piece: np.ndarray, prev_pos: np.ndarray
    ) -> None:
        word_sizes = np.diff(
            edges.end[edges.piece == _BREAK], prepend=offset, append=edges.end.max()
        )
        pos_in_word = np.minimum(
            concat_ranges(np.zeros_like(word_sizes), word_sizes), _LOCKSTEP_BYTES
        ).astype(np.uint8)
        steps = pos_in_word[edges.end - (offset + 1)]
        validator = self._neighbours
        ends = np.cumsum(np.bincount(steps, minlength=_LOCKSTEP_BYTES))[
            :_LOCKSTEP_BYTES
        ]
        *batches, remainder = np.split(np.argsort(steps, kind="stable"), ends)

        for start, end, piece in map(edges.take, filter(len, batches)):
            pairs = pa.array(
                validator.key(last_piece[start], piece)
            ).dictionary_encode()
            is_valid = np.fromiter(
                map(validator.__getitem__, pairs.dictionary.to_numpy().tolist()), bool
            )
            valid_idx = np.flatnonzero(is_valid.take(pairs.indices.to_numpy()))
            last_piece[end[valid_idx]], prev_pos[end[valid_idx]] = (
                piece[valid_idx],
                start[valid_idx],
            )
        last_piece = memoryview(last_piece)
        prev_pos = memoryview(prev_pos)
        for start, end, piece in edges.take(remainder).one_by_one():
            if validator[validator.key(last_piece[start], piece)]:
                last_piece[end], prev_pos[end] = piece, start
