"""Per-word caching of token ids, for tokenizers whose tokens never cross word boundaries."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marque.llm.batches import (
    Words,
    to_python_list,
    to_binary_array,
    get_byte_buffer,
    slices,
)

ID_BYTES = 4

# When the cache exceeds this size, the least recently used half of its entries is evicted.
MEMO_BYTES = 64 << 20

# Every lookup scans the entire cache, so texts should be passed in batches of about this size.
LOOKUP_BYTES = 4 << 20

_ENCODE_BATCH_BYTES = 1 << 18


class WordTokenCache:
    """LRU cache of token ids by word. ``encode`` maps words to their concatenated ids and per-word offsets."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._lookups = 0
        self._last_used = np.empty(0, np.int64)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            recent_indices = np.argsort(self._last_used, kind="stable")[
                (len(self._words) + 1) // 2 :
            ]
            self._words, self._ids = self._words.take(recent_indices), self._ids.take(
                recent_indices
            )
            self._last_used = self._last_used[recent_indices]
        cache_indices = self._entries(words.distinct.cast(pa.string()))
        self._last_used[cache_indices] = self._lookups = self._lookups + 1
        data, offsets = get_byte_buffer(
            self._ids.take(cache_indices).cast(pa.large_binary()).take(words.codes)
        )
        return data.view("<u4"), offsets[words.bounds] // ID_BYTES

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and inserting cache misses. ``words`` must be distinct."""
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))

        new_words = words.take(misses)
        encoded = (
            self._encode(to_python_list(batch))
            for batch in slices(new_words, _ENCODE_BATCH_BYTES)
        )
        new_ids = [
            to_binary_array(ids.astype("<u4"), offsets * ID_BYTES).cast(pa.binary())
            for ids, offsets in encoded
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._last_used = np.pad(self._last_used, (0, len(new_words)))
        return cache_indices
