"""Word-level token cache, so that each distinct word is encoded only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxintake.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets

# Token ids are serialized as little-endian unsigned 32-bit integers, packed into one binary value.
ID_TYPE = np.dtype("<u4")


class WordCache:
    """Cache of the token ids from ``encode_words``, cleared once it exceeds ``max_bytes``."""

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.ListArray) -> pa.Array:
        """Return the packed token ids of each text, given as a list of words."""
        words = texts.flatten().dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, word_offsets[sizes_to_offsets(texts.value_lengths().to_numpy())]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        # Build the hash table on the few requested words and probe it with the larger cache.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = words.take(cache_misses).cast(pa.string())
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                pa.concat_arrays([self._ids, self._encode_words(new_words)]),
            )
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
