"""Vectorized hashing of words and word shingles for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rxintake.llm.arrays import (
    change_mask,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    slice_by_size,
)
from rxintake.llm.hashing import GOLDEN_RATIO_64, mix, window_hashes

_BLOCK_BYTES = 1 << 16


class Words(NamedTuple):
    """Flattened words of a batch: hashes, byte ranges in ``data``, and per-text word offsets."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Multisets(NamedTuple):
    """Flattened multisets: distinct elements, their weights, and per-multiset element offsets."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def as_sets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return set tokens and offsets, with one token per occurrence to preserve overlap."""
        occurrence = concat_ranges(np.zeros_like(self.weights), self.weights).astype(
            np.uint64
        )
        tokens = np.repeat(self.elements, self.weights) + occurrence * GOLDEN_RATIO_64
        return tokens, sizes_to_offsets(self.weights)[self.offsets]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word, ignoring ASCII case."""
    data, text_offsets = flatten_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    word_after = np.append(in_word, False)
    word_before = np.append(False, in_word)
    is_break = ~(word_after & word_before)
    is_break[text_offsets] = True
    starts = np.flatnonzero(word_after & is_break)
    ends = np.flatnonzero(word_before & is_break)
    offsets = np.searchsorted(starts, text_offsets)
    return Words(data, _word_hashes(data, starts, ends), starts, ends, offsets)


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Texts under ``width`` words yield one shingle."""
    counts = np.diff(words.offsets)
    sizes = np.maximum(counts, width)
    offsets = sizes_to_offsets(sizes)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = words.hashes
    n_shingles = sizes - width + 1
    return window_hashes(padded, width)[
        concat_ranges(offsets[:-1], n_shingles)
    ], sizes_to_offsets(n_shingles)


def shingle_multisets(texts: pa.Array, width: int) -> Multisets:
    """Return each text's distinct shingles, weighted by occurrence count."""
    shingles, offsets = shingle_hashes(split_words(texts), width)
    keys = shingles + np.repeat(
        np.arange(len(texts), dtype=np.uint64), np.diff(offsets)
    )
    order = np.argsort(keys)
    group_starts = np.flatnonzero(change_mask(keys[order]))
    weights = np.zeros(len(shingles), np.int64)
    weights[order[group_starts]] = np.diff(group_starts, append=len(order))
    distinct = np.flatnonzero(weights)
    return Multisets(
        shingles[distinct], weights[distinct], np.searchsorted(distinct, offsets)
    )


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a polynomial hash of each word's mixed byte values, ignoring whitespace."""
    codes = mix(np.array(list(bytes(range(256)).lower()), np.uint64) + GOLDEN_RATIO_64)
    codes[list(b" \t\n\v\f\r")] = 0
    hashes = np.empty(len(starts), np.uint64)
    for block in slice_by_size(np.diff(ends, prepend=0), _BLOCK_BYTES):
        block_start = starts[block.start]
        terms = codes.take(data[block_start : ends[block.stop - 1]])
        powers = np.cumprod(np.full(len(terms), GOLDEN_RATIO_64))
        word_offsets = starts[block] - block_start
        # Scale by the complementary power to make each sum independent of the word's offset.
        sums = (
            np.add.reduceat(terms * powers, word_offsets) * powers[::-1][word_offsets]
        )
        hashes[block] = sums * np.uint64(pow(int(GOLDEN_RATIO_64), -len(terms), 2**64))
    return mix(hashes)
