"""Vectorised 64-bit sliding-window hashes and minimizer-based text segmentation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import xxhash

from rxintake.llm.arrays import change_mask, concat_ranges

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_NO_WINDOW = np.iinfo(np.uint64).max


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(values: np.ndarray, width: int, span: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items. Each input value covers ``span`` items."""
    while span < width:
        step = min(span, width - span)
        combined = values[:-step] * GOLDEN_RATIO_64
        combined ^= combined >> 29
        combined += values[step:]
        values, span = combined, span + step
    return mix(values)


def span_digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a signed 64-bit digest of the bytes in each span."""
    view = memoryview(data)
    spans = zip(starts.tolist(), ends.tolist())
    digests = [xxhash.xxh3_64_intdigest(view[start:end]) for start, end in spans]
    return np.array(digests, np.uint64).view(np.int64)


class Segments(NamedTuple):
    """Runs of windows sharing an anchor. ``recurs`` is true if the anchor repeats in the run."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    recurs: np.ndarray


def anchored_segments(
    hashes: np.ndarray, gram: int, offsets: np.ndarray, window: int
) -> Segments:
    """Split the texts delimited by ``offsets`` into runs of windows that share an anchor.

    ``hashes`` holds the hash of each n-gram of length ``gram``. A window's anchor is its minimum
    hash, so identical windows share an anchor regardless of position. Each window belongs to one
    segment, and a segment is shorter than three times the window length.
    """
    width = window - gram + 1
    minima = _sliding_min(
        (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64), width
    )
    minima = np.append(
        minima, np.full(offsets[-1] - len(minima), _NO_WINDOW, np.uint64)
    )
    tail_lengths = np.minimum(np.diff(offsets), window - 1)
    minima[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = _NO_WINDOW

    bounds = np.flatnonzero(change_mask(minima))
    valid_runs = np.flatnonzero(minima[bounds] != _NO_WINDOW)
    starts = bounds[valid_runs]
    stops = bounds[valid_runs + 1]
    anchors = hashes[minima[starts] & _LOW_32_MASK]

    # In periodic text the anchor position shifts every few items; merge such runs up to a limit.
    is_start = change_mask(anchors) | (starts != np.roll(stops, 1))
    is_start |= change_mask(
        (starts - np.maximum.accumulate(np.where(is_start, starts, 0))) // width
    )
    first = np.flatnonzero(is_start)
    last = np.flatnonzero(np.roll(is_start, -1))
    ends = stops[last] + window - 1
    return Segments(anchors[first].view(np.int64), starts[first], ends, last > first)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
