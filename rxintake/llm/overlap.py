"""Exact Jaccard similarity of shingles, for the texts that a task holds."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rxintake.llm.shingles import shingle_multisets


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if their word shingles have a Jaccard similarity of ``threshold`` or more.

    If ``weighted``, a shingle counts as often as it occurs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    weighted: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "similarity needs 0 < threshold <= 1 and shingle_words >= 1"
            )

    def token_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens and offsets of sets whose plain Jaccard similarity is that of the texts."""
        bags = shingle_multisets(texts, self.shingle_words)
        return bags.as_sets() if self.weighted else (bags.elements, bags.offsets)

    def is_reached(self, overlap, total_size):
        """Whether two sets with this overlap and sum of sizes are similar. Takes columns too."""
        return overlap >= total_size * (
            self.threshold / (1 + self.threshold) * (1 - 1e-12)
        )

    def spanning_links(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Just enough similar pairs of the sets between ``offsets`` to connect all similar ones."""
        distinct, codes = np.unique(
            tokens[offsets[0] : offsets[-1]], return_inverse=True
        )
        starts = offsets - offsets[0]
        sizes = np.diff(offsets)
        groups = np.arange(len(sizes))
        for latest in range(1, len(sizes)):
            is_own = np.zeros(len(distinct), np.int32)
            is_own[codes[starts[latest] : starts[latest + 1]]] = 1
            overlaps = np.add.reduceat(is_own[codes[: starts[latest]]], starts[:latest])
            similar = np.flatnonzero(
                self.is_reached(overlaps, sizes[:latest] + sizes[latest])
            )
            while len(similar := similar[groups[similar] != latest]):
                yield int(similar[0]), latest
                groups[groups == groups[similar[0]]] = latest
