"""Top-k inner product search of a block of queries against a block of vectors, bucketed by norm.

An inner product is bounded by the product of the two norms. To reach a score ``t`` in a bucket with
maximum norm ``l``, a query therefore needs a cosine similarity of at least ``t / (|q| l)``. This
local threshold selects the search strategy: above 1 the bucket is skipped, near 1 it is pruned by
the feasible coordinate ranges, and otherwise it is pruned by the minimum required norm.
"""

from __future__ import annotations

import numpy as np

from rxintake.llm.arrays import concat_ranges

NO_SCORE = np.iinfo(np.int64).min + 1

_BUCKET_SIZE = 1024
_QUERY_BATCH_SIZE = 512
_FOCUS_COORDINATES = 4

# At or above this local threshold, coordinate pruning is faster than a dense matrix product.
_COORDINATE_COSINE = 0.98

# Relax bounds by this tolerance so that rounding errors never prune a tied vector.
TOLERANCE = 1e-6

Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


class Vectors:
    """Integer vectors with their ids, L2 norms (``lengths``) and unit vectors (``directions``)."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.lengths = np.linalg.norm(values, axis=1)
        self.directions = values / np.maximum(self.lengths, 1)[:, None]

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> Vectors:
        return Vectors(self.ids[rows], self.values[rows])


def search_block(
    queries: Vectors, min_scores: np.ndarray, items: Vectors, k: int
) -> Pairs:
    """Return query ids, item ids and scores of the top ``k`` items that meet ``min_scores``."""
    top_scores = np.full((len(queries), k), NO_SCORE)
    top_ids = np.zeros((len(queries), k), np.int64)
    slices = [
        slice(i, i + _QUERY_BATCH_SIZE)
        for i in range(0, len(queries), _QUERY_BATCH_SIZE)
    ]
    batches = [(batch_rows, queries[batch_rows]) for batch_rows in slices]
    by_norm_desc = np.lexsort((items.ids, -items.lengths))
    for start in range(0, len(items), _BUCKET_SIZE):
        bucket = _Bucket(items[by_norm_desc[start : start + _BUCKET_SIZE]])
        for batch_rows, batch in batches:
            cutoffs = np.maximum(min_scores[batch_rows], top_scores[batch_rows, -1])
            _update_top_k(
                top_ids[batch_rows],
                top_scores[batch_rows],
                bucket.search(batch, cutoffs, k),
            )
    rows, ranks = np.nonzero(top_scores > NO_SCORE)
    return queries.ids[rows], top_ids[rows, ranks], top_scores[rows, ranks]


def _update_top_k(
    top_ids: np.ndarray, top_scores: np.ndarray, candidates: list[Pairs]
) -> None:
    n_queries, k = top_ids.shape
    current = (np.repeat(np.arange(n_queries), k), top_ids.ravel(), top_scores.ravel())
    rows, ids, scores = map(np.concatenate, zip(current, *candidates))
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    top_ids[:], top_scores[:] = ids[top_indices], scores[top_indices]


class _Bucket:
    """Vectors of similar norm, sorted by descending norm."""

    def __init__(self, items: Vectors):
        self._items = items
        self._by_coordinate: np.ndarray | None = None

    def search(self, queries: Vectors, needed: np.ndarray, k: int) -> list[Pairs]:
        """Return query rows, item ids and exact scores of candidates for the ``needed`` score."""
        upper_bound = queries.lengths * self._items.lengths[0] * (1 + TOLERANCE)
        min_cosine = needed / np.maximum(upper_bound, TOLERANCE)
        norm_rows = np.flatnonzero(min_cosine < _COORDINATE_COSINE)
        coord_rows = np.flatnonzero(
            (min_cosine >= _COORDINATE_COSINE) & (min_cosine <= 1)
        )
        candidates = []
        if len(norm_rows):
            rows, *rest = self._prune_by_length(
                queries[norm_rows], needed[norm_rows], k
            )
            candidates.append((norm_rows[rows], *rest))
        if len(coord_rows):
            rows, *rest = self._prune_by_coordinates(
                queries[coord_rows], min_cosine[coord_rows]
            )
            candidates.append((coord_rows[rows], *rest))
        return candidates

    def _prune_by_length(self, queries: Vectors, needed: np.ndarray, k: int) -> Pairs:
        min_norm = np.min(needed / np.maximum(queries.lengths, 1)) / (1 + TOLERANCE)
        n_items = np.count_nonzero(self._items.lengths >= min_norm)
        ids = self._items.ids[:n_items]
        values = self._items.values[:n_items]
        # Matrix multiplication is much faster in float64 than int64, and exact for small values.
        dtype = (
            np.float64
            if queries.lengths.max() * self._items.lengths[0] < 2**52
            else np.int64
        )
        scores = (queries.values.astype(dtype) @ values.astype(dtype).T).astype(
            np.int64
        )
        scores[queries.ids[:, None] == ids] = NO_SCORE
        if n_items > k:
            needed = np.maximum(needed, np.partition(scores, -k, axis=1)[:, -k])
        rows, columns = np.nonzero(scores >= needed[:, None])
        return rows, ids[columns], scores[rows, columns]

    def _prune_by_coordinates(self, queries: Vectors, min_cosine: np.ndarray) -> Pairs:
        """Score only the items within the coordinate ranges allowed by ``min_cosine``.

        The angles of two vectors to an axis differ by at most the angle between the vectors.
        """
        items = self._items
        focus_axes = np.argsort(-np.abs(queries.directions), axis=1)[
            :, :_FOCUS_COORDINATES
        ]
        angles = np.arccos(
            np.clip(np.take_along_axis(queries.directions, focus_axes, 1), -1, 1)
        )
        max_deviation = np.arccos(min_cosine)[:, None]
        low = np.cos(np.minimum(angles + max_deviation, np.pi)) - TOLERANCE
        high = np.cos(np.maximum(angles - max_deviation, 0)) + TOLERANCE

        rows, columns = self._within(focus_axes[:, 0], low[:, 0], high[:, 0])
        coordinates = items.directions[columns[:, None], focus_axes[rows]]
        is_candidate = np.all(
            (coordinates >= low[rows]) & (coordinates <= high[rows]), axis=1
        )
        is_candidate &= queries.ids[rows] != items.ids[columns]
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        scores = np.zeros(len(rows), np.int64)
        for query_values, item_values in zip(queries.values.T, items.values.T):
            scores += query_values[rows] * item_values[columns]
        return rows, items.ids[columns], scores

    def _within(
        self, axes: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return matching (range, item) index pairs, using a lazily built sorted index."""
        n_axes = self._items.directions.shape[1]
        # Coordinates are in [-1, 1], so offsetting each axis by 4 lets all share one sorted array.
        keys = (self._items.directions + 4 * np.arange(n_axes)).ravel()
        if self._by_coordinate is None:
            self._by_coordinate = np.argsort(keys)
        start, stop = np.searchsorted(
            keys[self._by_coordinate], [low + 4 * axes, high + 4 * axes]
        )
        rows = np.repeat(np.arange(len(axes)), stop - start)
        return rows, self._by_coordinate[concat_ranges(start, stop - start)] // n_axes
