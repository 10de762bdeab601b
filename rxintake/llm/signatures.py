"""MinHash signatures for sets, BagMinHash signatures for multisets, and LSH banding."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rxintake.llm.arrays import sizes_to_offsets, concat_ranges
from rxintake.llm.hashing import GOLDEN_RATIO_64, mix
from rxintake.llm.shingles import Multisets

_UNFILLED = np.iinfo(np.uint64).max

# The low bits of a point's seed select its signature component; the rest set its waiting time.
_COMPONENT_BITS = 24


class Banding(NamedTuple):
    """LSH parameters that split a signature into ``bands`` bands of ``rows`` values each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    @property
    def size(self) -> int:
        return self.bands * self.rows

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, signatures: np.ndarray) -> pa.ListArray:
        """Return the list of band hashes for each signature."""
        values = signatures.reshape(len(signatures), self.bands, self.rows).astype(
            np.uint64
        )
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = mix(keys + values[:, :, row])
        offsets = np.arange(len(signatures) + 1, dtype=np.int32) * self.bands
        return pa.ListArray.from_arrays(offsets, keys.ravel().view(np.int64))


def min_hash(elements: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Compute MinHash signatures of non-empty sets.

    The probability that two signatures match in a component is the sets' Jaccard similarity.
    """
    values = elements.astype(np.uint32)
    multipliers = mix(np.arange(1, size + 1, dtype=np.uint64)).astype(np.uint32) | 1
    return np.stack(
        [np.minimum.reduceat(values * m, offsets[:-1]) for m in multipliers], axis=1
    )


def bag_min_hash(bags: Multisets, size: int, patience: float = 3.0) -> np.ndarray:
    """Compute BagMinHash signatures (Ertl, 2018) of non-empty multisets.

    Components match with probability equal to the weighted Jaccard similarity. Each weight level of
    each element is a rate-1 Poisson process whose points are assigned to random components, and
    each component keeps its earliest point. Points are sampled up to a time horizon that is likely
    to fill all components, and incomplete bags are retried with a later horizon. ``patience``
    controls the horizon and does not affect the result.
    """
    n_elements = np.diff(bags.offsets)
    horizons = (
        size
        * (math.log(size) + patience)
        / np.add.reduceat(bags.weights, bags.offsets[:-1])
    )
    minima = np.full((len(n_elements), size), _UNFILLED)
    _draw_points(minima, _find_active_levels(bags, horizons), horizons)

    unfilled = np.flatnonzero((minima == _UNFILLED).any(axis=1))
    signatures = minima.astype(np.uint32)
    if len(unfilled):
        indices = concat_ranges(bags.offsets[unfilled], n_elements[unfilled])
        retry_bags = Multisets(
            bags.elements[indices],
            bags.weights[indices],
            sizes_to_offsets(n_elements[unfilled]),
        )
        signatures[unfilled] = bag_min_hash(retry_bags, size, 2 * patience + 1)
    return signatures


class _PoissonProcesses(NamedTuple):
    """A batch of Poisson processes, each with a bag index, random state and next arrival time."""

    bag: np.ndarray
    seed: np.ndarray
    time: np.ndarray

    def at(self, indices: np.ndarray) -> _PoissonProcesses:
        return _PoissonProcesses(*(values[indices] for values in self))


def _find_active_levels(bags: Multisets, horizons: np.ndarray) -> _PoissonProcesses:
    """Return the single-level processes whose first point arrives before their bag's horizon.

    Each element starts with one process per range of levels that its weight overlaps: 1, 2, 3-4,
    5-8 and so on. A process with a point before the horizon is split in half. One half inherits the
    point and the other samples a new waiting time from it, so cost is logarithmic in the weight.
    """
    n_ranges = 1 + np.frexp(bags.weights - 1)[1]
    element = np.repeat(np.arange(len(n_ranges)), n_ranges)
    lower_bound = (1 << concat_ranges(np.zeros_like(n_ranges), n_ranges)) >> 1
    n_levels = np.maximum(lower_bound, 1)
    remaining_weight = bags.weights[element] - lower_bound
    seed = mix(bags.elements[element] + lower_bound.astype(np.uint64))
    bag = np.repeat(np.arange(len(horizons)), np.diff(bags.offsets))[element]
    processes = _PoissonProcesses(bag, seed, _sample_waiting_time(seed) / n_levels)

    leaves = [processes.at(slice(0))]
    while len(n_levels):
        is_active = (processes.time < horizons[processes.bag]) & (remaining_weight > 0)
        leaves.append(processes.at(np.flatnonzero(is_active & (n_levels == 1))))
        parent_indices = np.repeat(np.flatnonzero(is_active & (n_levels > 1)), 2)
        parent = processes.at(parent_indices)
        is_upper = np.arange(len(parent_indices)) % 2 == 1
        n_levels = n_levels[parent_indices] // 2
        remaining_weight = remaining_weight[parent_indices] - is_upper * n_levels
        seed = mix(parent.seed + is_upper + 1)
        inherits_point = (parent.seed & 1) == is_upper
        time = parent.time + np.where(
            inherits_point, 0, _sample_waiting_time(seed) / n_levels
        )
        processes = _PoissonProcesses(parent.bag, seed, time)
    return _PoissonProcesses(*map(np.concatenate, zip(*leaves)))


def _draw_points(
    minima: np.ndarray, levels: _PoissonProcesses, horizons: np.ndarray
) -> None:
    """Update ``minima`` with all points before the horizons, sampling in growing batches."""
    _update_minima(minima, levels)
    n_drawn = 1
    while len(levels.bag):
        draw_ids = np.arange(n_drawn, n_drawn + 1 + n_drawn // 3, dtype=np.uint64)
        seeds = mix(levels.seed + draw_ids[:, None] * GOLDEN_RATIO_64)
        times = levels.time + np.cumsum(_sample_waiting_time(seeds), axis=0)
        before_horizon = times < horizons[levels.bag]
        points = _PoissonProcesses(
            np.tile(levels.bag, len(draw_ids)), seeds.ravel(), times.ravel()
        )
        _update_minima(minima, points.at(np.flatnonzero(before_horizon)))
        levels = levels._replace(time=times[-1]).at(np.flatnonzero(before_horizon[-1]))
        n_drawn += len(draw_ids)


def _update_minima(minima: np.ndarray, points: _PoissonProcesses) -> None:
    """Update each component's minimum point, packed as time (high 32 bits) and hash (low 32)."""
    size = minima.shape[1]
    component = (
        points.seed.view(np.int64) & (1 << _COMPONENT_BITS) - 1
    ) * size >> _COMPONENT_BITS
    time = points.time.astype(np.float32).view(np.uint32).astype(np.uint64)
    values = time << 32 | points.seed * GOLDEN_RATIO_64 >> 32
    np.minimum.at(minima.reshape(-1), points.bag * size + component, values)


def _sample_waiting_time(seeds: np.ndarray) -> np.ndarray:
    uniform = ((seeds >> _COMPONENT_BITS).view(np.int64) + 0.5) * 2.0 ** (
        _COMPONENT_BITS - 64
    )
    return -np.log(uniform)
