"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes add up to under ``limit`` before their last item."""
    run = (np.cumsum(sizes) - sizes) // limit
    edges = [*np.flatnonzero(change_mask(run)).tolist(), len(sizes)]
    return (slice(start, stop) for start, stop in zip(edges, edges[1:]))


def slice_by_bytes(values: pa.Array, limit: int) -> Iterator[slice]:
    """Cut strings without nulls into runs of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(values).to_numpy().astype(np.int64), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``limit`` bytes of ``column``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], limit)
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offsets at which each starts and ends."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The raw bytes of the items of ``data`` between each offset and the next."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of ``range(start, start + size)`` for each start and size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before them. The first always does."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the exclusive end of each maximal run of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def batch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, column: str, limit: int
) -> Iterator[pa.RecordBatch]:
    """Rows sorted by ``key``, as whole groups with about ``limit`` bytes of ``column`` a batch."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*unfinished, batch])
        starts = np.flatnonzero(change_mask(batch[key].to_numpy()))
        sizes = np.diff(
            sizes_to_offsets(pc.binary_length(batch[column]).to_numpy())[starts]
        )
        for groups in slice_by_size(sizes, limit):
            yield batch[starts[groups.start] : starts[groups.stop]]
        unfinished = [batch[starts[-1] :]]
    yield from unfinished
