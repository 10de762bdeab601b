"""Vectorised byte-pair encoding (BPE) that applies merges to many words in training order."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa

from rxintake.llm.arrays import (
    to_binary_array,
    change_mask,
    flatten_bytes,
    sizes_to_offsets,
)
from rxintake.llm.word_cache import ID_TYPE

# Sentinel for a missing token, merge or neighbour. As an index it points to the final padding slot.
_NONE = -1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    with open(path, "rb") as rank_file:
        entries = [line.split() for line in rank_file if line.strip()]
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no token"
        )
    return ranks


class MergeTable:
    """Lookup table from token pairs to merged tokens. A token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        self._ranks = np.array([*merges.values(), _NONE])

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word."""
        data, offsets = flatten_bytes(words)
        tokens = _MergeReplayer(self, data, offsets).run()
        valid = tokens != _NONE
        return to_binary_array(
            tokens[valid].astype(ID_TYPE), sizes_to_offsets(valid)[offsets]
        )


class _MergeReplayer:
    """Stores words as linked lists of tokens, with an inverted index from pairs to positions.

    Pairs are indexed by merge rank. Entries are not removed when a neighbour changes;
    ``_pair_at`` distinguishes current entries from stale ones.
    """

    def __init__(self, table: MergeTable, data: np.ndarray, offsets: np.ndarray):
        positions = np.arange(len(data) + 1)
        self._table = table
        self._tokens = np.append(table.byte_ids[data], _NONE)
        self._before = positions - 1
        self._after = positions + 1
        self._before[offsets] = self._after[offsets - 1] = _NONE
        self._pair_at = np.full(len(positions), _NONE)
        self._places_of: dict[int, list[np.ndarray]] = {}
        self._due: list[int] = []
        self._file_pairs(positions[:-1])

    def run(self) -> np.ndarray:
        """Apply every merge in rank order, and return the token that starts at each byte."""
        last_rank = _NONE
        while self._due:
            rank = heapq.heappop(self._due)
            if rank <= last_rank:
                raise ValueError(
                    f"token {rank} ranks before one of the tokens that it is made of"
                )
            last_rank = rank
            positions = np.concatenate(self._places_of.pop(rank))
            positions = np.sort(positions[self._pair_at[positions] == rank])
            if len(positions):
                self._merge(
                    self._without_overlaps(positions[change_mask(positions)]), rank
                )
        return self._tokens[:-1]

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in an overlapping chain such as ``aaaa``, starting at the left."""
        overlaps = np.append(False, self._after[positions[:-1]] == positions[1:])
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        chain_start = np.maximum.accumulate(np.where(overlaps, 0, index))
        return positions[(index - chain_start) % 2 == 0]

    def _merge(self, left: np.ndarray, rank: int) -> None:
        right = self._after[left]
        self._tokens[left] = rank
        self._tokens[right] = self._pair_at[right] = _NONE
        self._after[left] = self._after[right]
        self._before[self._after[left]] = left
        self._file_pairs(np.concatenate([self._before[left], left]))

    def _file_pairs(self, positions: np.ndarray) -> None:
        ranks = self._table.rank_of(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        self._pair_at[positions] = ranks
        order = np.argsort(ranks)
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(change_mask(ranks) & (ranks != _NONE)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._places_of:
                heapq.heappush(self._due, rank)
            self._places_of.setdefault(rank, []).append(positions[start:stop])
