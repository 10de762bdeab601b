"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, 1985).

A chunk of more than ``capacity / (k + 1)`` and at most ``capacity / k`` tokens has size class
``k``, and each sequence of that class holds exactly ``k`` chunks. Assigning a chunk therefore only
requires its row number within its class, so shards of the corpus are packed independently.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxintake.functions.constants import typed_literal
from rxintake.llm.columns import bind, unique_column_name
from rxintake.llm.word_cache import ID_TYPE

_ID_BYTES = ID_TYPE.itemsize


@dataclass(frozen=True)
class Packing:
    """Sequence packing configuration.

    ``max_slack`` is the number of tokens a chunk may leave unused in its slot. A chunk with more
    slack is split to fill a slot of the next size class; with ``max_slack=capacity`` only documents
    longer than a sequence are split. Chunks too small for the first ``n_classes - 1`` classes share
    the last one. Each shard leaves at most one partially filled sequence per class.
    """

    capacity: int = 2048
    n_classes: int = 16
    max_slack: int = 32
    documents_per_shard: int = 8192

    def __post_init__(self) -> None:
        if not 2 <= self.n_classes <= self.capacity or self.max_slack < 0:
            raise ValueError(
                "packing needs 2 <= n_classes <= capacity and max_slack >= 0"
            )

    def piece_lengths(self, length: int) -> list[int]:
        """Return the chunk lengths for ``length`` tokens, which must not exceed ``capacity``."""
        if length == 0:
            return []
        size_class = self.capacity // length
        if (
            size_class >= self.n_classes
            or self.capacity // size_class - length <= self.max_slack
        ):
            return [length]
        slot_size = self.capacity // (size_class + 1)
        return [slot_size, *self.piece_lengths(length - slot_size)]


def split_into_chunks(tokenized: DataFrame, packing: Packing = Packing()) -> DataFrame:
    """Split each document's packed ``ids`` into full sequences and chunks sized to fit a slot.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` for each chunk; other
    columns are ignored. Each token belongs to one chunk, and null or empty ``ids`` produce no rows.
    """
    capacity = packing.capacity
    remainder_splits = typed_literal(
        [
            list(accumulate(packing.piece_lengths(remainder)))
            for remainder in range(capacity)
        ],
        "array<array<bigint>>",
    )

    def build_chunks(ids: Column) -> Column:
        n_tokens = (F.length(ids) / _ID_BYTES).cast("long")
        remainder = n_tokens % capacity
        boundaries = F.concat(
            F.sequence(F.lit(0), n_tokens - remainder, F.lit(capacity)),
            F.transform(
                F.get(remainder_splits, remainder.cast("int")),
                lambda end: n_tokens - remainder + end,
            ),
        )

        def build_chunk(start: Column, end: Column) -> Column:
            return F.struct(
                start.alias("start"),
                (end - start).alias("length"),
                n_tokens.alias("doc_tokens"),
                F.substring(
                    ids, start * _ID_BYTES + 1, (end - start) * _ID_BYTES
                ).alias("ids"),
            )

        return bind(
            boundaries,
            lambda bounds: F.transform(
                F.slice(bounds, 2, F.size(bounds)),
                lambda end, i: build_chunk(bounds[i], end),
            ),
        )

    return tokenized.select("doc_id", F.inline(bind(F.col("ids"), build_chunks)))


def assign_chunks(
    chunks: DataFrame, n_documents: int, packing: Packing = Packing()
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence, contiguous from 0.

    Only ``doc_id``, ``start`` and ``length`` are required, so ``ids`` can be dropped beforehand to
    plan a layout without shuffling tokens. ``n_documents`` sets the number of shards. Chunks are
    hashed to shards individually, which avoids skew from a very long document or a hot size class.
    The layout is independent of partitioning; chunks that tie on all three columns are adjacent.
    """
    capacity = packing.capacity
    last_class = packing.n_classes
    n_shards = max(1, math.ceil(n_documents / packing.documents_per_shard))
    shard_col = unique_column_name(chunks, "shard")
    prefix_sum_col = unique_column_name(chunks, "tokens_before")
    size_class = F.least(F.floor(capacity / F.col("length")), F.lit(last_class))
    chunk_hash = F.xxhash64("doc_id", "start", "length")

    class_window = Window.partitionBy(shard_col, size_class).orderBy(
        chunk_hash, "doc_id", "start", "length"
    )
    cumulative_window = class_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    tokens_before = F.sum("length").over(cumulative_window) - F.col("length")
    # Bin last-class chunks by start offset. The stride leaves room for the largest such chunk.
    stride = capacity - capacity // last_class + 1
    sequence_index = F.floor(
        F.when(size_class == last_class, tokens_before / stride).otherwise(
            (F.row_number().over(class_window) - 1) / size_class
        )
    )
    sequence_id = (sequence_index * last_class + size_class - 1) * n_shards + F.col(
        shard_col
    )
    sequence_start = F.min(prefix_sum_col).over(
        Window.partitionBy(shard_col, "sequence_id")
    )
    return (
        chunks.withColumn(shard_col, F.pmod(chunk_hash, F.lit(n_shards)))
        .repartition(shard_col)
        .withColumns({prefix_sum_col: tokens_before, "sequence_id": sequence_id})
        .withColumn("offset", F.col(prefix_sum_col) - sequence_start)
        .drop(shard_col, prefix_sum_col)
    )


def assemble_sequences(
    assigned_chunks: DataFrame, packing: Packing = Packing(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens``, ``pieces`` and packed ``ids``.

    ``pieces`` lists ``offset``, ``doc_id``, ``start`` and ``length`` in order, for attention masks.
    The ids are padded to the capacity unless the token count is a power of two.
    """
    layout_cols = ["offset", "doc_id", "start", "length"]
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct(*layout_cols, "ids"))).alias("pieces"),
    )
    ids = F.aggregate(F.col("pieces.ids"), F.lit(b""), lambda acc, x: F.concat(acc, x))
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    padded_ids = F.call_function(
        "rpad", ids, F.lit(packing.capacity * _ID_BYTES), padding
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
    )
