"""Exact substring deduplication using per-shard run-length indexes.

A window's anchor (minimizer) is its minimum n-gram hash, so identical windows share an anchor.
Texts are split into segments, runs of windows with the same anchor, and sharded by anchor. No match
is therefore lost across shards, and segments whose anchor occurs only once need no indexing.

Duplicate segments are counted before their bytes are shuffled, and are indexed as run lengths.
If an anchor is too frequent for one shard, its distinct segments are split again using longer
n-grams. The longest is the full window, which leaves one distinct segment per anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.llm.arrays import flatten_bytes, split_batches, batch_by_group
from rxintake.llm.hashing import anchored_segments, span_digests, window_hashes
from rxintake.llm.run_index import RunIndex
from rxintake.llm.runtime import Stage, hint_shuffle_hash, map_batches, staged_steps
from rxintake.llm.spans import (
    DOC_KEY_COLUMNS,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    bytes_outside_spans,
    with_span_bytes,
    select_keyed_bytes,
    merge_spans,
    join_findings,
)
from rxintake.storage import stage

# Together these columns form a 128-bit fingerprint of a segment's bytes.
_SEGMENT_KEY = ["anchor", "digest"]

# This block size keeps the hashing and indexing arrays in the CPU cache.
_BLOCK_BYTES = 1 << 16


def remove_repeated_strings(
    docs: DataFrame, min_length: int = 200, segments_per_anchor: int = 1024
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text without those spans.

    A byte is removed if it lies in a substring of ``min_length`` bytes that also occurs elsewhere,
    in the same or another document. All occurrences are removed, including overlapping ones, and
    matches never cross documents. Spans are maximal, sorted, and may split a multi-byte character.

    Null or empty text yields no bytes, and texts may be of any length. Every row counts regardless
    of its id, so duplicate rows match each other. ``segments_per_anchor`` bounds index memory usage
    and does not affect the result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    gram_sizes = sorted(
        {max(1, min_length * percent // 100) for percent in (16, 88, 100)}
    )
    texts = select_keyed_bytes(docs).where(F.length("bytes") >= min_length)
    with staged_steps(docs, "repeated-strings") as step:
        finder = _RepeatFinder(min_length, segments_per_anchor, step)
        matches = finder.repeats(
            texts.withColumn("copies", F.lit(1).cast("long")), gram_sizes
        )
        spans = stage(merge_spans(matches))

    def build_output_columns(findings: Column) -> dict[str, Column]:
        removed_spans = F.coalesce(findings["spans"], F.array())
        return {
            "removed_spans": removed_spans,
            "kept_bytes": bytes_outside_spans(removed_spans),
        }

    return join_findings(docs, spans, build_output_columns)


@dataclass(frozen=True)
class _RepeatFinder:
    min_length: int
    segments_per_anchor: int
    step: Stage

    def repeats(self, texts: DataFrame, gram_sizes: Sequence[int]) -> DataFrame:
        """Return spans covering all repeated windows. ``texts`` needs a key, bytes and copies."""
        gram, *larger_sizes = gram_sizes
        occurrences = self._segments_with_shared_anchor(texts, gram)
        distinct = occurrences.groupBy(*_SEGMENT_KEY, "crowded").agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct(*SPAN_COLUMNS)).alias("first"),
        )
        with_bytes = with_span_bytes(
            texts.drop("copies"),
            distinct.select(*_SEGMENT_KEY, "crowded", "copies", "first.*"),
        )
        # From here on, treat each distinct segment as a separate text keyed by its fingerprint.
        columns = ["crowded", "copies", "bytes"]
        segments = self.step(
            with_bytes.select(*_SEGMENT_KEY, *columns).toDF(*DOC_KEY_COLUMNS, *columns)
        )

        skewed = segments.where("crowded").drop("crowded")
        if larger_sizes and not skewed.isEmpty():
            matches = self._indexed_matches(segments.where(~F.col("crowded")))
            matches = matches.unionByName(self.repeats(skewed, larger_sizes))
        else:
            matches = self._indexed_matches(segments)

        spans = self.step(merge_spans(matches).toDF(*_SEGMENT_KEY, "spans"))
        exploded = occurrences.join(spans, _SEGMENT_KEY).select(
            *DOC_KEY_COLUMNS, "start", F.explode("spans").alias("span")
        )
        bounds = [F.col("start") + F.col(bound) for bound in ("span.start", "span.end")]
        return exploded.select(*DOC_KEY_COLUMNS, *bounds).toDF(*SPAN_COLUMNS)

    def _segments_with_shared_anchor(self, texts: DataFrame, gram: int) -> DataFrame:
        schema = f"anchor bigint, digest bigint, {SPAN_SCHEMA}, copies bigint, recurs boolean"
        split = partial(_split_segments, gram=gram, window=self.min_length)
        segments = self.step(map_batches(texts, split, schema))
        anchors = segments.groupBy("anchor").agg(
            F.count("*").alias("n_segments"),
            F.bool_or(F.col("recurs") | (F.col("copies") > 1)).alias("recurs"),
        )
        shared = anchors.where((F.col("n_segments") > 1) | F.col("recurs")).select(
            "anchor", (F.col("n_segments") > self.segments_per_anchor).alias("crowded")
        )
        return self.step(
            segments.drop("recurs").join(hint_shuffle_hash(self.step(shared)), "anchor")
        )

    def _indexed_matches(self, segments: DataFrame) -> DataFrame:
        shards = segments.repartition("doc_key").sortWithinPartitions(*DOC_KEY_COLUMNS)
        find_matches = partial(_find_long_matches, min_length=self.min_length)
        return map_batches(shards, find_matches, SPAN_SCHEMA)


def _split_segments(
    batches: Iterable[pa.RecordBatch], gram: int, window: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes", _BLOCK_BYTES):
        data, offsets = flatten_bytes(batch["bytes"])
        # Read long texts in overlapping chunks so that no window is lost at a chunk boundary.
        for chunk_start in range(0, len(data) - window + 1, 16 * _BLOCK_BYTES):
            chunk = data[chunk_start : chunk_start + 16 * _BLOCK_BYTES + window - 1]
            chunk_offsets = np.clip(offsets - chunk_start, 0, len(chunk))
            segments = anchored_segments(
                _gram_hashes(chunk, gram), gram, chunk_offsets, window
            )
            rows = (
                np.searchsorted(offsets, chunk_start + segments.starts, side="right")
                - 1
            )
            yield pa.record_batch(
                {
                    "anchor": segments.anchors,
                    "digest": span_digests(chunk, segments.starts, segments.ends),
                    **{name: batch[name].take(rows) for name in DOC_KEY_COLUMNS},
                    "start": chunk_start + segments.starts - offsets[rows],
                    "end": chunk_start + segments.ends - offsets[rows],
                    "copies": batch["copies"].take(rows),
                    "recurs": segments.recurs,
                }
            )


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    if gram < 8:
        return window_hashes(data.astype(np.uint64), gram)
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return window_hashes(uint64_windows.copy(), gram, span=8)


def _find_long_matches(
    batches: Iterable[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for shard in batch_by_group(batches, "doc_key", "bytes", _BLOCK_BYTES):
        index = RunIndex(*flatten_bytes(shard["bytes"]), shard["copies"].to_numpy())
        rows, starts, ends = index.long_matches(min_length)
        yield pa.record_batch(
            [*shard.select(DOC_KEY_COLUMNS).take(rows).columns, starts, ends],
            names=SPAN_COLUMNS,
        )
