"""Detection of duplicate passages not aligned to paragraphs, such as text pasted into a sentence.

Each word window is treated as a paragraph with a single-band signature: the minimum hash of its
long shingles. Identical windows always collide, and adjacent windows usually share a signature, so
they are shuffled as one segment. Colliding segments are compared by digest, then window by window
if the digests differ. Each distinct segment is read once; its matches apply to all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.llm.arrays import flatten_bytes, concat_ranges, split_batches
from rxintake.llm.hashing import anchored_segments, span_digests, window_hashes
from rxintake.llm.runtime import Stage, hint_shuffle_hash, map_batches
from rxintake.llm.shingles import split_words
from rxintake.llm.spans import (
    DOC_KEY_COLUMNS,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    with_span_bytes,
    merge_spans,
)

# Together these columns form a 128-bit fingerprint of a segment or a window.
_FINGERPRINT = ["band", "digest"]
_SEGMENT_SCHEMA = f"band bigint, digest bigint, {SPAN_SCHEMA}"
_WINDOW_SCHEMA = "band bigint, digest bigint, segment bigint, doc_key bigint, start bigint, end bigint"
_BLOCK_BYTES = 1 << 18


def find_repeated_passages(texts: DataFrame, n_words: int, step: Stage) -> DataFrame:
    """Return spans covering each ``n_words`` window also found in a document with a smaller id."""
    segments = step(
        map_batches(texts, partial(_extract_segments, n_words), _SEGMENT_SCHEMA)
    )
    band_stats = segments.groupBy("band").agg(
        (F.min("doc_key") != F.max("doc_key")).alias("is_shared"),
        (F.min("digest") != F.max("digest")).alias("is_mixed"),
    )
    shared_bands = step(band_stats.where("is_shared").drop("is_shared"))
    candidates = step(segments.join(hint_shuffle_hash(shared_bands), "band"))

    by_fingerprint = candidates.groupBy(*_FINGERPRINT, "is_mixed")
    first_occurrences = step(
        by_fingerprint.agg(F.min(F.struct(*SPAN_COLUMNS)).alias("first"))
    )
    exact_duplicates = _filter_later_occurrences(
        candidates, first_occurrences.withColumn("first_doc", F.col("first.doc_key"))
    )

    variants = with_span_bytes(
        texts, first_occurrences.where("is_mixed").select(*_FINGERPRINT, "first.*")
    )
    windows = step(
        map_batches(variants, partial(_extract_windows, n_words), _WINDOW_SCHEMA)
    )
    window_stats = windows.groupBy(*_FINGERPRINT).agg(
        F.min("doc_key").alias("first_doc"), F.max("doc_key").alias("last_doc")
    )
    shared_windows = step(window_stats.where(F.col("first_doc") != F.col("last_doc")))

    # A window that precedes a segment's first document precedes every occurrence of that segment.
    matches = (
        _filter_later_occurrences(windows, shared_windows)
        .select("band", "segment", "start", "end")
        .toDF(*SPAN_COLUMNS)
    )
    spans = step(merge_spans(matches).toDF(*_FINGERPRINT, "spans"))
    matched_segments = candidates.join(hint_shuffle_hash(spans), _FINGERPRINT)
    matched_spans = matched_segments.select(
        *DOC_KEY_COLUMNS, "start", F.explode("spans").alias("span")
    )
    bounds = [F.col("start") + F.col(bound) for bound in ("span.start", "span.end")]
    return exact_duplicates.select(*SPAN_COLUMNS).union(
        matched_spans.select(*DOC_KEY_COLUMNS, *bounds)
    )


def _filter_later_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    joined = occurrences.join(hint_shuffle_hash(first_occurrences), _FINGERPRINT)
    return joined.where(F.col("doc_key") > F.col("first_doc"))


def _extract_segments(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = max(1, n_words // 3)
    for batch in split_batches(batches, "bytes", _BLOCK_BYTES):
        words = split_words(batch["bytes"])
        segments = anchored_segments(
            window_hashes(words.hashes, ngram_size), ngram_size, words.offsets, n_words
        )
        starts = words.starts[segments.starts]
        ends = words.ends[segments.ends - 1]
        rows = np.searchsorted(words.offsets, segments.starts, side="right") - 1
        text_offsets = flatten_bytes(batch["bytes"])[1][rows]
        yield pa.record_batch(
            {
                "band": segments.anchors,
                "digest": span_digests(words.data, starts, ends),
                **{name: batch[name].take(rows) for name in DOC_KEY_COLUMNS},
                "start": starts - text_offsets,
                "end": ends - text_offsets,
            }
        )


def _extract_windows(
    n_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each segment's sliding windows, with ``start`` and ``end`` relative to the segment."""
    for batch in split_batches(batches, "bytes", _BLOCK_BYTES):
        words = split_words(batch["bytes"])
        n_windows = np.diff(words.offsets) - n_words + 1
        first_word_indices = concat_ranges(words.offsets[:-1], n_windows)
        rows = np.repeat(np.arange(len(batch)), n_windows)
        segment_offsets = flatten_bytes(batch["bytes"])[1][rows]
        yield pa.record_batch(
            {
                "band": batch["band"].take(rows),
                "digest": window_hashes(words.hashes, n_words)[first_word_indices].view(
                    np.int64
                ),
                "segment": batch["digest"].take(rows),
                "doc_key": batch["doc_key"].take(rows),
                "start": words.starts[first_word_indices] - segment_offsets,
                "end": words.ends[first_word_indices + n_words - 1] - segment_offsets,
            }
        )
