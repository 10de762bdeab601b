"""Paragraph-level deduplication using MinHash LSH.

Paragraphs that collide in a band are verified by exact Jaccard similarity and clustered into
connected components. Each component is retained only in its first document. A duplicate passage
within or across paragraphs barely affects their similarity, so sliding word windows are banded too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
)
from rxintake.llm.clustering import (
    SIGNATURE_SCHEMA,
    TaskLimits,
    node_ids,
    find_similarity_clusters,
)
from rxintake.llm.overlap import Similarity
from rxintake.llm.passages import find_repeated_passages
from rxintake.llm.runtime import map_batches, staged_steps
from rxintake.llm.shingles import Words, shingle_hashes, split_words
from rxintake.llm.signatures import Banding, min_hash
from rxintake.llm.spans import (
    DOC_KEY_COLUMNS,
    SPAN_COLUMNS,
    bytes_outside_spans,
    select_keyed_bytes,
    merge_spans,
    join_findings,
)
from rxintake.storage import stage

_MAX_HASHES = 64
_BLOCK_BYTES = 1 << 19


def remove_repeated_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    similarity: Similarity = Similarity(),
    recall: float = 0.999,
    limits: TaskLimits = TaskLimits(),
    paragraph_words: int | None = None,
) -> DataFrame:
    """Add ``removed_spans`` (UTF-8 byte offsets) and ``kept_text`` (the deduplicated text).

    A paragraph has at least ``paragraph_words`` words (default ``min_words``). It is a single line
    or a maximal run of shorter, non-blank lines. It is removed, except for its trailing line break,
    if it is transitively similar to a paragraph in a document with a smaller id. A pair exactly at
    the threshold is detected with probability ``recall``. Any ``min_words`` consecutive words are
    also removed if they occur in a document with a smaller id. Words are split on ASCII whitespace,
    and matching is case-insensitive for A to Z.

    Texts without duplicates, including null or empty ones, are returned unchanged. Texts may be of
    any length. Rows with the same id are not deduplicated against each other; null ids sort last.
    """
    if min_words < 2 or similarity.weighted:
        raise ValueError("paragraphs need min_words >= 2 and an unweighted similarity")
    paragraph_words = min_words if paragraph_words is None else paragraph_words
    if paragraph_words < 1:
        raise ValueError("paragraph_words must be at least 1")
    texts = select_keyed_bytes(docs)
    banding = Banding.tuned(similarity.threshold, recall, _MAX_HASHES)
    compute_signatures = partial(
        _compute_paragraph_signatures,
        paragraph_words,
        similarity.shingle_words,
        banding,
    )
    with staged_steps(docs, "passages") as passage_step:
        with staged_steps(docs, "paragraphs") as paragraph_step:
            signatures = map_batches(texts, compute_signatures, SIGNATURE_SCHEMA)
            clusters = find_similarity_clusters(
                texts, signatures, similarity, limits, paragraph_step
            )
            is_duplicate = F.col("doc_key") > F.col("first.doc_key")
            paragraph_spans = passage_step(
                clusters.where(is_duplicate).select(*SPAN_COLUMNS)
            )
        spans = stage(
            merge_spans(
                paragraph_spans.union(
                    find_repeated_passages(texts, min_words, passage_step)
                )
            )
        )

    def build_output_columns(findings: Column) -> dict[str, Column]:
        deduped = F.when(
            findings.isNotNull(), bytes_outside_spans(findings["spans"]).cast("string")
        )
        return {
            "removed_spans": F.coalesce(findings["spans"], F.array()),
            "kept_text": deduped.otherwise(F.col("text")),
        }

    return join_findings(docs, spans, build_output_columns)


def _compute_paragraph_signatures(
    min_words: int,
    shingle_words: int,
    banding: Banding,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "bytes", _BLOCK_BYTES):
        words = split_words(batch["bytes"])
        text_offsets = flatten_bytes(batch["bytes"])[1]
        starts, ends = _find_paragraph_bounds(words, text_offsets, min_words)
        if not len(starts):
            continue
        first_word_indices = np.searchsorted(words.starts, starts)
        word_counts = np.searchsorted(words.starts, ends) - first_word_indices
        indices = concat_ranges(first_word_indices, word_counts)
        words_by_paragraph = Words(
            words.data,
            words.hashes[indices],
            words.starts[indices],
            words.ends[indices],
            sizes_to_offsets(word_counts),
        )
        signatures = min_hash(
            *shingle_hashes(words_by_paragraph, shingle_words), banding.size
        )
        texts = [words.data[start:end].tobytes() for start, end in zip(starts, ends)]
        rows = np.searchsorted(text_offsets, starts, side="right") - 1
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in DOC_KEY_COLUMNS},
                "start": starts - text_offsets[rows],
                "end": ends - text_offsets[rows],
                "node": node_ids(pa.array(texts, pa.binary())),
                "bands": banding.keys(signatures),
            }
        )


def _find_paragraph_bounds(
    words: Words, text_offsets: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return paragraph start and end offsets in ``words.data``, split by ``text_offsets``."""
    newlines = np.flatnonzero(words.data == ord("\n"))
    starts = np.sort(np.concatenate([text_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([text_offsets[1:], newlines]))
    word_counts = np.searchsorted(words.starts, ends) - np.searchsorted(
        words.starts, starts
    )

    is_short = (word_counts > 0) & (word_counts < min_words)
    is_block_start = ~(is_short & np.roll(is_short, 1)) | np.isin(starts, text_offsets)
    first_lines = np.flatnonzero(is_block_start)
    last_lines = np.flatnonzero(np.roll(is_block_start, -1))
    is_paragraph = np.add.reduceat(word_counts, first_lines) >= min_words
    return starts[first_lines[is_paragraph]], ends[last_lines[is_paragraph]]
