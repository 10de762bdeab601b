"""Helpers for identifying, extracting and removing byte spans of documents.

Shuffles carry a span's ``SPAN_COLUMNS`` rather than its bytes. Documents use a composite key of id
and text hash, which distinguishes rows even when ids are null or duplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.llm.columns import bind, text_or_empty
from rxintake.llm.runtime import hint_shuffle_hash
from rxintake.names import unique_names

DOC_KEY_COLUMNS = ["doc_key", "text_key"]
SPAN_COLUMNS = [*DOC_KEY_COLUMNS, "start", "end"]
SPAN_SCHEMA = "doc_key bigint, text_key bigint, start bigint, end bigint"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# Sentinel ``doc_key`` for rows with a null id, chosen so that they sort last.
NO_ID = 2**63 - 1


def key_columns() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY_COLUMNS`` for a document."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
        F.xxhash64(text_or_empty()),
    ]


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def select_keyed_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``DOC_KEY_COLUMNS`` and its text as ``bytes``."""
    return docs.select(*key_columns(), text_bytes()).toDF(*DOC_KEY_COLUMNS, "bytes")


def with_span_bytes(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a ``bytes`` column with the content of each span identified by ``SPAN_COLUMNS``.

    Spans are grouped by document before the join to avoid copying the text for every span.
    """
    fields = [column for column in spans.columns if column not in DOC_KEY_COLUMNS]
    doc_spans = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.collect_list(F.struct(*fields)).alias("wanted")
    )

    def extract_spans(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda span: span.withField(
                "bytes", _slice_bytes(data, span["start"], span["end"])
            ),
        )

    deduplicated = texts.join(
        hint_shuffle_hash(doc_spans), DOC_KEY_COLUMNS
    ).dropDuplicates(DOC_KEY_COLUMNS)
    return deduplicated.select(
        *DOC_KEY_COLUMNS, F.inline_outer(bind(F.col("bytes"), extract_spans))
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into a sorted ``spans`` array per document key."""
    bounds = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With starts and ends sorted independently, a start past the previous end indicates a gap.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > F.get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: F.nvl(F.get("starts", i + 1) > end, F.lit(True))
    )
    return bounds.select(
        *DOC_KEY_COLUMNS, F.arrays_zip(starts, ends).cast(SPANS_TYPE).alias("spans")
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``findings`` on the document key and add the columns from ``derive_columns(row)``.

    ``row`` is the matching findings row as a struct, or null if there is no match.
    """
    struct_col, *key_cols = unique_names(["found", *DOC_KEY_COLUMNS], docs.columns)
    keyed = docs.withColumns(dict(zip(key_cols, key_columns())))
    condition = [
        F.col(struct_col)[field] == F.col(key)
        for field, key in zip(DOC_KEY_COLUMNS, key_cols)
    ]
    joined = keyed.join(
        hint_shuffle_hash(findings.select(F.struct("*").alias(struct_col))),
        condition,
        "left",
    )
    return joined.withColumns(dict(derive_columns(F.col(struct_col)))).drop(
        struct_col, *key_cols
    )


def bytes_outside_spans(spans: Column) -> Column:
    """Return the text's bytes with ``spans`` removed. The spans must be sorted."""
    starts = F.array_prepend(spans["end"], 0)
    ends = spans["start"]

    def concat_gaps(data: Column) -> Column:
        def slice_gap(start: Column, end: Column) -> Column:
            return _slice_bytes(data, start, F.coalesce(end, F.length(data))).cast(
                "string"
            )

        # array_join only accepts strings. The casts preserve the bytes, even for invalid UTF-8.
        return F.array_join(F.zip_with(starts, ends, slice_gap), "").cast("binary")

    return bind(text_bytes(), concat_gaps)


def total_length(spans: Column | str) -> Column:
    """Return the total byte length of ``spans``, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)
