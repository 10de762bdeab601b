"""Near-duplicate detection using BagMinHash LSH banding and exact multiset overlap verification.

Shingles are weighted by frequency. A page containing a paragraph once is therefore not a duplicate
of a page that repeats it fifty times, even though their shingle sets are almost identical.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxintake.llm.arrays import slice_by_size
from rxintake.llm.clustering import (
    SIGNATURE_SCHEMA,
    TaskLimits,
    node_ids,
    find_similarity_clusters,
)
from rxintake.llm.overlap import Similarity
from rxintake.llm.runtime import map_batches, staged_steps
from rxintake.llm.shingles import shingle_multisets
from rxintake.llm.signatures import Banding, bag_min_hash
from rxintake.llm.spans import (
    DOC_KEY_COLUMNS,
    NO_ID,
    key_columns,
    select_keyed_bytes,
    join_findings,
)
from rxintake.names import quoted, unique_names
from rxintake.storage import stage

WEIGHTED_JACCARD = Similarity(weighted=True)

_MAX_HASHES = 128
_BLOCK_BYTES = 1 << 19

# A signature's random points use as much memory as the shingles of this many bytes of text.
_SIGNATURE_BYTES = 2048


def find_near_duplicate_clusters(
    docs: DataFrame,
    similarity: Similarity = WEIGHTED_JACCARD,
    recall: float = 0.9999,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in the document's cluster, and ``class_size``.

    A cluster is a connected component of similar documents. Every edge is verified, and a pair
    exactly at the threshold is found with probability ``recall``. Words are split on ASCII
    whitespace and compared ignoring ASCII case.

    A text shorter than the shingle size is a single shingle, so null, empty and blank texts form
    one cluster. Texts may be of any length. Repeated rows count as duplicates, and ``class_id`` is
    null if no row in the cluster has an id.
    """

    def build_output_columns(findings: Column) -> dict[str, Column]:
        cluster_id = F.coalesce(findings["first"]["doc_key"], key_columns()[0])
        return {
            "class_id": F.nullif(cluster_id, F.lit(NO_ID)),
            "class_size": F.coalesce(findings["class_size"], F.lit(1)),
        }

    return join_findings(
        docs, _compute_clusters(docs, similarity, recall, limits), build_output_columns
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = WEIGHTED_JACCARD,
    recall: float = 0.9999,
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep one row per cluster from :func:`find_near_duplicate_clusters`, with columns unchanged.

    The row with the minimum id is kept. Ties are broken deterministically by row content.
    """
    row_num_col, *join_keys = unique_names(["number", *DOC_KEY_COLUMNS], docs.columns)
    clusters = _compute_clusters(docs, similarity, recall, limits)
    duplicates = (
        clusters.where(F.col("first") != F.struct(*DOC_KEY_COLUMNS))
        .select(*DOC_KEY_COLUMNS)
        .toDF(*join_keys)
    )
    canonical = docs.withColumns(dict(zip(join_keys, key_columns()))).join(
        duplicates, join_keys, "anti"
    )

    tiebreak_cols = [
        quoted(column) for column in docs.columns if column.lower() != "text"
    ]
    dedup_window = Window.partitionBy(*join_keys).orderBy(
        F.struct(*tiebreak_cols).cast("string")
    )
    ranked = canonical.withColumn(row_num_col, F.row_number().over(dedup_window))
    return ranked.where(F.col(row_num_col) == 1).select(*map(quoted, docs.columns))


def _compute_clusters(
    docs: DataFrame, similarity: Similarity, recall: float, limits: TaskLimits
) -> DataFrame:
    texts = select_keyed_bytes(docs)
    signature_fn = partial(
        _compute_signatures,
        similarity,
        Banding.tuned(similarity.threshold, recall, _MAX_HASHES),
    )
    with staged_steps(docs, "near-duplicates") as step:
        signatures = map_batches(texts, signature_fn, SIGNATURE_SCHEMA)
        clusters = find_similarity_clusters(texts, signatures, similarity, limits, step)
        return stage(
            clusters.select(*DOC_KEY_COLUMNS, "first", "class_size").distinct()
        )


def _compute_signatures(
    similarity: Similarity, banding: Banding, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["bytes"]).to_numpy().astype(np.int64)
        for rows in slice_by_size(sizes + _SIGNATURE_BYTES, _BLOCK_BYTES):
            texts = batch["bytes"][rows]
            multisets = shingle_multisets(texts, similarity.shingle_words)
            if not similarity.weighted:
                multisets = multisets._replace(weights=np.ones_like(multisets.weights))
            yield pa.record_batch(
                {
                    **{name: batch[name][rows] for name in DOC_KEY_COLUMNS},
                    "start": np.zeros_like(sizes[rows]),
                    "end": sizes[rows],
                    "node": node_ids(texts),
                    "bands": banding.keys(bag_min_hash(multisets, banding.size)),
                }
            )
