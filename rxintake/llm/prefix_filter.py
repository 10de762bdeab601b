"""Prefix filtering to find candidate pairs of texts in different components (Xiao et al., 2008).

Under a global token ordering, two similar sets must share a token in their prefixes. Any ordering
finds all similar pairs. Sorting frequent tokens last keeps false positives low, even among texts
that mostly consist of the same template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.llm.arrays import split_batches
from rxintake.llm.overlap import Similarity
from rxintake.llm.runtime import Stage, map_batches, cache_per_worker

# Number of most frequent tokens to broadcast (8 MB). All others are treated as equally rare.
_RANKED_TOKENS = 1 << 20
_BLOCK_BYTES = 1 << 20


def find_candidate_pairs(
    texts: DataFrame, similarity: Similarity, step: Stage
) -> DataFrame:
    """Return distinct ``left``/``right`` node pairs, given ``node``, ``root`` and ``bytes``."""
    prefixes = step(_prefix_tokens(texts, similarity))
    component_stats = prefixes.groupBy("token", "root").agg(
        F.count("*").alias("n"), F.min("size").alias("least_size")
    )
    token_stats = component_stats.groupBy("token").agg(
        F.count("*").alias("n_roots"),
        F.min("least_size").alias("least_size"),
        F.max_by("root", F.struct("n", "root")).alias("main_root"),
    )
    candidates = prefixes.join(step(token_stats.where(F.col("n_roots") > 1)), "token")
    can_match = similarity.is_reached(
        F.col("rest"), F.col("size") + F.col("least_size")
    )
    candidates = step(candidates.where(can_match))

    # Avoid generating pairs within a token's largest component, which may be huge.
    outside_largest = candidates.where(F.col("root") != F.col("main_root"))
    left, right = F.col("left"), F.col("right")
    node_struct = F.struct("node", "root", "size", "rest")
    pairs = outside_largest.select("token", node_struct.alias("left")).join(
        candidates.select("token", node_struct.alias("right")), "token"
    )
    can_match = similarity.is_reached(
        F.least(left.rest, right.rest), left["size"] + right["size"]
    )
    ordered_nodes = F.least(left.node, right.node), F.greatest(left.node, right.node)
    candidate_pairs = pairs.where((left.root != right.root) & can_match)
    return candidate_pairs.select(*ordered_nodes).toDF("left", "right").distinct()


def _prefix_tokens(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return prefix tokens with the set ``size`` and ``rest``, the suffix length at each token."""
    counts = map_batches(
        texts, partial(_token_counts, similarity), "token bigint, n bigint"
    )
    totals = counts.groupBy("token").agg(F.sum("n").alias("n"))
    top_tokens = (
        totals.orderBy(F.desc("n"), "token")
        .limit(_RANKED_TOKENS)
        .select("token")
        .toArrow()
    )
    get_ranks = cache_per_worker(
        texts.sparkSession, pd.Index, top_tokens["token"].to_numpy()[::-1]
    )

    def extract_prefixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes", _BLOCK_BYTES):
            tokens, offsets = similarity.token_sets(batch["bytes"])
            tokens = tokens.view(np.int64)
            sizes = np.diff(offsets)
            rows = np.repeat(np.arange(len(batch)), sizes)
            tokens = tokens[np.lexsort((tokens, get_ranks().get_indexer(tokens), rows))]
            suffix_sizes = offsets[1:][rows] - np.arange(len(tokens))
            # Upper bound: the best match starting at a token is a set equal to that suffix.
            in_prefix = similarity.is_reached(suffix_sizes, sizes[rows] + suffix_sizes)
            id_cols = batch.select(["node", "root"]).take(rows[in_prefix]).columns
            columns = [
                *id_cols,
                tokens[in_prefix],
                sizes[rows[in_prefix]],
                suffix_sizes[in_prefix],
            ]
            yield pa.record_batch(
                columns, names=["node", "root", "token", "size", "rest"]
            )

    schema = "node binary, root binary, token bigint, size bigint, rest bigint"
    return map_batches(texts, extract_prefixes, schema)


def _token_counts(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the tokens that repeat within a batch, as a proxy for globally frequent tokens."""
    for batch in split_batches(batches, "bytes", _BLOCK_BYTES):
        tokens, counts = np.unique(
            similarity.token_sets(batch["bytes"])[0], return_counts=True
        )
        yield pa.record_batch(
            {"token": tokens[counts > 1].view(np.int64), "n": counts[counts > 1]}
        )
