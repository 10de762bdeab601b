"""Cluster similar texts from LSH band signatures without enumerating all pairs in a bucket.

Identical texts map to one node. Buckets with the same minimum node are combined into a group. A
task verifies exact similarity within a group and emits only a spanning forest of its edges. Large
groups are split into blocks, which still finds nearly all connections. Prefix filtering then
recovers the missing cross-block edges, so splitting loses no matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.llm.arrays import change_mask, split_batches, batch_by_group
from rxintake.llm.overlap import Similarity
from rxintake.llm.prefix_filter import find_candidate_pairs
from rxintake.llm.runtime import Stage, hint_shuffle_hash, map_batches
from rxintake.llm.spans import (
    DOC_KEY_COLUMNS,
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    with_span_bytes,
)
from rxintake.operators.components import connected_components

SIGNATURE_SCHEMA = f"{SPAN_SCHEMA}, node binary, bands array<bigint>"

_EDGE_SCHEMA = "left binary, right binary"
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class TaskLimits:
    """Approximate per-task size limits. They control partitioning and never drop edges."""

    block_texts: int = 256
    block_bytes: int = 8 << 20
    graph_links: int = 250_000


def node_ids(texts: pa.Array) -> pa.Array:
    """Return a 128-bit digest of each text."""
    return pa.array(map(xxhash.xxh3_128_digest, texts.to_pylist()), pa.binary())


def find_similarity_clusters(
    texts: DataFrame,
    signatures: DataFrame,
    similarity: Similarity,
    limits: TaskLimits,
    step: Stage,
) -> DataFrame:
    """Return spans in non-singleton clusters, with ``class_size`` and the minimum key, ``first``.

    ``signatures`` describes spans of ``texts`` and follows ``SIGNATURE_SCHEMA``. A cluster is a
    connected component of the verified edges.
    """
    signatures = step(signatures).withColumn("rank", F.xxhash64("node"))
    members = step(_get_bucket_members(signatures, step))
    candidates = signatures.join(hint_shuffle_hash(members), "rank", "semi").groupBy(
        "rank", "node"
    )
    first_spans = candidates.agg(F.min(F.struct(*SPAN_COLUMNS)).alias("first"))
    with_bytes = with_span_bytes(texts, first_spans.select("rank", "node", "first.*"))
    nodes = step(with_bytes.select("rank", "node", "bytes"))
    roots = _verified_roots(members, nodes, similarity, limits, step)

    root = F.coalesce("root", "node").alias("root")
    spans = step(
        signatures.join(hint_shuffle_hash(roots), "node", "left").select(
            *SPAN_COLUMNS, root
        )
    )
    clusters = spans.groupBy("root").agg(
        F.count("*").alias("class_size"),
        F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
    )
    return spans.join(step(clusters.where(F.col("class_size") > 1)), "root").drop(
        "root"
    )


def _get_bucket_members(signatures: DataFrame, step: Stage) -> DataFrame:
    """Return each colliding node's ``rank`` and ``size``, with each bucket's minimum rank."""
    size = (F.col("end") - F.col("start")).alias("size")
    bands = signatures.select(F.explode("bands").alias("band"), "rank", size)
    buckets = bands.groupBy("band").agg(
        F.min("rank").alias("lead"), F.max("rank").alias("last")
    )
    shared_buckets = step(buckets.where(F.col("lead") != F.col("last")).drop("last"))
    return bands.join(hint_shuffle_hash(shared_buckets), "band").drop("band").distinct()


def _verified_roots(
    members: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    limits: TaskLimits,
    step: Stage,
) -> DataFrame:
    """Return ``node`` and ``root`` for each node connected to a smaller one by verified edges."""
    load = F.greatest(
        F.count("*") / limits.block_texts, F.sum("size") / limits.block_bytes
    )
    groups = members.groupBy("lead").agg(F.ceil(load).alias("n_blocks"))
    large_groups = step(groups.where(F.col("n_blocks") > 1))

    n_blocks = F.coalesce("n_blocks", F.lit(1))
    member_salt = F.array(F.pmod(F.xxhash64("lead", "rank"), n_blocks))
    salts = F.when(F.col("rank") == F.col("lead"), F.sequence(F.lit(0), n_blocks - 1))
    blocks = F.transform(
        salts.otherwise(member_salt), lambda salt: F.xxhash64("lead", salt)
    )
    assignments = members.join(large_groups, "lead", "left").select(
        "rank", F.explode(blocks).alias("block")
    )
    block_nodes = assignments.join(nodes, "rank").drop("rank").repartition("block")
    verify = partial(_find_edges_within_blocks, similarity)
    edges = step(
        map_batches(
            block_nodes.sortWithinPartitions("block", "node"), verify, _EDGE_SCHEMA
        )
    )
    roots = _connected_components(edges, limits, step)
    if large_groups.isEmpty():
        return roots

    split_nodes = nodes.join(
        members.join(large_groups, "lead", "semi"), "rank", "semi"
    ).drop("rank")
    split_nodes = step(
        split_nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    pairs = step(find_candidate_pairs(split_nodes, similarity, step))
    if pairs.isEmpty():
        return roots
    for side in ("left", "right"):
        pairs = pairs.join(
            split_nodes.select("node", "bytes").toDF(side, f"{side}_bytes"), side
        )
    cross_block_edges = map_batches(
        pairs, partial(_filter_similar_pairs, similarity), _EDGE_SCHEMA
    )
    return _connected_components(step(cross_block_edges.union(roots)), limits, step)


def _connected_components(
    edges: DataFrame, limits: TaskLimits, step: Stage
) -> DataFrame:
    """Contract edges within each partition, then compute connected components globally."""
    coalesced = edges.coalesce(max(1, math.ceil(edges.count() / limits.graph_links)))
    star_edges = map_batches(
        coalesced, partial(_contract_edges, limits.graph_links), _EDGE_SCHEMA
    )
    return connected_components(star_edges, "left", "right", step)


def _find_edges_within_blocks(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_group(batches, "block", "bytes", _BATCH_BYTES):
        tokens, offsets = similarity.token_sets(batch["bytes"])
        bounds = [
            *np.flatnonzero(change_mask(batch["block"].to_numpy())).tolist(),
            len(batch),
        ]
        edges = [
            (start + left, start + right)
            for start, stop in zip(bounds, bounds[1:])
            for left, right in similarity.spanning_links(
                tokens, offsets[start : stop + 1]
            )
        ]
        left, right = map(
            batch["node"].take, np.array(edges, np.int64).reshape(-1, 2).T
        )
        yield pa.record_batch({"left": left, "right": right})


def _filter_similar_pairs(
    similarity: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def tokenize(texts: pa.Array) -> list[np.ndarray]:
        encoded = texts.dictionary_encode()
        tokens, offsets = similarity.token_sets(encoded.dictionary)
        return [
            tokens[offsets[idx] : offsets[idx + 1]]
            for idx in encoded.indices.to_pylist()
        ]

    for batch in split_batches(batches, "left_bytes", 4 * _BATCH_BYTES):
        is_similar = [
            similarity.is_reached(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
            for a, b in zip(
                tokenize(batch["left_bytes"]), tokenize(batch["right_bytes"])
            )
        ]
        yield batch.select(["left", "right"]).filter(is_similar)


def _contract_edges(
    n_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = (edge for batch in batches for edge in zip(*batch.to_pydict().values()))
    while chunk := list(islice(edges, n_links)):
        yield _to_star_edges(chunk)


def _to_star_edges(edges: Iterable[tuple[bytes, bytes]]) -> pa.RecordBatch:
    """Use union-find to connect each non-root node directly to its component's minimum node."""
    parents: dict[bytes, bytes] = {}

    def find_root(node: bytes) -> bytes:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parents[max_root] = min_root
    columns = {"left": list(parents), "right": [find_root(node) for node in parents]}
    return pa.record_batch(
        {name: pa.array(nodes, pa.binary()) for name, nodes in columns.items()}
    )
