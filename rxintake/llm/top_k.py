"""Exact top-k inner product search with norm buckets (Teflioudi, Gemulla and Mykytiuk, 2015).

Item vectors are range-partitioned by norm into blocks of bounded size. Each query first searches
the block with the largest norms to establish a score threshold, and is then shuffled only to the
blocks whose maximum norm could reach it. A task holds one block of items and one of queries,
regardless of input size or the number of duplicates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxintake.llm.norm_buckets import NO_SCORE, TOLERANCE, Vectors, search_block
from rxintake.llm.runtime import Stage, staged_steps
from rxintake.storage import stage

# With squared norms below this limit, every inner product fits in a signed 64-bit integer.
_MAX_SQUARED_LENGTH = 2.0**63 / (1 + TOLERANCE)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Components that are null, non-finite or overflow 64 bits become null.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(embedding, quantize_component)


def top_k_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    items_per_block: int = 16_384,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` items by inner product for each query, or all if there are fewer.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. The result
    has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id, and
    items with the same id as the query are excluded.

    A row is dropped if its id, its vector or any component is null, or if its squared norm
    overflows 64 bits. Shorter vectors are zero-padded. Duplicate item rows are separate
    candidates; queries are deduplicated by id, keeping the lexicographically smallest vector.
    If either input is empty, the result is empty.
    """
    with staged_steps(items, "top-k") as stage_step:
        min_vector = F.min(F.struct("vector", "length")).alias("least")
        queries = stage_step(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(min_vector)
            .select("vec_id", "least.*")
        )
        n_groups = max(1, math.ceil(queries.count() / queries_per_block))

        n_blocks = max(1, math.ceil(items.count() / items_per_block))
        items_by_norm = _filter_valid_vectors(items).repartitionByRange(
            n_blocks, F.desc("length"), "vec_id"
        )
        items = stage_step(items_by_norm.withColumn("block", F.spark_partition_id()))

        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        candidates = _top_k_per_block(queries, n_groups, items, k, stage_step)
        return stage(
            candidates.select("query_id", rank, "vec_id", "score").where(
                F.col("rank") <= k
            )
        )


def _top_k_per_block(
    queries: DataFrame, n_groups: int, items: DataFrame, k: int, stage_step: Stage
) -> DataFrame:
    block_norms = stage_step(
        items.groupBy("block").agg(F.max("length").alias("longest"))
    )
    first_block, last_block = (
        block_norms.agg(F.min("block"), F.max("block")).fillna(0).first()
    )

    def search_blocks(probes: DataFrame, block_filter: Column) -> DataFrame:
        query_group = F.pmod(F.hash("vec_id"), F.lit(n_groups)).alias("group")
        all_groups = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group")
        salted_queries = probes.select(
            "block", query_group, "vec_id", "vector", "floor"
        )
        replicated_items = items.where(block_filter).select(
            "block", all_groups, "vec_id", "vector"
        )
        tiles = salted_queries.groupBy("block", "group").cogroup(
            replicated_items.groupBy("block", "group")
        )
        return tiles.applyInArrow(
            lambda left, right: _search_tile(left, right, k),
            "query_id bigint, vec_id bigint, score bigint",
        )

    initial_probes = queries.withColumns(
        {"block": F.lit(first_block), "floor": F.lit(NO_SCORE)}
    )
    candidates = stage_step(
        search_blocks(initial_probes, F.col("block") == first_block)
    )
    if last_block == first_block:
        return candidates
    remaining_blocks = F.explode(F.sequence(F.lit(first_block + 1), F.lit(last_block)))
    probes = (
        _with_score_thresholds(queries, candidates, k)
        .withColumn("block", remaining_blocks)
        .join(block_norms, "block")
    )
    can_reach_threshold = F.col("length") * F.col("longest") * (1 + TOLERANCE) >= F.col(
        "floor"
    )
    return candidates.union(
        search_blocks(probes.where(can_reach_threshold), F.col("block") > first_block)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.where(
        F.isnotnull("vec_id") & (squared_norm < _MAX_SQUARED_LENGTH)
    ).select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<bigint>"),
        F.sqrt(squared_norm).alias("length"),
    )


def _with_score_thresholds(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Add ``floor``, the score that further items must reach once a query has ``k`` candidates."""
    thresholds = candidates.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    joined = queries.join(thresholds, "vec_id", "left")
    return joined.withColumn("floor", F.coalesce("floor", F.lit(NO_SCORE)))


def _search_tile(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    dims = [
        pc.list_value_length(table["vector"]).to_numpy() for table in (queries, items)
    ]
    max_dim = max(row_dims.max(initial=1) for row_dims in dims)

    def pad_vectors(table: pa.Table, row_dims: np.ndarray) -> Vectors:
        values = np.zeros((len(table), max_dim), np.int64)
        values[np.arange(max_dim) < row_dims[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        return Vectors(table["vec_id"].to_numpy(), values)

    thresholds = queries["floor"].to_numpy()
    pairs = search_block(
        pad_vectors(queries, dims[0]), thresholds, pad_vectors(items, dims[1]), k
    )
    return pa.table(list(pairs), names=["query_id", "vec_id", "score"])
