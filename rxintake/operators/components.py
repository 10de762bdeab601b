"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The number of edges never grows, and each iteration halves the length of a chain.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.operators.skew import with_group_aggregates
from rxintake.storage import join_path, scratch_folder, stage


def connected_components(
    edges: DataFrame,
    src_col: str,
    dst_col: str,
    materialize: Callable[[DataFrame], DataFrame] = stage,
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``materialize`` writes the result, after which the intermediate tables are deleted.
    """
    current_edges = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    with scratch_folder(edges.sparkSession, "components") as scratch_dir:
        for iteration in count():
            current_edges = stage(
                current_edges.distinct(), join_path(scratch_dir, f"pass-{iteration}")
            )
            if _is_star_forest(current_edges):
                return materialize(current_edges.withColumnRenamed("other", "root"))
            large_star_edges = stage(
                _large_star(current_edges),
                join_path(scratch_dir, f"pass-{iteration}-large"),
            )
            current_edges = _small_star(large_star_edges)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(F.inline(F.array(F.struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, ["node"], [F.min("other").alias("least")], split_by="other"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("least", "node").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_src = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges).select(
        new_src.alias("node"), F.col("least").alias("other")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    not_converged = F.bool_or(F.col("other") < F.col("node")) & (F.count("*") > 1)
    return (
        edges_by_node.agg(not_converged.alias("unsettled")).where("unsettled").isEmpty()
    )
