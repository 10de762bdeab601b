"""Exact Jaccard similarity self-join that uses prefix filtering to avoid comparing all pairs.

Tokens are sorted by ascending frequency. Two sets that share o tokens also share k of their
first ``size - o + k`` tokens (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). Sets
are therefore joined on a signature of k rare tokens, and a token that appears in a third of all
sets generates no candidate pairs by itself. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from math import ceil, comb, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.execution import collect_distinct_values, create_literal_df
from rxintake.operators.skew import with_group_aggregates
from rxintake.storage import stage

# Use the longest signatures for which a set has at most this many of any one length.
SIGNATURE_BUDGET = 64

# Names with identical token sets are processed together, in groups (bundles) of about this size.
BUNDLE_SIZE = 128

# Groups that share a frequent signature are compared in blocks of about this many per join side.
BLOCK_SIZE = 512

# Target number of name pairs generated per task.
PAIRS_PER_TASK = 4_000_000


def find_similar_pairs(
    df: DataFrame, name: str, tokens_col: str, threshold: Fraction
) -> DataFrame:
    """Return all pairs ``name_a < name_b`` with a Jaccard ``similarity`` of at least ``threshold``.

    ``df`` must have one row per name, with an array of distinct tokens. It is read several times.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    token_sets = df.select(
        F.col(name).alias("name"), F.sort_array(tokens_col).alias("tokens")
    )
    groups = stage(_sort_tokens_by_frequency(stage(_group_identical_sets(token_sets))))
    intra_group_matches = groups.where(F.size("names") > 1).select(
        F.col("names").alias("names_a"),
        F.col("names").alias("names_b"),
        F.size("tokens").alias("n_shared"),
        F.size("tokens").alias("n_either"),
    )
    matches = stage(
        _find_similar_groups(groups, threshold).unionByName(intra_group_matches)
    )

    # Each pair of groups expands to many name pairs, so repartition before exploding.
    n_pairs = matches.agg(F.sum(F.size("names_a") * F.size("names_b"))).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = matches.repartition(
        max(parallelism, ceil(n_pairs / PAIRS_PER_TASK))
    )
    pairs = (
        repartitioned_df.withColumn(
            "one_bundle", F.col("names_a")[0] == F.col("names_b")[0]
        )
        .withColumn("a", F.explode("names_a"))
        .withColumn("b", F.explode("names_b"))
        .where(~F.col("one_bundle") | (F.col("a") < F.col("b")))
    )
    return pairs.select(
        F.least("a", "b").alias(f"{name}_a"),
        F.greatest("a", "b").alias(f"{name}_b"),
        "n_shared",
        (F.col("n_shared") / F.col("n_either")).alias("similarity"),
    )


def _group_identical_sets(token_sets: DataFrame) -> DataFrame:
    """Return one row per group of names with identical sets; ``bundle`` is its smallest name."""
    n_groups = F.ceil(F.count("*") / BUNDLE_SIZE).alias("n_bundles")
    counted_df = with_group_aggregates(
        token_sets, ["tokens"], [n_groups], split_by="name"
    )
    grouped = counted_df.groupBy(
        "tokens", F.pmod(F.hash("name"), "n_bundles").alias("number")
    )
    names = F.sort_array(F.collect_list("name"))
    return grouped.agg(F.min("name").alias("bundle"), names.alias("names")).drop(
        "number"
    )


def _sort_tokens_by_frequency(groups: DataFrame) -> DataFrame:
    tokens = groups.select("bundle", F.explode("tokens").alias("token"))
    token_counts = with_group_aggregates(
        tokens, ["token"], [F.count("*").alias("n_uses")], split_by="bundle"
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("n_uses", "token")))["token"]
    reordered_df = token_counts.groupBy("bundle").agg(sorted_tokens.alias("tokens"))
    return reordered_df.join(groups.select("bundle", "names"), "bundle")


def _find_similar_groups(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each similar pair of distinct groups once. Side ``a`` has the smaller set."""
    signatures = stage(_find_shared_signatures(groups, threshold))
    hashed_block = F.pmod(F.hash("bundle"), "n_blocks")
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))

    def build_join_side(
        df: DataFrame, suffix: str, row_block: Column, col_block: Column
    ) -> DataFrame:
        fields = [
            F.col(name).alias(f"{name}_{suffix}")
            for name in ("bundle", "tokens", "names")
        ]
        return df.select(
            "signature", row_block.alias("row"), col_block.alias("column"), *fields
        )

    smaller_sets = build_join_side(
        signatures.where("as_smaller"), "a", hashed_block, all_blocks
    )
    larger_sets = build_join_side(signatures, "b", all_blocks, hashed_block)
    size_a = F.size("tokens_a")
    size_b = F.size("tokens_b")
    is_ordered = (size_a < size_b) | (
        (size_a == size_b) & (F.col("bundle_a") < F.col("bundle_b"))
    )
    intersection = F.array_intersect("tokens_a", "tokens_b")
    overlap = F.size(intersection)
    union_size = size_a + size_b - F.size(intersection)
    return (
        smaller_sets.join(larger_sets, ["signature", "row", "column"])
        .where(is_ordered)
        .where(F.slice(intersection, 1, F.size("signature")) == F.col("signature"))
        .where(overlap * threshold.denominator >= union_size * threshold.numerator)
        .select(
            "names_a",
            "names_b",
            overlap.alias("n_shared"),
            union_size.alias("n_either"),
        )
    )


def _find_shared_signatures(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per group and signature, for signatures shared with another group."""
    sizes = collect_distinct_values(groups, F.size("tokens"))
    positions = create_literal_df(
        groups.sparkSession,
        [
            record
            for size in sizes
            for record in _iter_signature_positions(size, threshold)
        ],
        "size int, places array<int>, as_smaller boolean",
    )
    signature = F.transform("places", lambda position: F.get("tokens", position))
    # Staging gives Spark the size of the positions table, so it is broadcast only if it is small.
    signatures = groups.join(
        stage(positions), F.size("tokens") == F.col("size")
    ).select("bundle", "tokens", "names", "as_smaller", signature.alias("signature"))
    aggregates = [
        F.count("*").alias("n_bundles"),
        F.bool_or("as_smaller").alias("has_smaller"),
    ]
    can_pair = (F.col("n_bundles") > 1) & F.col("has_smaller")
    shared_df = with_group_aggregates(
        signatures, ["signature"], aggregates, split_by="bundle", having=can_pair
    )
    return shared_df.withColumn(
        "n_blocks", F.ceil(F.col("n_bundles") / BLOCK_SIZE).cast("int")
    )


def _iter_signature_positions(size: int, threshold: Fraction) -> Iterator[dict]:
    """Yield the token positions of each signature for a set of the given size.

    The smaller set in a pair determines the signature length. When a set is the smaller one, it
    needs only the signatures flagged ``as_smaller``.
    """
    min_overlaps: dict[int, int] = {}
    for other_size in range(size, ceil(threshold * size) - 1, -1):
        min_overlaps[_signature_length(other_size, threshold)] = _min_overlap(
            other_size, size, threshold
        )
    length_as_smaller = _signature_length(size, threshold)
    prefix_length = size - _min_overlap(size, size, threshold) + length_as_smaller
    for length, overlap in min_overlaps.items():
        for positions in combinations(range(size - overlap + length), length):
            as_smaller = length == length_as_smaller and positions[-1] < prefix_length
            yield {"size": size, "places": positions, "as_smaller": as_smaller}


def _min_overlap(size_a: int, size_b: int, threshold: Fraction) -> int:
    """Return the minimum number of tokens sets of these sizes must share to meet the threshold."""
    return ceil(threshold * (size_a + size_b) / (1 + threshold))


def _signature_length(smaller_size: int, threshold: Fraction) -> int:
    max_unshared = floor(smaller_size / threshold) - smaller_size
    length = 1
    max_length = _min_overlap(smaller_size, smaller_size, threshold)
    while (
        length < max_length
        and comb(max_unshared + length + 1, length + 1) <= SIGNATURE_BUDGET
    ):
        length += 1
    return length
