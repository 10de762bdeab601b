"""Skew-tolerant group operations that stay parallel when one key has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxintake.storage import stage

# Number of buckets that a large group is split into.
NUM_SALT_BUCKETS = 1024

# A group with more rows than this is too large to collect in a single task.
HOT_KEY_THRESHOLD = 100_000


def with_group_aggregates(
    df: DataFrame,
    key_cols: Sequence[str],
    aggregates: Sequence[Column],
    split_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task.

    Rows are salted by ``split_by``, and each group's aggregates are replicated only to the salts
    that it uses, so small groups incur no overhead. Groups that have a null key or fail
    ``having`` are dropped. ``df`` is read twice, so it should be staged or cheap to recompute.
    """
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(split_by), F.lit(NUM_SALT_BUCKETS))
    )
    groups = salted_df.groupBy(*key_cols).agg(
        *aggregates, F.collect_set("salt").alias("salt")
    )
    if having is not None:
        groups = groups.where(having)
    return salted_df.join(
        groups.withColumn("salt", F.explode("salt")), [*key_cols, "salt"]
    ).drop("salt")


def concat_in_order(
    df: DataFrame,
    key_cols: Sequence[str],
    text: str,
    order_cols: Sequence[str],
    separator: str,
    hot_size: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Concatenate ``text`` per group, sorted by ``order_cols``, and count the rows as ``n_texts``.

    Hot keys are split into spans that are concatenated in parallel; see
    :func:`with_quantile_spans`. The final aggregation merges only a bounded number of spans.
    """

    def concat_sorted_by(*columns: str) -> Column:
        sorted_structs = F.sort_array(F.collect_list(F.struct(*columns, text)))
        return F.array_join(sorted_structs[text], separator).alias(text)

    spans = with_quantile_spans(df, key_cols, order_cols[0], hot_size).groupBy(
        *key_cols, "span"
    )
    partial_df = spans.agg(F.count("*").alias("n"), concat_sorted_by(*order_cols))
    return partial_df.groupBy(*key_cols).agg(
        F.sum("n").alias("n_texts"), concat_sorted_by("span")
    )


def with_quantile_spans(
    df: DataFrame, key_cols: Sequence[str], order_col: str, hot_size: int
) -> DataFrame:
    """Add ``span``, a range bucket that evenly splits each group of more than ``hot_size`` rows.

    ``span`` increases with ``order_col``. Boundaries are per-group quantiles, so clustered values
    are split too. ``df`` is read several times, so it should be staged or cheap to recompute.
    """
    hot_keys = df.groupBy(*key_cols).count().where(F.col("count") > hot_size)
    if hot_keys.isEmpty():
        return df.withColumn("span", F.lit(0))
    quantiles = F.percentile_approx(
        order_col, [i / NUM_SALT_BUCKETS for i in range(1, NUM_SALT_BUCKETS)]
    )
    bounds = (
        df.join(stage(hot_keys), list(key_cols), "semi")
        .groupBy(*key_cols)
        .agg(quantiles.alias("cuts"))
    )
    span = F.array_size(F.filter("cuts", lambda bound: bound < F.col(order_col)))
    return (
        df.join(stage(bounds), list(key_cols), "left")
        .withColumn("span", span)
        .drop("cuts")
    )


def with_rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Rank all rows by ``count_col`` in descending order; ties share a rank.

    Only the distinct counts are sorted and broadcast. Counts that sum to N have at most
    sqrt(2 N) distinct values: under 1.5 million for a trillion. ``df`` is read twice.
    """
    preceding_window = Window.orderBy(F.desc(count_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tie_counts = df.groupBy(count_col).agg(F.count("*").alias("n_tied"))
    rank = F.coalesce(F.sum("n_tied").over(preceding_window), F.lit(0)) + 1
    ranks = F.broadcast(tie_counts.select(count_col, rank.alias(rank_col)))
    return df.join(ranks, count_col).select(*df.columns, rank_col)
