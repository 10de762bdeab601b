"""Tests for operator correctness and partition balance when one key has a third of the rows."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rxintake.execution import session_settings, rebalance_if_skewed, get_task_count
from rxintake.operators import similarity
from rxintake.operators.components import connected_components
from rxintake.operators.dedupe import (
    null_safe_anti_join,
    first_per_key,
    get_latest_per_key,
    prefilter_by_keys,
)
from rxintake.operators.skew import (
    concat_in_order,
    with_group_aggregates,
    with_rank_by_count,
    with_quantile_spans,
)
from tests.comparison import assert_rows, max_partition_fraction, get_physical_plan

N_ROWS = 9000


@pytest.fixture
def hot(spark):
    """Return a skewed DataFrame where every third row has key 0 and all other keys are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(N_ROWS).withColumn("key", key)


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and adaptive query execution, which would mask skew."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


def test_deduplication_uses_partial_aggregation_before_shuffle(hot):
    latest_df = get_latest_per_key(hot, ["key"], ["id"])
    assert "partial_max_by" in get_physical_plan(
        latest_df
    ) and "Window" not in get_physical_plan(latest_df)
    assert_rows(latest_df.where("key < 2"), [(0, N_ROWS - 3), (1, 1)])


def test_key_comparison_is_null_safe(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("", 3)], "key string, n int")
    assert_rows(first_per_key(df, ["key"], ["n"]), [(None, 1), ("", 3)])
    assert_rows(null_safe_anti_join(df, df.where("n = 1"), ["key"]), [("", 3)])


@pytest.mark.usefixtures("plain_shuffles")
def test_group_aggregates_spread_hot_key_across_partitions(hot):
    result = with_group_aggregates(
        hot, ["key"], [F.count("*").alias("n")], split_by="id"
    )
    assert_rows(
        result.groupBy("n").count(), [(N_ROWS // 3, N_ROWS // 3), (1, 2 * N_ROWS // 3)]
    )
    assert max_partition_fraction(result) < 0.2


def test_concatenates_all_hot_key_values_in_order(hot):
    df = hot.withColumn("text", F.col("id").cast("string")).repartition(5)
    result = concat_in_order(df, ["key"], "text", ["id"], ",", hot_size=100)
    expected_text = ",".join(map(str, range(0, N_ROWS, 3)))
    assert_rows(result.where("key < 2"), [(0, N_ROWS // 3, expected_text), (1, 1, "1")])


def test_quantile_spans_split_densely_clustered_values(spark):
    clustered_df = (
        spark.range(N_ROWS)
        .union(spark.range(10**15, 10**15 + 1))
        .withColumn("key", F.lit(0))
    )
    span_sizes = (
        with_quantile_spans(clustered_df, ["key"], "id", hot_size=100)
        .groupBy("span")
        .count()
    )
    assert span_sizes.agg(F.max("count")).first()[0] < N_ROWS / 100


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    key = F.when(F.col("id") > 0, F.col("id").cast("string")).alias("word")
    filtered_df = prefilter_by_keys(
        spark.range(100_000).select(key), spark.range(50).select(key), ["word"]
    )
    retained_keys = {word for (word,) in filtered_df.collect()}
    assert {None, *map(str, range(1, 50))} <= retained_keys and len(retained_keys) < 55


def test_ties_share_a_rank(spark):
    df = spark.createDataFrame(zip("abcd", [5, 9, 5, 1]), "name string, n int")
    ranked_df = with_rank_by_count(df, "n", "rank")
    assert_rows(ranked_df, [("b", 9, 1), ("a", 5, 2), ("c", 5, 2), ("d", 1, 4)])


def test_large_scan_is_rebalanced_only_when_skewed(spark, tmp_path):
    path = str(tmp_path)
    cores = spark.sparkContext.defaultParallelism
    spark.range(0, 300 * cores, 1, 5 * cores).write.mode("append").parquet(path)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert "Exchange" not in get_physical_plan(
            rebalance_if_skewed(spark.read.parquet(path))
        )
        oversized_df = spark.range(0, 9000 * cores, 1, 1).select(
            F.lit(1).cast("bigint").alias("id")
        )
        oversized_df.write.mode("append").parquet(path)
        assert (
            max_partition_fraction(rebalance_if_skewed(spark.read.parquet(path)))
            < 1.1 / cores
        )


def test_task_count_is_multiple_of_core_count(spark):
    cores = spark.sparkContext.defaultParallelism
    single_partition_df, extra_partition_df, many_partitions_df = (
        spark.range(0, 999, 1, n) for n in (1, cores + 1, 5 * cores + 1)
    )
    assert get_task_count(single_partition_df) == cores
    assert (
        get_task_count(extra_partition_df) % cores
        == get_task_count(many_partitions_df) % cores
        == 0
    )
    assert get_task_count(many_partitions_df) > 5 * cores


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(1).sample(range(100), 100)
    star_edges = [(500, leaf) for leaf in range(200, 400)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *star_edges,
        *star_edges[:5],
        (900, 900),
    ]
    roots = connected_components(spark.createDataFrame(edges, "a int, b int"), "a", "b")
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 200) for n in [*range(201, 400), 500]
    ]
    assert_rows(roots, expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(3, 5), Fraction(1)])
def test_similarity_join_finds_all_pairs_meeting_jaccard_threshold(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "BUNDLE_SIZE", 3)
    monkeypatch.setattr(similarity, "BLOCK_SIZE", 4)
    rng = random.Random(2)
    sets = {n: {0, *rng.sample(range(16), rng.randint(0, 11))} for n in range(200)}
    df = spark.createDataFrame(
        [(n, list(s)) for n, s in sets.items()], "n int, set array<int>"
    )
    pair_counts = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert_rows(
        similarity.find_similar_pairs(df, "n", "set", threshold),
        [
            (a, b, overlap, overlap / union)
            for a, b, overlap, union in pair_counts
            if overlap >= threshold * union
        ],
    )
