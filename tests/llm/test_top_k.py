"""Tests for exact top-k inner product search."""

import duckdb
import numpy as np
import pytest

from rxintake.llm import norm_buckets, sql
from rxintake.llm.norm_buckets import NO_SCORE, Vectors, search_block
from rxintake.llm.queries import nearest_embeddings
from rxintake.llm.top_k import quantize, top_k_products
from tests.comparison import assert_rows
from tests.llm import brute_force
from tests.llm.corpora import with_colliding_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def _generate_vectors(kind, n):
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(n, 3))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    vectors_by_kind = {
        "one length": 1000 * directions,
        "many lengths": 30 * directions * rng.lognormal(0, 1.5, (n, 1)),
        "ties": rng.integers(-1, 2, (n, 3)),
        "huge": 2**30 + rng.integers(0, 3, (n, 3)),
    }
    return vectors_by_kind[kind].astype(np.int64)


@pytest.mark.parametrize("kind", ["one length", "many lengths", "ties", "huge"])
@pytest.mark.parametrize("sign", [1, -1])
def test_pruned_search_matches_brute_force(monkeypatch, kind, sign):
    monkeypatch.setattr(norm_buckets, "_BUCKET_SIZE", 64)
    values = _generate_vectors(kind, 2000)
    ids = np.random.default_rng(1).permutation(2000)
    queries = Vectors(ids[:25], sign * values[:25])
    actual = search_block(queries, np.full(25, NO_SCORE), Vectors(ids, values), 3)
    items = list(zip(ids.tolist(), values.tolist()))
    expected = brute_force.top_k_dot_products(
        zip(ids.tolist(), queries.values.tolist()), items, 3
    )
    assert sorted(zip(*actual)) == sorted(
        (query, item, score) for query, _, item, score in expected
    )


@pytest.mark.parametrize("kind", ["one length", "many lengths"])
def test_local_thresholds_skip_most_dot_products(monkeypatch, kind):
    monkeypatch.setattr(norm_buckets, "_BUCKET_SIZE", 200)
    dense_query_counts = []
    original_prune = norm_buckets._Bucket._prune_by_length

    def prune_spy(bucket, queries, *args):
        dense_query_counts.append(len(queries))
        return original_prune(bucket, queries, *args)

    monkeypatch.setattr(norm_buckets._Bucket, "_prune_by_length", prune_spy)
    items = Vectors(np.arange(10_000), _generate_vectors(kind, 10_000))
    search_block(items[:40], np.full(40, NO_SCORE), items, 3)
    assert sum(dense_query_counts) < 0.1 * 40 * 50


def test_query_matches_reference_sql(spark, sample_dir):
    result = nearest_embeddings(spark, sample_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/embeddings.parquet").create_view("embeddings")
        expected = conn.sql(sql.NEAREST_EMBEDDINGS)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_matches_brute_force_with_multiple_blocks_and_skew(spark):
    rows = list(
        enumerate(
            _generate_vectors("many lengths", 400).tolist() + [[90, 90, 90]] * 200
        )
    )
    items = with_colliding_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result = top_k_products(
        items.where("vec_id % 10 = 0"), items, 5, 50, queries_per_block=25
    )
    assert_rows(result, brute_force.top_k_dot_products(rows[::10], rows, 5))


def test_ignores_invalid_rows_and_returns_all_items_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, 0, *[1] * 3000])]
    invalid_rows = [(None, [9]), (5, None), (6, [1, None]), (7, [2**40])]
    items = spark.createDataFrame(valid_rows + invalid_rows, VECTOR_SCHEMA)
    expected = brute_force.top_k_dot_products(dict(valid_rows).items(), valid_rows, 9)
    assert_rows(top_k_products(items, items, 9, items_per_block=2), expected)
    assert_rows(top_k_products(items, items.limit(0), 9), [])
    assert_rows(top_k_products(items.limit(0), items, 9), [])


def test_quantize_floors_and_nulls_non_finite_or_out_of_range_values(spark):
    values = [0.999, -0.001, float("nan"), float("inf"), -float("inf"), 1e30, None]
    df = spark.createDataFrame([(values,)], "embedding array<float>")
    assert df.select(quantize("embedding", 256)).first()[0] == [255, -1, *[None] * 5]
