"""Tests that reshaping preserves all values in DataFrames with random schemas and rows."""

from collections import Counter
from itertools import count
from random import Random

import pytest
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rxintake.operators.align import union_aligned
from rxintake.operators.profile import profile_leaves
from rxintake.operators.unfold import drop_namespaced, flatten, unfold
from rxintake.storage import stage

FIELD_NAMES = ["a", "b", "a_b", "_a", "_VALUE", "x:y", "p.q", "max-Patient"]
LEAF_TYPES = {
    StringType(): str,
    IntegerType(): int,
    LongType(): int,
    DoubleType(): float,
}


def _create_random_df(spark, seed):
    """Create a random DataFrame with a unique integer per leaf, to expose lost or duplicated values."""
    rng = Random(seed)
    unique_ints = count(seed * 100_000)

    def generate_struct_type(depth):
        names = rng.sample(FIELD_NAMES, rng.randint(1 + depth, 3 + depth))
        return StructType(
            [StructField(name, generate_data_type(depth)) for name in names]
        )

    def generate_data_type(depth):
        base_type = (
            generate_struct_type(depth - 1)
            if depth and rng.random() < 0.6
            else rng.choice(list(LEAF_TYPES))
        )
        return ArrayType(base_type) if rng.random() < 0.4 else base_type

    def generate_value(data_type):
        if rng.random() < 0.2:
            return None
        if isinstance(data_type, ArrayType):
            return [
                generate_value(data_type.elementType) for _ in range(rng.randint(0, 2))
            ]
        return (
            generate_record(data_type)
            if isinstance(data_type, StructType)
            else LEAF_TYPES[data_type](next(unique_ints))
        )

    def generate_record(schema):
        return tuple(generate_value(field.dataType) for field in schema)

    schema = generate_struct_type(depth=2)
    return spark.createDataFrame([generate_record(schema) for _ in range(10)], schema)


def _count_leaf_values(df, namespaced=True):
    def collect_leaves(node):
        if isinstance(node, dict):
            node = [node[name] for name in node if namespaced or ":" not in name]
        if isinstance(node, list):
            return [leaf for child in node for leaf in collect_leaves(child)]
        return [] if node is None else [float(node)]

    return Counter(collect_leaves([row.asDict(recursive=True) for row in df.collect()]))


@pytest.mark.parametrize("seed", range(4))
def test_staged_union_preserves_all_values_from_both_inputs(spark, seed):
    left = _create_random_df(spark, 2 * seed)
    right = _create_random_df(spark, 2 * seed + 1)
    assert _count_leaf_values(stage(union_aligned(left, right))) == _count_leaf_values(
        left
    ) + _count_leaf_values(right)


@pytest.mark.parametrize("seed", range(4))
def test_unfold_drops_only_namespaced_values(spark, seed):
    df = stage(_create_random_df(spark, seed))
    expected = _count_leaf_values(df, namespaced=False)
    cleaned_df = drop_namespaced(df)
    for flat_df in (flatten(cleaned_df), stage(unfold(df, repeatable=()))):
        assert not any(
            isinstance(field.dataType, StructType) for field in flat_df.schema
        )
        assert _count_leaf_values(flat_df) == expected
    assert (
        sum(leaf.n_values for leaf in profile_leaves(cleaned_df).collect())
        == expected.total()
    )
