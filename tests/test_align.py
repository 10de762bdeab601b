"""Tests for aligning DataFrames with different nested schemas to a common schema."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from rxintake.operators.align import TypedColumn, common_type, conform, union_aligned
from tests.comparison import assert_rows, get_physical_plan


def _struct_types(field_types):
    fields_strategy = st.dictionaries(
        st.sampled_from(["a", "b", "x:y", "_VALUE"]), field_types, min_size=1
    )
    return fields_strategy.map(
        lambda fields: StructType([StructField(*pair) for pair in fields.items()])
    )


_LEAF_TYPES = st.sampled_from(
    [StringType(), IntegerType(), LongType(), DoubleType(), BooleanType()]
)
TYPES = st.recursive(
    _LEAF_TYPES | _LEAF_TYPES.map(ArrayType),
    lambda field_types: _struct_types(field_types)
    | _struct_types(field_types).map(ArrayType),
    max_leaves=8,
)


@given(TYPES, TYPES)
def test_common_type_is_commutative_and_supertype_of_both(left, right):
    merged_type = common_type(left, right)
    assert merged_type == common_type(right, left)
    assert (
        merged_type == common_type(merged_type, left) == common_type(merged_type, right)
    )


def test_aligns_structs_with_arrays_at_every_depth(spark):
    array_df = spark.createDataFrame(
        [([((1,),), (None,), None],), (None,)], "item array<struct<part struct<a int>>>"
    )
    struct_df = spark.createDataFrame(
        [(([("x",), ("y",)], True),), (None,)],
        "item struct<part array<struct<b string>>, flag boolean>",
    )
    expected = [
        (
            [
                {"flag": None, "part": [{"a": 1, "b": None}]},
                {"flag": None, "part": None},
                None,
            ],
        ),
        ([{"flag": True, "part": [{"a": None, "b": "x"}, {"a": None, "b": "y"}]}],),
        (None,),
        (None,),
    ]
    assert_rows(union_aligned(array_df, struct_df), expected)
    assert (
        union_aligned(struct_df, array_df).dtypes
        == union_aligned(array_df, struct_df).dtypes
    )


def test_union_of_large_bigint_and_double_preserves_precision(spark):
    bigint_df = spark.createDataFrame([(2**53 + 1,)], "n bigint")
    union_df = union_aligned(bigint_df, spark.createDataFrame([(0.1,)], "n double"))
    assert_rows(union_df, [("9007199254740993",), ("0.1",)])


def test_preserves_values_with_conflicting_leaf_types(spark):
    left = spark.createDataFrame([(7, 1, 2.5)], "code int, n int, price double")
    right = spark.createDataFrame(
        [("007", 0.5, (3.0, "EUR"))],
        "code string, n double, price struct<_VALUE double, _currency string>",
    )
    assert_rows(
        union_aligned(left, right),
        [
            ("7", 1.0, {"_VALUE": 2.5, "_currency": None}),
            ("007", 0.5, {"_VALUE": 3.0, "_currency": "EUR"}),
        ],
    )


def test_preserves_special_characters_in_names_and_avoids_shuffle(spark):
    left = spark.createDataFrame([((1,),)], "`a.b` struct<`c``d` int>")
    right = spark.createDataFrame(
        [((2,), "x")], "`a.b` struct<`e:f` int>, `g h` string"
    )
    union_df = union_aligned(left, right)
    assert_rows(
        union_df, [({"c`d": 1, "e:f": None}, None), ({"c`d": None, "e:f": 2}, "x")]
    )
    assert "Exchange" not in get_physical_plan(union_df)
    assert conform(union_df, union_df.schema) is union_df


def test_typed_column_reports_whether_nested_fields_exist(spark):
    df = spark.createDataFrame(
        [], "event struct<id string, items array<struct<n int>>>"
    )
    event = TypedColumn.of(df, "event")
    assert event.child("ID").exists
    assert not event.at("metaDataList.metaData").exists
    with pytest.raises(ValueError, match="not a list"):
        event.at("items.n")
