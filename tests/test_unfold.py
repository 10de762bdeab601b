"""Flattening, renaming, array wrapping and profiling of nested DataFrames."""

from pyspark.sql import functions as F

from rxintake.functions.compounds import plain_number
from rxintake.operators.dispense import dispensations
from rxintake.operators.profile import find_missing_paths, profile_paths
from rxintake.operators.unfold import drop_namespaced, flatten, unfold, wrap_repeatables
from tests.comparison import assert_rows


def test_flatten_names_columns_by_path_and_preserves_arrays(spark):
    df = spark.createDataFrame(
        [(1, ((" x ", "y"), [(2,)], "gone"), 3), (4, None, None)],
        "z int, a struct<b struct<_VALUE string, c string>, List array<struct<n int>>,"
        " `_p:q` string>, a_b_c int",
    )
    flat_df = flatten(df)
    assert flat_df.columns == ["a_List", "a_b__VALUE", "a_b_c", "a_b_c_", "z"]
    assert_rows(flat_df, [([{"n": 2}], " x ", "y", 3, 1), (None, None, None, None, 4)])


def test_unfold_keeps_full_paths_only_for_colliding_leaf_names(spark):
    df = spark.createDataFrame(
        [],
        "id int, my_key int, p struct<ID int, key int, a struct<text string, _unit string>,"
        " b struct<Text string>, hollow struct<`x:y` int>>",
    )
    columns = unfold(df, omit={"p_key"}).columns
    assert columns == ["id", "my_key", "p_ID", "unit", "p_a_text", "p_b_Text"]


def test_wraps_repeatable_fields_in_arrays_and_preserves_nulls(spark):
    df = spark.createDataFrame(
        [(("Ann", ("Gent",), ["gp"], "n"),), ((None, None, None, None),), (None,)],
        "hcparty struct<name string, address struct<city string>, type array<string>, note string>",
    )
    expected = {
        "name": [{"name": "Ann"}],
        "address": [{"city": "Gent"}],
        "type": ["gp"],
        "note": "n",
    }
    assert_rows(
        wrap_repeatables(df), [(expected,), (dict.fromkeys(expected),), (None,)]
    )


def test_drops_namespaced_fields_from_nested_arrays(spark):
    df = spark.createDataFrame(
        [(1, [[(2, 3), None], None, []])],
        "`a:b` int, deep array<array<struct<`c:d` int, e int>>>",
    )
    assert_rows(drop_namespaced(df), [([[{"e": 3}, None], None, []],)])


def test_message_explodes_consistently_across_inferred_schemas(spark):
    def explode_event(event_fields, event):
        event_folder_ddl = (
            f"eventFolder struct<events struct<event struct<{event_fields}>>>"
        )
        parsed = ((((event,),),),)
        df = spark.createDataFrame(
            [(parsed,)], f"parsed struct<unsigned struct<{event_folder_ddl}>>"
        )
        return dispensations(df).select("position", "dispensationGUID")

    product_type = "struct<dispensationGUID string>"
    parent_field = "dispensedForSamePrescription"
    assert_rows(
        explode_event(f"{parent_field} struct<product {product_type}>", ((("g",),),)),
        [(1, "g")],
    )
    array_ddl = f"{parent_field} array<struct<product array<{product_type}>>>"
    assert_rows(explode_event(array_ddl, ([(None,), ([None, ("g",)],)],)), [(1, "g")])
    assert_rows(
        explode_event(f"{parent_field} struct<product {product_type}>", (None,)), []
    )
    assert_rows(explode_event("id string", ("S1",)), [])


def test_profile_counts_fields_in_arrays_and_includes_empty_dataframes(spark):
    schema = "items array<struct<tags array<int>>>"
    df = spark.createDataFrame(
        [([([1, 2, 3],), (None,), None],), ([],), (None,)], schema
    )
    profile_df = profile_paths({"full": df, "empty": df.where("false")})
    assert_rows(
        profile_df.select("table_name", "path", "n_present", "max_length"),
        [
            ("full", ".items", 2, 3),
            ("full", ".items.tags", 1, 3),
            ("empty", ".items", 0, None),
            ("empty", ".items.tags", 0, None),
        ],
    )


def test_leaf_type_change_conflicts_and_identical_schemas_have_no_missing_paths(spark):
    int_df = spark.createDataFrame([((1,),)], "p struct<code int>")
    string_df = spark.createDataFrame([(("1",),), (("2",),)], "p struct<code string>")
    assert_rows(
        find_missing_paths(int_df, string_df), [(".p.code", "string", "conflict", 2)]
    )
    assert_rows(find_missing_paths(int_df, int_df), [])


def test_fingerprint_quantities_keep_full_precision(spark):
    formatted_cols = [
        plain_number(F.lit(number)) for number in (100.0, 0.1 + 0.2, 1e-20)
    ]
    assert_rows(
        spark.range(1).select(*formatted_cols),
        [("100.0", str(0.1 + 0.2), f"{1e-20:.20f}")],
    )
