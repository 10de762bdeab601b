"""Queries that reshape and profile the nested tables staged by older loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from rxintake.functions.compounds import get_compounds
from rxintake.functions.lists import flatten_non_null, size_or_zero, first_or_null
from rxintake.names import quoted
from rxintake.operators import unfold
from rxintake.operators.align import union_aligned
from rxintake.operators.dispense import dispensations
from rxintake.operators.profile import find_missing_paths, profile_paths
from rxintake.sources.tables import read_table
from rxintake.storage import join_path, new_folder_path, stage


def explode_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``staged_messages`` to one row per product, whether inferred as an array or not."""
    return dispensations(read_table(spark, data_dir, "staged_messages")).select(
        "operation",
        "patient",
        "messageID",
        "sessionID",
        "nihiiPharmacyNumber",
        "dispensationGUID",
        "product.cnk",
        "product.dispensation.numberOfUnits",
        "dispensedWithPrescription",
        F.col("hcparty.name").alias("hcparty_name"),
        "product.lotNumber",
    )


def flatten_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``staged_rx`` into columns named by path, replacing arrays with their sizes."""
    return _with_array_sizes(unfold.flatten(read_table(spark, data_dir, "staged_rx")))


def leaf_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten ``staged_rx`` products using leaf field names, replacing arrays with their sizes."""
    rows = read_table(spark, data_dir, "staged_rx")
    products = rows.select("messageid", "sessionid", "dispensationguid", "product")
    return _with_array_sizes(unfold.unfold(products, omit={"product_dispensationGUID"}))


def wrap_repeatables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap the repeatable prescriber fields of ``staged_rx`` in arrays, then explode them."""
    keys = ["messageid", "dispensationguid"]
    rows = read_table(spark, data_dir, "staged_rx").select(*keys, "hcparty")
    flattened = unfold.flatten(unfold.wrap_repeatables(unfold.drop_namespaced(rows)))
    named_arrays = [
        F.struct(
            F.lit(field.name),
            _format_elements(F.col(field.name), field.dataType.elementType),
        )
        for field in flattened.schema
        if isinstance(field.dataType, ArrayType)
    ]
    return (
        flattened.select(
            *keys, F.inline(F.array(*named_arrays)).alias("path", "contents")
        )
        .select("*", F.posexplode("contents").alias("place", "content"))
        .select(*keys, "path", (F.col("place") + 1).alias("position"), "content")
    )


def drop_namespaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two staged tables without their namespaced fields and profile the remaining fields."""
    folder = new_folder_path(spark, "cleaned")
    cleaned = {
        name: stage(unfold.drop_namespaced(rows), join_path(folder, f"{name}.parquet"))
        for name, rows in _read_staged_tables(
            spark, data_dir, "staged_messages", "staged_rx"
        ).items()
    }
    return profile_paths(cleaned).select("table_name", "path", "n_present")


def path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every path in the three staged tables: its type and how often it is populated."""
    tables = _read_staged_tables(
        spark, data_dir, "staged_messages", "staged_rx", "staged_otc"
    )
    return profile_paths(tables).drop("n_rows")


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the paths that ``staged_rx`` and ``staged_otc`` are each missing for a union."""
    rx, otc = _read_staged_tables(spark, data_dir, "staged_rx", "staged_otc").values()
    missing_from_rx = find_missing_paths(rx, otc).select(
        F.lit("staged_rx").alias("lacking_table"), "*"
    )
    return missing_from_rx.union(
        find_missing_paths(otc, rx).select(F.lit("staged_otc"), "*")
    )


def align_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schema-aligned union of ``staged_rx`` and ``staged_otc`` and return its rows."""
    rx, otc = _read_staged_tables(spark, data_dir, "staged_rx", "staged_otc").values()
    flag_col = "dispensedWithPrescription"
    unioned = union_aligned(
        rx.withColumn(flag_col, F.lit(True)), otc.withColumn(flag_col, F.lit(False))
    )
    care = F.col("product.pharmaceuticalCare")
    quantity = first_or_null(get_compounds())["quantity"]
    return stage(unioned, new_folder_path(spark, "united")).select(
        flag_col,
        "messageid",
        "sessionid",
        "dispensationguid",
        "product.cnk",
        "product.lotNumber",
        "product.dispensation.numberOfUnits",
        "product.dispensation.reimbursed",
        F.col("hcparty.name").alias("hcparty_name"),
        F.array_size(get_compounds()).alias("n_compounds"),
        F.array_size(care).alias("n_care"),
        F.array_size("metadatalist.metaData").alias("n_metadata"),
        quantity["decimal"].alias("first_decimal"),
        quantity["unit"].alias("first_unit"),
        size_or_zero(flatten_non_null(care["drugRelatedProblem"])).alias("n_problems"),
        first_or_null(first_or_null(care)["drugRelatedProblem"])["code"].alias(
            "first_problem"
        ),
    )


def _read_staged_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def _with_array_sizes(rows: DataFrame) -> DataFrame:
    array_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    ]
    return rows.withColumns({name: F.array_size(quoted(name)) for name in array_cols})


def _format_elements(array_col: Column, kind: DataType) -> Column:
    """Format array elements as strings.

    Structs become ``name=value`` pairs of their non-null fields, sorted by field name.
    """
    if not isinstance(kind, StructType):
        return array_col.cast("array<string>")

    def format_struct(element: Column) -> Column:
        field_values = {
            name: element[name].cast("string") for name in sorted(kind.names)
        }
        pairs = [
            F.concat(F.lit(f"{name}="), value) for name, value in field_values.items()
        ]
        return F.when(element.isNotNull(), F.concat_ws("|", *pairs))

    return F.transform(array_col, format_struct)
