"""Infer a single schema from XML messages, and override its types from an XSD."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from rxintake.functions.constants import lookup_value
from rxintake.message import TEXT_FIELD
from rxintake.operators.align import as_struct, item_type
from rxintake.operators.decode import TEXT
from rxintake.operators.xml_nodes import extract_distinct_nodes

# Codes that look like numbers but must keep their leading zeros.
TEXT_LEAVES = ("cnk",)

MAX_SCHEMA_PATHS = 10_000

# Value types as bit flags, so that the types seen at a path combine with one bitwise OR.
_WHOLE, _FRACTION, _TRUE_OR_FALSE, _OTHER = (1 << bit for bit in range(4))

NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def to_dotted_path(path: Column | str) -> Column:
    """Convert an XML node path to a nested field path: ``a/b/@c`` becomes ``a.b._c``."""
    return F.translate(path, "/@", "._")


def infer_paths(messages: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per XML path in the well-formed messages, excluding namespaced paths.

    A path ``is_array`` if it repeats under any parent, and ``is_struct`` if any occurrence has a
    child or an attribute; a struct with direct text gets an additional ``_VALUE`` leaf.
    ``leaf_type`` is the narrowest type that fits all of a leaf's values. Paths are inferred
    separately for each ``group_cols`` group.
    """
    value = F.col("value")
    type_flags = F.col("forms")
    is_struct = F.col("is_struct")
    type_flag = (
        F.when(value == "", 0)
        .when(value.isin("true", "false"), _TRUE_OR_FALSE)
        .when(~value.rlike(NUMBER_PATTERN), _OTHER)
        .when(~value.rlike(r"\A[+-]?[0-9]{1,18}\z"), _FRACTION)
        .otherwise(_WHOLE)
    )
    summary = (
        extract_distinct_nodes(messages, TEXT, group_cols)
        .groupBy(*group_cols, "path")
        .agg(
            F.bool_or("is_array").alias("is_array"),
            F.bool_or("is_struct").alias("is_struct"),
            F.bit_or(type_flag).alias("forms"),
        )
        .where(~F.col("path").contains(":"))
    )
    value_type = (
        F.when(type_flags == _WHOLE, "bigint")
        .when(type_flags.isin(_FRACTION, _WHOLE | _FRACTION), "double")
        .when(type_flags == _TRUE_OR_FALSE, "boolean")
        .otherwise("string")
    )
    leaf_type = F.when(~is_struct, value_type).alias("leaf_type")
    node = F.struct("path", "is_array", is_struct, leaf_type)
    text_node = F.struct(
        F.concat("path", F.lit(f"/{TEXT_FIELD}")).alias("path"),
        F.lit(False).alias("is_array"),
        F.lit(False).alias("is_struct"),
        value_type.alias("leaf_type"),
    )
    nodes = F.when(is_struct & (type_flags != 0), F.array(node, text_node)).otherwise(
        F.array(node)
    )
    return summary.select(*group_cols, F.inline(nodes))


def override_types(paths: DataFrame, declared_types: Mapping[str, str]) -> DataFrame:
    """Add ``declared_type`` and ``final_type`` to inferred paths, matching on leaf name only."""
    leaf_name = F.substring_index("path", "/", -1)
    declared_type = lookup_value(declared_types, leaf_name)
    final_type = F.coalesce(
        declared_type, F.when(leaf_name.isin(*TEXT_LEAVES), "string"), "leaf_type"
    )
    is_leaf = ~F.col("is_struct")
    return paths.withColumns(
        {
            "declared_type": F.when(is_leaf, declared_type),
            "final_type": F.when(is_leaf, final_type),
        }
    )


def infer_schema(messages: DataFrame, declared_schema: StructType) -> StructType:
    """Infer a schema that parses all messages without losing elements or digits.

    All fields of ``declared_schema`` are kept and supply the structure and type of their paths.
    Undeclared values are strings and undeclared elements are arrays, so that column types stay
    stable across batches.
    """
    paths = infer_paths(messages).limit(MAX_SCHEMA_PATHS + 1).collect()
    if len(paths) > MAX_SCHEMA_PATHS:
        raise ValueError(
            f"the messages hold more than {MAX_SCHEMA_PATHS} distinct paths"
        )
    children: dict[str, dict[str, Row]] = defaultdict(dict)
    for node in sorted(paths, key=lambda node: node.path):
        parent, _, segment = node.path.rpartition("/")
        children[parent][segment.replace("@", "_")] = node

    def merge_inferred_fields(base_struct: StructType, path: str) -> StructType:
        field_types = {field.name: field.dataType for field in base_struct}
        field_types |= {
            name: resolve_type(node, field_types.get(name))
            for name, node in children[path].items()
        }
        return StructType(
            [StructField(name, data_type) for name, data_type in field_types.items()]
        )

    def resolve_type(node: Row, declared_type: DataType | None) -> DataType:
        element_type = (
            StringType() if declared_type is None else item_type(declared_type)
        )
        if isinstance(element_type, StructType) or children[node.path].keys() - {
            TEXT_FIELD
        }:
            element_type = merge_inferred_fields(
                StructType() if declared_type is None else as_struct(element_type),
                node.path,
            )
        is_element = "@" not in node.path and not node.path.endswith(f"/{TEXT_FIELD}")
        is_repeatable = (
            is_element
            if declared_type is None
            else isinstance(declared_type, ArrayType)
        )
        return (
            ArrayType(element_type) if is_repeatable or node.is_array else element_type
        )

    return merge_inferred_fields(declared_schema, "")
