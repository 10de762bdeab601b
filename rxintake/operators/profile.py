"""Single-pass data profiling for nested DataFrames of any schema."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, MapType, StructType

from rxintake.functions.constants import lookup_value, struct_array_literal
from rxintake.functions.lists import flatten_non_null, array_or_empty
from rxintake.names import ORIGIN, quoted

_LABEL_COLUMNS = "path string, parent string, level int, kind string"


class _Field(NamedTuple):
    """A field at any depth. Inside an array, ``column`` holds one value per enclosing element."""

    steps: tuple[str, ...]
    kind: DataType
    column: Column
    in_list: bool
    origin: str

    @property
    def path(self) -> str:
        return "".join(f".{part}" for part in self.steps)

    @property
    def kind_name(self) -> str:
        is_nested = isinstance(self.kind, (StructType, ArrayType, MapType))
        return self.kind.typeName() if is_nested else self.kind.simpleString()

    def label(self) -> dict:
        """Return the field's values for ``_LABEL_COLUMNS``."""
        return {
            "path": self.path,
            "parent": self.path.removesuffix(f".{self.steps[-1]}"),
            "level": len(self.steps),
            "kind": self.kind_name,
        }

    def items(self) -> _Field:
        """Return the field with its arrays unwrapped, so that ``kind`` is not an array type."""
        if not isinstance(self.kind, ArrayType):
            return self
        column = flatten_non_null(self.column) if self.in_list else self.column
        return _Field(
            self.steps, self.kind.elementType, column, True, self.origin
        ).items()

    def n_present(self) -> Column:
        """Return an aggregate that counts non-null values; it may be null if there are no rows."""
        if self.in_list:
            return F.sum(F.array_size(F.array_compact(self.column)))
        return F.count(self.column)

    def max_length(self) -> Column:
        """Return an aggregate for the field's maximum array length."""
        if not isinstance(self.kind, ArrayType):
            return F.expr("int(null)")
        if self.in_list:
            return F.max(F.array_max(F.transform(self.column, F.array_size)))
        return F.max(F.array_size(self.column))


def profile_paths(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return completeness statistics, with one row per table and field at any depth.

    ``n_present`` counts non-null occurrences: once per row or, inside arrays, once per
    enclosing element. ``max_length`` is the maximum array length.
    """
    profiles = [
        _aggregate_field_stats(df, list(_iter_fields(df.schema))).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, profiles)


def find_missing_paths(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Find missing or mismatched fields in the columns of ``df`` before a union with ``other_df``.

    ``action`` says how schema alignment handles each: ``add`` a null field, ``wrap`` a struct in an
    array, ``keep`` an array where the other side has a struct, or resolve a type ``conflict``.
    ``n_present_other`` counts the affected values in ``other_df``; only those fields are read.
    """
    types_by_path = {field.path: field.kind_name for field in _iter_fields(df.schema)}
    mismatched_fields = [
        field
        for field in _iter_fields(other_df.schema)
        if field.steps[0] in df.columns
        and types_by_path.get(field.path) != field.kind_name
    ]
    current_type = lookup_value(types_by_path, "path")
    other_type = F.col("kind")
    action = (
        F.when(current_type.isNull(), "add")
        .when((current_type == "struct") & (other_type == "array"), "wrap")
        .when((current_type == "array") & (other_type == "struct"), "keep")
        .otherwise("conflict")
    )
    return _aggregate_field_stats(other_df, mismatched_fields).select(
        "path",
        other_type,
        action.alias("action"),
        F.col("n_present").alias("n_present_other"),
    )


def profile_leaves(df: DataFrame) -> DataFrame:
    """Return each leaf field's type, row count, value count, distinct count and ``total_length``.

    ``path`` is built from the original source field names. Array elements are counted individually.
    """
    leaves = defaultdict(list)
    for field in map(_Field.items, _iter_fields(df.schema)):
        if isinstance(field.kind, StructType):
            continue
        values = (
            array_or_empty(field.column) if field.in_list else F.array(field.column)
        )
        if isinstance(field.kind, DoubleType):
            values = F.transform(
                values, lambda value: F.when(value == 0, 0.0).otherwise(value)
            )
        leaves[field.origin, field.kind_name].append(values.cast("array<string>"))
    labels = [{"path": path, "leaf_type": leaf_type} for path, leaf_type in leaves]
    label = F.get(struct_array_literal(labels, "path string, leaf_type string"), "leaf")

    # Build the arrays in a separate projection, since a generator would run them without codegen.
    # Aggregate by leaf index, and attach the labels only to the totals.
    leaf_arrays = F.array(*[F.concat(*values) for values in leaves.values()])
    counts = (
        df.select(leaf_arrays.alias("lists"))
        .select(F.posexplode_outer("lists").alias("leaf", "values"))
        .select("leaf", F.posexplode_outer("values").alias("place", "value"))
        .groupBy("leaf", "value")
        .agg(
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_rows"),
            F.count("value").alias("n_values"),
        )
    )
    totals = counts.groupBy("leaf").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        F.count("value").alias("n_distinct"),
        F.sum(F.col("n_values") * F.length("value")).alias("length"),
    )
    total_length = F.when(F.col("label.leaf_type") == "string", F.col("length"))
    return totals.withColumn("label", label).select(
        "label.*",
        "n_rows",
        "n_values",
        "n_distinct",
        total_length.alias("total_length"),
    )


def _aggregate_field_stats(df: DataFrame, fields: Sequence[_Field]) -> DataFrame:
    """Aggregate all fields into a single row, then unpivot it to one row per field."""
    totals = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*[field.n_present() for field in fields]).alias("counts"),
        F.array(*[field.max_length() for field in fields]).alias("lengths"),
    )
    labels = struct_array_literal(map(_Field.label, fields), _LABEL_COLUMNS)
    return totals.select("*", F.posexplode(labels).alias("place", "label")).select(
        "label.*",
        "n_rows",
        F.zeroifnull(F.get("counts", "place").cast("bigint")).alias("n_present"),
        F.get("lengths", "place").alias("max_length"),
    )


def _iter_fields(schema: StructType, parent: _Field | None = None) -> Iterator[_Field]:
    for struct_field in schema:
        origin = struct_field.metadata.get(ORIGIN, struct_field.name)
        if parent is None:
            column = F.col(quoted(struct_field.name))
            field = _Field(
                (struct_field.name,), struct_field.dataType, column, False, origin
            )
        else:
            path_parts = (*parent.steps, struct_field.name)
            origin = f"{parent.origin}.{origin}"
            column = parent.column[struct_field.name]
            field = _Field(
                path_parts, struct_field.dataType, column, parent.in_list, origin
            )
        yield field
        unwrapped = field.items()
        if isinstance(unwrapped.kind, StructType):
            yield from _iter_fields(unwrapped.kind, unwrapped)
