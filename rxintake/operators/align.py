"""Align nested data with differing schemas to a common schema.

When XML is parsed with a schema inferred per batch, an element can be an array in one batch,
a struct or scalar in the next, and missing from a third. This module finds a common type for
those variants and builds the expression that converts a column to it.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from rxintake.message import TEXT_FIELD
from rxintake.names import quoted


class TypedColumn(NamedTuple):
    """A column together with its type, for navigating schemas that may lack a field."""

    column: Column
    kind: DataType

    @classmethod
    def absent(cls) -> TypedColumn:
        return cls(F.lit(None), NullType())

    @classmethod
    def of(cls, df: DataFrame, name: str) -> TypedColumn:
        """Return the top-level column ``name``, or :meth:`absent` if it is missing."""
        field = _find_field(df.schema, name)
        return cls(F.col(quoted(field.name)), field.dataType) if field else cls.absent()

    @property
    def exists(self) -> bool:
        return not isinstance(self.kind, NullType)

    def child(self, name: str) -> TypedColumn:
        """Return the struct field ``name``, or :meth:`absent` if it is missing."""
        field = (
            _find_field(self.kind, name) if isinstance(self.kind, StructType) else None
        )
        return (
            TypedColumn(self.column[field.name], field.dataType)
            if field
            else TypedColumn.absent()
        )

    def at(self, path: str) -> TypedColumn:
        """Return the field at a dotted path, or :meth:`absent`. The path must not cross arrays."""
        node = self
        for segment in path.split("."):
            if isinstance(node.kind, ArrayType):
                raise ValueError(
                    f"expected a single element above {segment!r} in {path}, not a list"
                )
            node = node.child(segment)
        return node

    def to(self, target: DataType) -> Column:
        """Convert the column to the ``target`` type, preserving nulls at every level.

        Missing fields become null and extra fields are dropped. A non-array value converted to
        an array becomes a single-element array. A scalar converted to a struct becomes the
        struct's text field, or its only field.
        """
        column, source = self
        if source.simpleString() == target.simpleString():
            return column
        if not self.exists:
            return F.lit(None).cast(target)
        if isinstance(target, ArrayType):
            if isinstance(source, ArrayType):
                return F.transform(
                    column,
                    lambda item: TypedColumn(item, source.elementType).to(
                        target.elementType
                    ),
                )
            return F.when(column.isNotNull(), F.array(self.to(target.elementType)))
        if isinstance(target, StructType):
            fields = [
                self._part(target, f.name).to(f.dataType).alias(f.name) for f in target
            ]
            return F.when(column.isNotNull(), F.struct(*fields))
        if isinstance(target, MapType):
            values = F.transform_values(
                column,
                lambda _, value: TypedColumn(value, source.valueType).to(
                    target.valueType
                ),
            )
            return values.cast(target)
        if isinstance(source, StructType):
            return self.child(TEXT_FIELD).to(target)
        if isinstance(source, (ArrayType, MapType)):
            return F.to_json(column).cast(target)
        return column.try_cast(target)

    def _part(self, target: StructType, name: str) -> TypedColumn:
        if isinstance(self.kind, StructType):
            return self.child(name)
        return self if name == TEXT_FIELD or len(target) == 1 else TypedColumn.absent()


def item_type(data_type: DataType) -> DataType:
    """Return the element type of an array, or any other type unchanged."""
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def common_type(left: DataType, right: DataType, exact: bool = True) -> DataType:
    """Return a type that can represent all values of both types, regardless of argument order.

    A double would round large bigints, so that pair widens to string unless ``exact`` is false.
    """
    if isinstance(left, NullType):
        left = right
    elif isinstance(right, NullType):
        right = left
    if isinstance(left, ArrayType) or isinstance(right, ArrayType):
        return ArrayType(common_type(item_type(left), item_type(right), exact))
    if isinstance(left, StructType) or isinstance(right, StructType):
        return _merge_structs(as_struct(left), as_struct(right), exact)
    if isinstance(left, MapType) and isinstance(right, MapType):
        key_type = common_type(left.keyType, right.keyType, exact)
        return MapType(key_type, common_type(left.valueType, right.valueType, exact))
    if left == right:
        return left
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if exact and LongType() in (left, right):
        return StringType()
    if all(
        isinstance(t, NumericType) and not isinstance(t, DecimalType)
        for t in (left, right)
    ):
        return DoubleType()
    return StringType()


def widened(old: DataType, new: DataType) -> DataType:
    """Widen like :func:`common_type`, but keep the existing field order and append new fields."""
    if isinstance(old, ArrayType) or isinstance(new, ArrayType):
        return ArrayType(widened(item_type(old), item_type(new)))
    if not (isinstance(old, StructType) and isinstance(new, StructType)):
        return common_type(old, new)
    fields = {field.name.lower(): field for field in old}
    for field in new:
        existing = fields.get(field.name.lower(), field)
        data_type = widened(existing.dataType, field.dataType)
        fields[field.name.lower()] = StructField(
            existing.name, data_type, metadata=existing.metadata
        )
    return StructType(list(fields.values()))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert a DataFrame to ``schema`` in one projection; see :meth:`TypedColumn.to`."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *[
            TypedColumn.of(df, f.name).to(f.dataType).alias(f.name, metadata=f.metadata)
            for f in schema
        ]
    )


def union_aligned(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames under their common schema, preserving every field and value."""
    schema = reduce(common_type, [df.schema for df in dfs])
    return reduce(DataFrame.union, [conform(df, schema) for df in dfs])


def as_struct(data_type: DataType) -> StructType:
    """Wrap a scalar type as the text field of a struct. Structs are returned unchanged."""
    return (
        data_type
        if isinstance(data_type, StructType)
        else StructType([StructField(TEXT_FIELD, data_type)])
    )


def _merge_structs(left: StructType, right: StructType, exact: bool) -> StructType:
    """Merge two structs, keeping the field order if both agree and sorting by name otherwise."""
    merged: dict[str, StructField] = {}
    for field in [*left, *right]:
        existing = merged.get(field.name.lower(), StructField(field.name, NullType()))
        data_type = common_type(existing.dataType, field.dataType, exact)
        merged[field.name.lower()] = StructField(
            min(existing.name, field.name), data_type
        )
    fields = list(merged.values())
    return StructType(
        fields if left.names == right.names else sorted(fields, key=lambda f: f.name)
    )


def _find_field(struct: StructType, name: str) -> StructField | None:
    """Find a field by name, case-insensitively as Spark does."""
    return next((field for field in struct if field.name.lower() == name.lower()), None)
