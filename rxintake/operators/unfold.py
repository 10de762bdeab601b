"""Flatten nested DataFrames of any schema. Each step is a single projection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from rxintake.message import REPEATABLE_PATHS
from rxintake.names import ORIGIN, quoted, unique_names
from rxintake.operators.align import conform

Path = tuple[str, ...]


def drop_namespaced(rows: DataFrame) -> DataFrame:
    """Drop every field with ':' in its name, at any depth, leaving other fields unchanged."""
    return conform(rows, _without_namespaced(rows.schema))


def wrap_repeatables(
    rows: DataFrame, repeatable: Collection[str] = REPEATABLE_PATHS
) -> DataFrame:
    """Convert each field whose '_'-joined path is in ``repeatable`` to an array.

    A struct becomes a single-element array. A scalar becomes an array of one struct whose only
    field is named after the element. Arrays and nulls are unchanged.
    """
    return conform(
        rows, _wrap_repeatable_fields(rows.schema, (), repeatable, box_values=True)
    )


def flatten(rows: DataFrame) -> DataFrame:
    """Flatten structs into columns named ``parent_field``, and sort the columns by name.

    Arrays are not exploded. Fields with ':' in their name are dropped. If two paths produce the
    same name, the later one gets an extra '_'.
    """
    paths = sorted(_iter_leaf_paths(rows.schema), key="_".join)
    names = unique_names(map("_".join, paths))
    return rows.select(*[quoted(*path) for path in paths]).toDF(*names)


def unfold(
    rows: DataFrame,
    omit: Collection[str] = (),
    repeatable: Collection[str] = REPEATABLE_PATHS,
    box_values: bool = False,
    established: StructType | None = None,
) -> DataFrame:
    """Flatten a DataFrame into columns named after its leaf fields, with their paths as metadata.

    Non-struct top-level columns come first and keep their names. Each nested leaf uses its own name
    without the XML attribute underscore; leaves whose names would collide, ignoring case, use their
    full paths. Leaves in the ``established`` schema take precedence over new ones in a collision.

    Namespaced fields and the paths in ``omit`` are dropped. Repeatable elements are always arrays,
    even for a single occurrence, so column types are consistent across batches. With
    ``box_values``, each repeatable scalar is wrapped in a struct whose field has the element's name.
    """
    cleaned_schema = _without_namespaced(rows.schema, keep_emptied=False)
    schema = _wrap_repeatable_fields(cleaned_schema, (), repeatable, box_values=False)
    selected_paths = [
        path for path in _iter_leaf_paths(schema) if "_".join(path) not in omit
    ]
    top_level_paths = [path for path in selected_paths if len(path) == 1]
    paths = top_level_paths + sorted(
        (path for path in selected_paths if len(path) > 1), key="_".join
    )
    if box_values:
        schema = _wrap_scalar_fields(schema, (), repeatable)
    priority_paths = {*top_level_paths, *_iter_leaf_paths(established or StructType())}
    columns = [
        F.col(quoted(*path)).alias(name, metadata={ORIGIN: ".".join(path)})
        for path, name in zip(paths, _resolve_leaf_names(paths, priority_paths))
    ]
    return conform(rows, schema).select(*columns)


def _resolve_leaf_names(
    paths: Sequence[Path], priority_paths: Collection[Path]
) -> list[str]:
    leaf_names = {
        path: path[0] if len(path) == 1 else path[-1].removeprefix("_")
        for path in paths
    }
    all_counts = Counter(name.lower() for name in leaf_names.values())
    priority_counts = Counter(
        name.lower() for path, name in leaf_names.items() if path in priority_paths
    )
    return unique_names(
        (
            name
            if (priority_counts if path in priority_paths else all_counts)[name.lower()]
            == 1
            else "_".join(path)
        )
        for path, name in leaf_names.items()
    )


def _wrap_scalar_fields(
    schema: StructType, parent_path: Path, repeatable: Collection[str]
) -> StructType:
    fields = []
    for field in schema:
        path = (*parent_path, field.name)
        dtype = field.dataType
        if isinstance(dtype, StructType):
            dtype = _wrap_scalar_fields(dtype, path, repeatable)
        elif "_".join(path) in repeatable and not isinstance(
            dtype.elementType, StructType
        ):
            dtype = ArrayType(StructType([StructField(field.name, dtype.elementType)]))
        fields.append(StructField(field.name, dtype))
    return StructType(fields)


def _iter_leaf_paths(schema: StructType, parent_path: Path = ()) -> Iterator[Path]:
    for field in schema:
        if ":" in field.name:
            continue
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)


def _without_namespaced(dtype: DataType, keep_emptied: bool = True) -> DataType:
    """Drop namespaced fields. Tables disable ``keep_emptied``: Parquet can't store empty structs."""
    if isinstance(dtype, ArrayType):
        return ArrayType(_without_namespaced(dtype.elementType, keep_emptied))
    if not isinstance(dtype, StructType):
        return dtype
    fields = [
        StructField(field.name, _without_namespaced(field.dataType, keep_emptied))
        for field in dtype
        if ":" not in field.name
    ]
    return StructType(
        [field for field in fields if keep_emptied or _has_leaf(field.dataType)]
    )


def _has_leaf(dtype: DataType) -> bool:
    return (
        _has_leaf(dtype.elementType)
        if isinstance(dtype, ArrayType)
        else dtype != StructType()
    )


def _wrap_repeatable_fields(
    schema: StructType, parent_path: Path, repeatable: Collection[str], box_values: bool
) -> StructType:
    fields = []
    for field in schema:
        path = (*parent_path, field.name)
        is_array = isinstance(field.dataType, ArrayType)
        should_wrap = not is_array and "_".join(path) in repeatable
        item_type = field.dataType.elementType if is_array else field.dataType
        if isinstance(item_type, StructType):
            item_type = _wrap_repeatable_fields(item_type, path, repeatable, box_values)
        elif should_wrap and box_values:
            item_type = StructType([StructField(field.name, item_type)])
        fields.append(
            StructField(
                field.name,
                ArrayType(item_type) if is_array or should_wrap else item_type,
            )
        )
    return StructType(fields)
