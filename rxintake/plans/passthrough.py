"""Convert non-message JSON sources to Parquet, preserving every key, value and line."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from rxintake.execution import (
    evaluate_once,
    run_concurrently,
    session_settings,
    create_literal_df,
)
from rxintake.functions.json_text import (
    dataset_name,
    parse_json_members,
    parse_json_object,
    parse_json_variant,
)
from rxintake.functions.text import is_blank
from rxintake.names import ORIGIN, unique_names
from rxintake.operators.align import item_type
from rxintake.operators.profile import profile_leaves
from rxintake.sinks import write_parquet
from rxintake.storage import join_path

CORRUPT_RECORD = "_corrupt_record"
SOURCE_FILE = "_file_path"
SHAPE_FOLDER = "intake_shape"
DELIVERY_FOLDER = "intake_delivery"

# Metadata and partition columns added by the jobs. Source keys are never stored under these names.
_RESERVED_COLUMNS = (CORRUPT_RECORD, SOURCE_FILE, SHAPE_FOLDER, DELIVERY_FOLDER)

MAX_DATASETS = 1000

_PROFILE_COLUMNS = """
    dataset string, path string, leaf_type string, n_rows bigint, n_values bigint, n_distinct bigint
"""


class DatasetSchema(NamedTuple):
    """The schema of a dataset's valid lines (``keys``), and whether any line is corrupt."""

    keys: StructType
    has_corrupt: bool


def pass_through(
    lines: DataFrame, output_root: str, dataset: str | None = None
) -> list[str]:
    """Write each dataset's lines to ``output_root/<dataset>``, and return the dataset names.

    A line's dataset is its file's base name up to the first dot, unless ``dataset`` overrides it
    for all lines. Existing output for these datasets is overwritten.
    """
    if dataset is not None:
        lines = lines.withColumn("dataset", F.lit(dataset))
        schemas = {dataset: DatasetSchema(StructType(), False)} | infer_dataset_schemas(
            lines
        )
    else:
        lines = lines.withColumn("dataset", dataset_name("file_path"))
        schemas = infer_dataset_schemas(lines)
    writes = [
        partial(
            write_parquet,
            records(lines, name, schema),
            dataset_folder(output_root, name),
        )
        for name, schema in schemas.items()
    ]
    run_concurrently(lines.sparkSession, writes)
    return list(schemas)


def dataset_folder(output_root: str, dataset: str) -> str:
    """Return the dataset's output folder, rejecting names that would resolve to another path."""
    if dataset in ("", ".", "..") or "/" in dataset:
        raise ValueError(f"{dataset!r} cannot name a dataset")
    return join_path(output_root, dataset)


def profile_datasets(
    spark: SparkSession, output_root: str, datasets: Sequence[str]
) -> DataFrame:
    """Return the type, row count and value counts of each leaf field in the written datasets."""
    profiles = create_literal_df(spark, [], _PROFILE_COLUMNS)
    for name in datasets:
        leaf_stats = profile_leaves(
            spark.read.parquet(dataset_folder(output_root, name))
        )
        profiles = profiles.union(leaf_stats.select(F.lit(name), *profiles.columns[1:]))
    return profiles


def infer_dataset_schemas(lines: DataFrame) -> dict[str, DatasetSchema]:
    """Infer the schema of each ``dataset`` from all of its lines in a single pass.

    Integers become bigint, other numbers double, and mixed types string. A key that is always
    null gets ``NullType``.
    """
    line = F.col("line_text")
    with session_settings(
        lines.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed_df = evaluate_once(
            lines.where(~is_blank(line)), value=parse_json_variant(line)
        )
        schemas_df = parsed_df.groupBy("dataset").agg(
            F.schema_of_variant_agg("value"), F.bool_and(F.isnotnull("value"))
        )
        schema_rows = schemas_df.limit(MAX_DATASETS + 1).collect()
    if len(schema_rows) > MAX_DATASETS:
        raise ValueError(f"the files belong to more than {MAX_DATASETS} datasets")

    def parse_schema(variant_ddl: str) -> StructType:
        ddl = re.sub(
            r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl
        )
        has_keys = variant_ddl not in ("VOID", "OBJECT<>")
        return _as_json_type(DataType.fromDDL(ddl)) if has_keys else StructType()

    return {
        name: DatasetSchema(parse_schema(variant_ddl), not all_valid)
        for name, variant_ddl, all_valid in sorted(schema_rows)
    }


def records(
    lines: DataFrame,
    dataset: str,
    schema: DatasetSchema,
    extra_columns: Sequence[Column] = (),
) -> DataFrame:
    """Parse each non-blank line of ``dataset`` into a row with the inferred ``schema``.

    A line that is not a single JSON object is kept verbatim in ``_corrupt_record``. That column is
    present only if there are corrupt lines or no keys. See :func:`with_unique_names` for how the
    other columns are named.
    """
    line, record = F.col("line_text"), F.col("record")
    output_schema = to_parquet_type(with_unique_names(schema.keys))
    columns = [
        record[field.name].alias(field.name, metadata=field.metadata)
        for field in output_schema
    ]
    if schema.has_corrupt or not columns:
        columns.insert(0, F.when(record.isNull(), line).alias(CORRUPT_RECORD))
    parsed = (
        parse_json_object(line, to_parquet_type(schema.keys)).cast(output_schema)
        if output_schema
        else parse_json_members(line)
    )
    dataset_lines = lines.where((F.col("dataset") == dataset) & ~is_blank(line))
    return evaluate_once(dataset_lines, record=parsed).select(*columns, *extra_columns)


def to_parquet_type(data_type: DataType) -> DataType:
    """Recursively replace ``NullType``, which Parquet cannot store, with ``StringType``."""
    if isinstance(data_type, ArrayType):
        return ArrayType(to_parquet_type(data_type.elementType))
    if isinstance(data_type, StructType):
        fields = [
            StructField(f.name, to_parquet_type(f.dataType), metadata=f.metadata)
            for f in data_type
        ]
        return StructType(fields)
    return StringType() if isinstance(data_type, NullType) else data_type


def with_unique_names(
    data_type: DataType,
    peer_types: Sequence[DataType] = (),
    reserved: Sequence[str] = _RESERVED_COLUMNS,
) -> DataType:
    """Rename fields so that they are unique under Spark's case-insensitive name resolution.

    A key that collides with a sibling or a reserved name gets trailing underscores, and the field
    metadata keeps the original key. Types that list each other in ``peer_types`` are renamed
    consistently.
    """
    peer_types = [item_type(peer) for peer in peer_types]
    if isinstance(data_type, ArrayType):
        return ArrayType(with_unique_names(data_type.elementType, peer_types, ()))
    if not isinstance(data_type, StructType):
        return data_type
    structs = [
        peer for peer in (data_type, *peer_types) if isinstance(peer, StructType)
    ]
    keys = sorted({key for struct in structs for key in struct.names})
    name_by_key = dict(zip(keys, unique_names(keys, reserved)))

    def rename_field(key: str, field_type: DataType) -> StructField:
        child_types = [
            struct[key].dataType for struct in structs if key in struct.names
        ]
        metadata = {} if name_by_key[key] == key else {ORIGIN: key}
        return StructField(
            name_by_key[key],
            with_unique_names(field_type, child_types, ()),
            metadata=metadata,
        )

    return StructType([rename_field(field.name, field.dataType) for field in data_type])


def _as_json_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_as_json_type(data_type.elementType))
    if isinstance(data_type, StructType) and len(data_type):
        return StructType(
            [StructField(f.name, _as_json_type(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, DecimalType):
        return DoubleType()
    return (
        StringType() if isinstance(data_type, (VariantType, StructType)) else data_type
    )
