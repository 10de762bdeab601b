"""Convert non-message JSON sources to Parquet as their files arrive.

Schemas are inferred per micro-batch, and output is partitioned by dataset and schema. Schema
drift, such as new keys or changed types, therefore never fails the stream or requires rewriting
existing files; :func:`read_dataset` merges the schemas on read.
"""

from __future__ import annotations

import hashlib
import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxintake.execution import run_concurrently, create_literal_df
from rxintake.functions.json_text import dataset_name
from rxintake.names import quoted
from rxintake.operators.align import TypedColumn, common_type
from rxintake.plans.passthrough import (
    CORRUPT_RECORD,
    DELIVERY_FOLDER,
    SHAPE_FOLDER,
    SOURCE_FILE,
    dataset_folder,
    infer_dataset_schemas,
    records,
    to_parquet_type,
    with_unique_names,
)
from rxintake.sinks import write_parquet
from rxintake.sources.landing import stream_lines
from rxintake.storage import glob, join_path
from rxintake.streaming.deliveries import start


def start_pass_through(
    spark: SparkSession,
    pattern: str,
    output_root: str,
    max_files: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest each matching file once, using its base name up to the first dot as the dataset."""
    lines = stream_lines(spark, pattern, max_files).withColumn(
        "dataset", dataset_name("file_path")
    )
    writer = lines.writeStream.foreachBatch(partial(pass_delivery, output_root))
    return start(spark, writer, output_root, every)


def pass_delivery(output_root: str, lines: DataFrame, number: int) -> None:
    """Write each ``dataset`` in a micro-batch to Parquet."""
    writes = []
    for dataset, dataset_schema in infer_dataset_schemas(lines).items():
        # Store the inferred schema in column metadata: Parquet alone cannot mark a type as unknown.
        schema_json = dataset_schema.keys.json()
        source_file_col = F.col("file_path").alias(
            SOURCE_FILE, metadata={"inferred": schema_json}
        )
        schema_hash = hashlib.sha256(schema_json.encode()).hexdigest()[:16]
        partitions = f"{SHAPE_FOLDER}={schema_hash}", f"{DELIVERY_FOLDER}={number}"
        records_df = records(
            lines, dataset, dataset_schema._replace(has_corrupt=True), [source_file_col]
        )
        output_path = join_path(dataset_folder(output_root, dataset), *partitions)
        writes.append(partial(write_parquet, records_df, output_path))
    run_concurrently(lines.sparkSession, writes)


def read_dataset(spark: SparkSession, output_root: str, dataset: str) -> DataFrame:
    """Read all rows of a streamed dataset with a merged schema, including ``_file_path``."""
    folders = glob(
        spark, join_path(dataset_folder(output_root, dataset), f"{SHAPE_FOLDER}=*")
    )
    partition_dfs = [
        spark.read.option("recursiveFileLookup", "true").parquet(path)
        for path in folders
    ]
    schemas = [
        StructType.fromJson(json.loads(df.schema[SOURCE_FILE].metadata["inferred"]))
        for df in partition_dfs
    ]
    schemas = [with_unique_names(schema, schemas) for schema in schemas]
    merged_schema = to_parquet_type(reduce(partial(common_type, exact=False), schemas))
    metadata = {field.name: field.metadata for schema in schemas for field in schema}

    def align_schema(df: DataFrame, schema: StructType) -> DataFrame:
        stored_struct = F.struct(*map(quoted, df.columns[1:-1]))
        record = TypedColumn(stored_struct.cast(to_parquet_type(schema)), schema)
        fields = [
            record.child(f.name).to(f.dataType).alias(f.name, metadata=metadata[f.name])
            for f in merged_schema
        ]
        return df.select(CORRUPT_RECORD, *fields, SOURCE_FILE)

    return reduce(DataFrame.union, map(align_schema, partition_dfs, schemas))


def count_by_file(spark: SparkSession, output_root: str) -> DataFrame:
    """Count rows, corrupt rows and non-null top-level fields for each file ingested so far."""
    schema = "file_path string, dataset string, n_rows bigint, n_corrupt bigint, n_fields bigint"
    counts_df = create_literal_df(spark, [], schema)
    partition_paths = glob(spark, join_path(output_root, "*", f"{SHAPE_FOLDER}=*"))
    for dataset in sorted({path.split("/")[-2] for path in partition_paths}):
        df = read_dataset(spark, output_root, dataset)
        data_cols = [
            name for name in df.columns if name not in (SOURCE_FILE, CORRUPT_RECORD)
        ]
        non_null_flags = F.array(
            F.lit(False), *[F.isnotnull(quoted(column)) for column in data_cols]
        )
        file_counts_df = df.groupBy(SOURCE_FILE, F.lit(dataset)).agg(
            F.count("*"),
            F.count(CORRUPT_RECORD),
            F.sum(F.size(F.array_remove(non_null_flags, False))),
        )
        counts_df = counts_df.union(file_counts_df)
    return counts_df
