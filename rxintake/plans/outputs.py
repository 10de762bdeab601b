"""Track the load state of batch folders, and read and count their outputs.

A batch folder holds the six tables and the quarantine, each a plain folder of data files, plus
load metadata under ``_ledger``. DataFrames that span multiple batches identify them by the
``batch`` column, which holds the folder name.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rxintake.execution import (
    collect_distinct_values,
    run_concurrently,
    create_literal_df,
)
from rxintake.operators.decode import TEXT, VERSION
from rxintake.plans.options import LoadOptions
from rxintake.plans.tables import MESSAGES, OUTPUTS, PATIENTS, QUARANTINE, STAMP, TABLES
from rxintake.sinks import read_json
from rxintake.sources.landing import ENVELOPE_FIELDS, UNDECLARED_FIELDS, source_file
from rxintake.storage import (
    get_data_file_sizes,
    exists,
    join_path,
    read_json_file,
    write_text_file,
)

BATCH = "batch"

# A batch's input files, versions and fields.
MANIFEST = "_ledger/manifest"

# Each record's fingerprint segment, used by the legacy layout.
SEGMENTS = "_ledger/segments"

_STATE_FILE = "_load_state.json"

# Quarantine columns with a known type. Any others are read as strings.
_QUARANTINE_COLUMNS = f"""
    {", ".join(f"{name} {data_type}" for name, data_type in ENVELOPE_FIELDS.items())},
    batch_day date, {UNDECLARED_FIELDS} map<string, string>, {TEXT} string, {VERSION} string,
    reason string
"""
_MAX_QUARANTINE_COLUMNS = 10_000


def batch_name(folder: str) -> str:
    """Return the ``batch`` column value for a folder."""
    return folder.rstrip("/").rpartition("/")[2]


def day_folders(output_root: str, days: Sequence[date]) -> list[str]:
    """Return the ``yyyyMMdd`` folder path of each distinct day, in date order."""
    return [join_path(output_root, f"{day:%Y%m%d}") for day in sorted(set(days))]


def batch_from_day(day: Column | str = "batch_day") -> Column:
    """Format a landing day as its batch name."""
    return F.date_format(day, "yyyyMMdd").alias(BATCH)


def day_from_batch() -> Column:
    """Parse the landing day from a daily batch's name."""
    return F.to_date(BATCH, "yyyyMMdd").alias("batch_day")


def record_state(
    spark: SparkSession,
    folders: Sequence[str],
    options: LoadOptions,
    complete: bool,
    **metadata: int,
) -> None:
    """Write the run's timestamp, layout and completion status to each folder's state file."""
    state = {
        STAMP: options.stamp,
        "complete": complete,
        "layout": options.layout,
        **metadata,
    }
    write = partial(write_text_file, spark, text=json.dumps(state))
    run_concurrently(
        spark, [partial(write, join_path(folder, _STATE_FILE)) for folder in folders]
    )


def read_state(spark: SparkSession, folder: str) -> dict:
    """Read the state last written by :func:`record_state`, or an empty dict if there is none."""
    return read_json_file(spark, join_path(folder, _STATE_FILE))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the last run that overwrote this folder's outputs wrote all of them."""
    return read_state(spark, folder).get("complete", False)


def read_stored_layout(spark: SparkSession, folders: Sequence[str]) -> dict[str, bool]:
    """Return the layout shared by the already loaded folders. Raises if their layouts differ."""
    layouts = [read_state(spark, folder).get("layout") for folder in folders]
    first, *others = [layout for layout in layouts if layout] or [{}]
    if any(other != first for other in others):
        raise ValueError(
            f"these folders were loaded in different layouts: {list(folders)}"
        )
    return first


def read_output(
    spark: SparkSession,
    folders: Sequence[str],
    name: str,
    schema: StructType | str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read one output across folders and add ``batch``. Merges schemas unless one is given."""
    reader = (
        spark.read.schema(schema)
        if schema
        else spark.read.option("mergeSchema", "true")
    )
    reader = reader.format("json" if name == QUARANTINE else "parquet")
    paths = [join_path(folder, name) for folder in folders]
    df = reader.load([path for path in paths if not missing_ok or exists(spark, path)])
    return df.withColumn(BATCH, _batch_from_file_path(name))


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read a batch folder's tables, keyed by name. Raises if the messages table is missing."""
    if not exists(spark, join_path(folder, MESSAGES)):
        raise FileNotFoundError(f"{folder} holds no {MESSAGES}")
    paths = {name: join_path(folder, name) for name in TABLES}
    return {
        name: spark.read.parquet(path)
        for name, path in paths.items()
        if exists(spark, path)
    }


def read_quarantine(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the batches' rejected envelopes, with all stored columns plus ``batch``."""
    paths = [join_path(folder, QUARANTINE) for folder in folders]
    json_keys = F.explode(F.json_object_keys("value"))
    stored_columns = collect_distinct_values(
        spark.read.text(paths), json_keys, _MAX_QUARANTINE_COLUMNS
    )
    known_schema = StructType.fromDDL(_QUARANTINE_COLUMNS)
    fields = [
        field
        for field in known_schema
        if field.name in stored_columns or not stored_columns
    ]
    fields += [
        StructField(name, StringType())
        for name in stored_columns
        if name not in known_schema.names
    ]
    return read_json(spark, paths, StructType(fields)).withColumn(
        BATCH, _batch_from_file_path(QUARANTINE)
    )


def count_outputs(
    spark: SparkSession,
    folders: Sequence[str],
    names: Sequence[str] = OUTPUTS,
    missing_ok: bool = False,
) -> DataFrame:
    """Count rows, distinct messages and distinct load timestamps per batch and output.

    Empty outputs are included. The timestamp count is null for the quarantine, and the message
    count is null for both the quarantine and the patient table.
    """
    schema = f"messageID string, {STAMP} string"
    output_dfs = [
        read_output(spark, folders, name, schema, missing_ok).withColumns(
            {"output": F.lit(name), "is_stored": F.lit(True)}
        )
        for name in names
    ]
    expected = [
        {BATCH: batch_name(folder), "output": name}
        for folder in folders
        for name in names
    ]
    placeholders = create_literal_df(spark, expected, f"{BATCH} string, output string")
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        output_dfs,
        placeholders,
    )
    output = F.col("output")
    has_messages = ~output.isin(PATIENTS, QUARANTINE)
    return combined.groupBy(BATCH, "output").agg(
        F.count("is_stored").alias("n_rows"),
        F.when(has_messages, F.count_distinct("messageID")).alias("n_messages"),
        F.when(output != QUARANTINE, F.count_distinct(STAMP)).alias("n_stamps"),
    )


def count_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Count the data files per batch and output at the time of the call."""
    counts = [
        {
            BATCH: batch_name(folder),
            "output": name,
            "n_data_files": len(get_data_file_sizes(spark, join_path(folder, name))),
        }
        for folder in folders
        for name in OUTPUTS
    ]
    return create_literal_df(
        spark, counts, f"{BATCH} string, output string, n_data_files bigint"
    )


def _batch_from_file_path(output: str) -> Column:
    return F.substring_index(
        F.substring_index(source_file(), f"/{output}/", 1), "/", -1
    )
