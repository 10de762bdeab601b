"""Write and update outputs in batch folders, with the same layout for loads, streams and replays.

An output is a flat folder of data files with one schema, so any standard reader sees all its rows.
Changes that depend on existing rows are not idempotent, so they are staged inside the batch folder
and recorded in a write-ahead log before any output is modified. If a job is interrupted, the next
one applies its pending changes.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.execution import run_concurrently, session_settings
from rxintake.names import ORIGIN
from rxintake.operators.align import conform, widened
from rxintake.plans.outputs import BATCH, MANIFEST, SEGMENTS, batch_name
from rxintake.plans.tables import OUTPUTS, QUARANTINE, TABLES
from rxintake.sinks import write_json, write_lines, write_parquet
from rxintake.storage import (
    get_data_file_sizes,
    exists,
    join_path,
    publish_files,
    read_json_file,
    scratch_folder,
    write_text_file,
)

TARGET_FILE_BYTES = 256 << 20

_PENDING_CHANGES_FILE = "_ledger/pending.json"
_ADD, _REPLACE = "add", "replace"


def write_outputs(
    spark: SparkSession, outputs: Mapping[str, DataFrame], folders: Sequence[str]
) -> None:
    """Overwrite the outputs in each batch folder. New rows must not depend on the existing data.

    The DataFrames should be staged and partitioned by batch, so that each write reads only its own
    files. Multiple new folders share a single write per output.
    """
    apply_pending_changes(spark, folders)
    new_folders = [
        f
        for f in folders
        if not any(exists(spark, join_path(f, name)) for name in outputs)
    ]
    if len(new_folders) > 1:
        update_outputs(spark, outputs, new_folders)
        folders = [folder for folder in folders if folder not in new_folders]

    def write_output(name: str, folder: str) -> None:
        _write(name, _select_batch_rows(outputs[name], folder), join_path(folder, name))

    # Divide the cores among the concurrent writes. At full parallelism, each write would split
    # small batches into many small files.
    writes = [
        partial(write_output, name, folder) for folder in folders for name in outputs
    ]
    cores_per_batch = math.ceil(
        spark.sparkContext.defaultParallelism / max(len(folders), 1)
    )
    with session_settings(
        spark, {"spark.sql.files.minPartitionNum": str(cores_per_batch)}
    ):
        run_concurrently(spark, writes)


def update_outputs(
    spark: SparkSession,
    outputs: Mapping[str, DataFrame],
    folders: Sequence[str],
    replacing: Collection[str] = (),
) -> None:
    """Append each batch's rows to its outputs, or overwrite the outputs listed in ``replacing``.

    The update is all-or-nothing per folder. A table that is missing any of the incoming columns is
    rewritten to include them, with nulls for its existing rows.
    """
    if not folders:
        return
    batch_names = [batch_name(folder) for folder in folders]
    with scratch_folder(spark, "_incoming", folders[0]) as staging_dir:

        def stage_output(name: str) -> None:
            rows = outputs[name].where(F.col(BATCH).isin(batch_names))
            indexed = rows.withColumn(
                BATCH, F.array_position(F.lit(batch_names), F.col(BATCH))
            )
            _write(name, indexed, join_path(staging_dir, name), BATCH)

        def commit_batch(batch_index: int, folder: str) -> None:
            changes = {}
            for name, rows in outputs.items():
                staged_path = join_path(staging_dir, name, f"{BATCH}={batch_index}")
                changes[name] = _plan_change(
                    name, rows, staged_path, folder, name in replacing
                )
            _commit(spark, folder, changes)

        run_concurrently(spark, [partial(stage_output, name) for name in outputs])
        run_concurrently(
            spark, [partial(commit_batch, *entry) for entry in enumerate(folders, 1)]
        )


def compact_outputs(
    spark: SparkSession,
    folders: Sequence[str],
    names: Sequence[str] = (*OUTPUTS, MANIFEST, SEGMENTS),
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Compact outputs with at least twice the target file count, leaving their rows unchanged."""

    def compact_folder(folder: str) -> None:
        with scratch_folder(spark, "_compacted", folder) as staging_dir:
            changes = {}
            for name in names:
                file_sizes = get_data_file_sizes(
                    spark, join_path(folder, name)
                ).values()
                n_files = max(1, math.ceil(sum(file_sizes) / file_bytes))
                if len(file_sizes) >= 2 * n_files:
                    _copy_output(
                        spark,
                        name,
                        join_path(folder, name),
                        join_path(staging_dir, name),
                        n_files,
                    )
                    changes[name] = _REPLACE, join_path(staging_dir, name)
            _commit(spark, folder, changes)

    apply_pending_changes(spark, folders)
    run_concurrently(
        spark, [partial(compact_folder, f) for f in folders if exists(spark, f)]
    )


def apply_pending_changes(spark: SparkSession, folders: Sequence[str]) -> None:
    """Apply changes left pending by an interrupted job. Call this before any read-modify-write."""
    for folder in folders:
        changes = read_json_file(spark, join_path(folder, _PENDING_CHANGES_FILE))
        for name, (action, staged_path) in changes.items():
            if action == _ADD:
                publish_files(spark, staged_path, join_path(folder, name))
            else:
                _copy_output(
                    spark,
                    name,
                    staged_path,
                    join_path(folder, name),
                    len(get_data_file_sizes(spark, staged_path)),
                )
        if changes:
            write_text_file(spark, join_path(folder, _PENDING_CHANGES_FILE), "{}")


def _commit(
    spark: SparkSession, folder: str, changes: Mapping[str, tuple[str, str]]
) -> None:
    write_text_file(
        spark, join_path(folder, _PENDING_CHANGES_FILE), json.dumps(changes)
    )
    apply_pending_changes(spark, [folder])


def _plan_change(
    name: str, df: DataFrame, staged_path: str, folder: str, overwrite: bool
) -> tuple[str, str]:
    """Return the action and staged path for one output, restaging its rows if the schemas differ."""
    spark = df.sparkSession
    target = join_path(folder, name)
    is_new = not exists(spark, target)
    if (is_new or overwrite) and not exists(spark, staged_path):
        _write(name, df.drop(BATCH).limit(0), staged_path)
    if is_new or overwrite or name not in TABLES:
        return _REPLACE if overwrite else _ADD, staged_path

    incoming = _select_batch_rows(df, folder)
    existing = spark.read.parquet(target)
    if incoming.dtypes == existing.dtypes:
        return _ADD, staged_path
    renamed = _align_column_names(existing, incoming)
    merged_schema = widened(renamed.schema, incoming.schema)
    conformed_path = f"{staged_path}-fitted"
    if merged_schema.simpleString() == existing.schema.simpleString():
        write_parquet(conform(incoming, merged_schema), conformed_path)
        return _ADD, conformed_path
    write_parquet(
        conform(renamed, merged_schema).union(conform(incoming, merged_schema)),
        conformed_path,
    )
    return _REPLACE, conformed_path


def _align_column_names(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """Rename existing columns to match the incoming columns with the same source path.

    A leaf field is named by its full path once an extended XSD gives its short name to another.
    """
    names_by_origin = {
        f.metadata[ORIGIN]: f.name for f in rows.schema if ORIGIN in f.metadata
    }
    return existing.toDF(
        *[names_by_origin.get(f.metadata.get(ORIGIN), f.name) for f in existing.schema]
    )


def _select_batch_rows(df: DataFrame, folder: str) -> DataFrame:
    return df.where(F.col(BATCH) == batch_name(folder)).drop(BATCH)


def _write(name: str, rows: DataFrame, path: str, *partition_by: str) -> None:
    sink = write_json if name == QUARANTINE else write_parquet
    sink(rows, path, *partition_by)


def _copy_output(
    spark: SparkSession, name: str, source: str, target: str, n_files: int
) -> None:
    if name == QUARANTINE:
        write_lines(spark.read.text(source).coalesce(n_files), target)
    else:
        write_parquet(spark.read.parquet(source).coalesce(n_files), target)
