"""Key digests for deduplicating incremental loads against a batch's existing data."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.execution import cluster_by_column
from rxintake.functions.patients import patient_attributes
from rxintake.message import DISPENSATION_KEY
from rxintake.operators.dedupe import (
    build_key_filter,
    prefilter_by_keys,
    split_by_filter,
)
from rxintake.plans.manifest import FILE
from rxintake.plans.outputs import BATCH, MANIFEST
from rxintake.plans.tables import MESSAGES, PATIENTS
from rxintake.storage import new_folder_path, stage

DIGEST = "key_digest"

_DIGEST_BYTES = 16


def key_digest(table: str, df: DataFrame) -> Column:
    """Hash the patient table's attributes, or otherwise the dispensation key. Null-safe."""
    if table == PATIENTS:
        return _digest(patient_attributes(df.columns).alias("patient"))
    return _digest(*DISPENSATION_KEY)


def file_digest(column_name: str) -> Column:
    """Hash a file name column to identify a landing file within its batch."""
    return _digest(F.col(column_name).alias(FILE))


def build_key_digests(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``batch`` and digest of each dispensation, patient row and file in ``outputs``."""
    digest_dfs = [
        outputs[name].select(BATCH, key_digest(name, outputs[name]))
        for name in (MESSAGES, PATIENTS)
        if name in outputs
    ]
    if MANIFEST in outputs:
        files = outputs[MANIFEST].where(F.col("kind") == FILE)
        digest_dfs.append(files.select(BATCH, file_digest("name")))
    return reduce(DataFrame.union, digest_dfs)


def drop_known_keys(
    staged_df: DataFrame, known_keys: DataFrame, scratch_dir: str
) -> DataFrame:
    """Drop staged rows whose ``key_digest`` already exists in their batch.

    ``known_keys`` is only scanned. The few candidate duplicates are anti-joined once and staged,
    so reading the result requires no shuffle.
    """
    if known_keys.isEmpty():
        return staged_df

    def materialize(df: DataFrame) -> DataFrame:
        return stage(df, new_folder_path(staged_df.sparkSession, "known", scratch_dir))

    join_keys = [BATCH, DIGEST]
    candidate_keys = materialize(
        prefilter_by_keys(known_keys, staged_df, join_keys).hint("rebalance")
    )
    if candidate_keys.isEmpty():
        return staged_df
    candidate_rows, new_rows = split_by_filter(
        staged_df, materialize(build_key_filter(candidate_keys, join_keys)), join_keys
    )
    unmatched_rows = materialize(
        cluster_by_column(candidate_rows.join(candidate_keys, join_keys, "anti"), BATCH)
    )
    return new_rows.unionByName(unmatched_rows)


def drop_known_files(
    envelopes: DataFrame, known_keys: DataFrame, scratch_dir: str
) -> DataFrame:
    """Drop staged envelopes from files that were already loaded into their batch.

    Returns the same DataFrame if all files are new. Each file is looked up once, and the broadcast
    file list is no larger than the listing used to read the envelopes.
    """
    file_keys = [BATCH, "file_name"]
    files = (
        envelopes.select(*file_keys).distinct().select("*", file_digest("file_name"))
    )
    loaded_files = (
        known_keys.join(F.broadcast(files), [BATCH, DIGEST])
        .select(*file_keys)
        .hint("rebalance")
    )
    loaded_files = stage(
        loaded_files, new_folder_path(envelopes.sparkSession, "taken", scratch_dir)
    )
    return (
        envelopes
        if loaded_files.isEmpty()
        else envelopes.join(F.broadcast(loaded_files), file_keys, "anti")
    )


def _digest(*columns: Column | str) -> Column:
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    return F.substring(digest, 1, _DIGEST_BYTES).alias(DIGEST)
