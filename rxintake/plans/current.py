"""The current state of each dispensation, after all creates, updates and deletes.

The table is partitioned by landing day, and each partition holds that day's latest record per GUID.
A merge reads and writes only its own day's partition. Readers deduplicate across partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.execution import cluster_by_column, collect_distinct_values
from rxintake.functions.operations import is_delete, precedence_order
from rxintake.message import ARRIVAL_ORDER, GUID
from rxintake.operators.dedupe import get_latest_per_key
from rxintake.operators.dispense import dispensations
from rxintake.operators.validate import parse_accepted_messages
from rxintake.sinks import replace_partitions
from rxintake.sources.xsd import XsdSet
from rxintake.storage import (
    split_by_day,
    join_path,
    read_or_empty,
    scratch_folder,
    stage,
)

STATE_COLUMNS = f"""
    {GUID} string, envelope_id bigint, position int, messageID string, messageCreateDate string,
    nihiiPharmacyNumber string, patient string, cnk string, numberOfUnits int, operation string
"""


def get_current_dispensations(records: DataFrame) -> DataFrame:
    """Return the latest product and pharmacy per non-null GUID, excluding deleted GUIDs."""
    with_guid = records.where(F.col(GUID).isNotNull()).select(
        GUID,
        *ARRIVAL_ORDER,
        "messageCreateDate",
        "operation",
        "nihiiPharmacyNumber",
        "dispensedWithPrescription",
        "product",
    )
    return get_latest_per_key(with_guid, [GUID], precedence_order()).where(~is_delete())


def extract_changes(envelopes: DataFrame, xsds: XsdSet) -> DataFrame:
    """Return all dispensation records with a GUID, in the table's schema plus ``batch_day``."""
    records = dispensations(
        parse_accepted_messages(envelopes, xsds, GUID, "cnk", "numberOfUnits")
    )
    return records.where(F.col(GUID).isNotNull()).select(
        GUID,
        *ARRIVAL_ORDER,
        "messageID",
        "messageCreateDate",
        "nihiiPharmacyNumber",
        "patient",
        "product.cnk",
        "product.dispensation.numberOfUnits",
        "operation",
        "batch_day",
    )


def merge_days(envelopes: DataFrame, xsds: XsdSet, path: str) -> None:
    """Merge envelopes into the table at ``path``, with one commit per landing day.

    Deletes are kept as tombstones, so a late-arriving create cannot restore a deleted dispensation.
    The merge is idempotent, and the resulting dispensations do not depend on the order of the days.
    """
    for _, changes in split_by_day(
        _get_latest_per_day(extract_changes(envelopes, xsds)), "batch_day"
    ):
        _merge(changes, path)


def merge_at_once(envelopes: DataFrame, xsds: XsdSet, path: str) -> None:
    """Merge like :func:`merge_days`, but in a single commit, which is faster for backfills."""
    with scratch_folder(envelopes.sparkSession, "changes") as scratch_dir:
        _merge(
            stage(extract_changes(envelopes, xsds), join_path(scratch_dir, "changes")),
            path,
        )


def compact(spark: SparkSession, path: str) -> None:
    """Rewrite partitions without superseded records, preserving current state. Run periodically."""
    replace_partitions(
        cluster_by_column(read_states(spark, path), "batch_day"), path, "batch_day"
    )


def read_states(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest record per GUID with its landing day, including tombstones."""
    return get_latest_per_key(
        _read_changes(spark, path), [GUID], [*precedence_order(), "batch_day"]
    )


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read the current dispensations, excluding deleted ones."""
    return drop_tombstones(read_states(spark, path).drop("batch_day"))


def drop_tombstones(states: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the columns used only for merging."""
    return states.where(~is_delete()).drop("position", "operation")


def _read_changes(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, f"{STATE_COLUMNS}, batch_day date")


def _get_latest_per_day(records: DataFrame) -> DataFrame:
    return get_latest_per_key(records, [GUID, "batch_day"], precedence_order())


def _merge(changes: DataFrame, path: str) -> None:
    is_affected = F.col("batch_day").isin(collect_distinct_values(changes, "batch_day"))
    combined = (
        _read_changes(changes.sparkSession, path)
        .where(is_affected)
        .unionByName(changes)
    )
    replace_partitions(_get_latest_per_day(combined), path, "batch_day")
