"""Queries that run end-to-end loads and daily table maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.plans import current, patient_history, session_days, tables
from rxintake.plans.load import load_batch, load_days, load_stage
from rxintake.plans.manifest import read_manifests
from rxintake.plans.options import LoadOptions
from rxintake.plans.outputs import (
    count_outputs,
    day_folders,
    day_from_batch,
    read_tables,
)
from rxintake.plans.replay import replay_quarantine, upgrade_load
from rxintake.plans.tables import MESSAGES, QUARANTINE
from rxintake.queries import inputs
from rxintake.reports.integrity import (
    check_stamps,
    check_tables,
    compare_loads,
    describe_outputs,
)
from rxintake.sources.tables import (
    read_envelopes,
    read_pilot_xsds,
    read_table,
    read_xsds,
)
from rxintake.storage import join_path, new_folder_path, stage

# Maps each output table to the data directory table holding its rows from earlier daily loads.
_STORED_TABLES = {
    tables.MESSAGES: "stored_messages",
    tables.PATIENTS: "stored_patient",
    tables.PRODUCTS: "stored_product",
    tables.PRESCRIBERS: "stored_hcparty",
    tables.METADATA: "stored_metadata",
    tables.CARE_ACTIVITIES: "stored_care",
}


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all envelopes with schema inference and profile each leaf field written."""
    folder = new_folder_path(spark, "inferred")
    options = LoadOptions(infer_schema=True)
    load_batch(
        read_envelopes(spark, data_dir), folder, read_xsds(spark, data_dir), options
    )
    return _describe_load(spark, folder)


def xsd_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pilot feed and count values per leaf field before and after upgrading its XSD."""
    folder = new_folder_path(spark, "pilot")
    pilot_envelopes = read_envelopes(spark, data_dir, "pilot_envelopes")
    load_batch(pilot_envelopes, folder, read_xsds(spark, data_dir))
    n_before = F.col("n_values").alias("n_before")
    before = stage(_describe_load(spark, folder).select("output", "path", n_before))
    upgrade_load(spark, folder, read_pilot_xsds(spark, data_dir))
    after = _describe_load(spark, folder).withColumnRenamed("n_values", "n_after")
    field_stats = after.join(before, ["output", "path"], "left").fillna(0, "n_before")
    return field_stats.select(
        "output",
        "path",
        "leaf_type",
        "n_before",
        "n_after",
        "n_distinct",
        "total_length",
    )


def load_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing day and return the files, versions and fields recorded in its manifest."""
    root = new_folder_path(spark, "days")
    days = inputs.read_landing_days(spark, data_dir)
    options = LoadOptions(record_fields=True)
    load_days(
        read_envelopes(spark, data_dir), root, days, read_xsds(spark, data_dir), options
    )
    manifests = read_manifests(spark, day_folders(root, days))
    return manifests.select(
        day_from_batch(), "kind", "name", "n_envelopes", "field_type", "is_array"
    )


def stored_table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored daily load for duplicate, missing, orphaned or inconsistent keys."""
    stored = {
        name: read_table(spark, data_dir, table)
        for name, table in _STORED_TABLES.items()
    }
    return check_tables(stored, ["load_day"]).union(check_stamps(stored, ["load_day"]))


def resume_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a load from the parsed ``staged_messages`` and return counts per table written."""
    folder = new_folder_path(spark, "resumed")
    written_outputs = load_stage(read_table(spark, data_dir, "staged_messages"), folder)
    return count_outputs(spark, [folder], written_outputs).select(
        "output", "n_rows", "n_messages"
    )


def audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each landing day with auditing enabled and return input/output row counts per step."""
    root = new_folder_path(spark, "days")
    options = LoadOptions(audit_path=join_path(root, "audit.parquet"))
    days = inputs.read_landing_days(spark, data_dir)
    load_days(
        read_envelopes(spark, data_dir), root, days, read_xsds(spark, data_dir), options
    )
    audit = spark.read.parquet(options.audit_path)
    return audit.select(day_from_batch(), "step", "rows_in", "rows_out")


def table_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all envelopes and count duplicate, orphaned and missing keys in the six tables."""
    folder = new_folder_path(spark, "checked")
    load_batch(read_envelopes(spark, data_dir), folder, read_xsds(spark, data_dir))
    return check_tables(read_tables(spark, folder))


def load_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loads with and without schema inference and the legacy fingerprint, per column."""
    envelopes = read_envelopes(spark, data_dir)
    xsds = read_xsds(spark, data_dir)
    old_folder = new_folder_path(spark, "old")
    new_folder = new_folder_path(spark, "new")
    load_batch(
        envelopes,
        old_folder,
        xsds,
        LoadOptions(infer_schema=True, legacy_fingerprint=True),
    )
    load_batch(envelopes, new_folder, xsds)
    return compare_loads(read_tables(spark, old_folder), read_tables(spark, new_folder))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all envelopes, then replay the quarantined records against the newer XSD."""
    folder = new_folder_path(spark, "replay")
    xsds = read_xsds(spark, data_dir)
    options = LoadOptions(outputs=(MESSAGES, QUARANTINE))
    load_batch(read_envelopes(spark, data_dir), folder, xsds, options)
    return replay_quarantine(spark, folder, xsds)


def merge_current_dispensations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's inserts, updates and deletes into one table and return its current state."""
    path = new_folder_path(spark, "current")
    current.merge_days(
        read_envelopes(spark, data_dir), read_xsds(spark, data_dir), path
    )
    return current.read_current(spark, path)


def merge_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's patient attributes into a history table with validity periods."""
    path = new_folder_path(spark, "history")
    patient_history.merge_days(
        read_envelopes(spark, data_dir), read_xsds(spark, data_dir), path
    )
    return patient_history.read_history(spark, path)


def backfill_session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each landing day into a table partitioned by session day and report arrival lag."""
    path = new_folder_path(spark, "session-days")
    session_days.add_days(
        read_envelopes(spark, data_dir), read_xsds(spark, data_dir), path
    )
    return session_days.lateness_by_session_day(spark, path)


def _describe_load(spark: SparkSession, folder: str) -> DataFrame:
    quarantined = spark.read.text(join_path(folder, QUARANTINE)).select()
    return describe_outputs(read_tables(spark, folder) | {QUARANTINE: quarantined})
