"""Load envelopes into the six tables and the quarantine, in folders or in a database."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.execution import collect_distinct_values
from rxintake.operators.dispense import dispensations, with_product_count
from rxintake.operators.validate import ACCEPTED
from rxintake.plans.audit import build_audit_records
from rxintake.plans.options import LoadOptions
from rxintake.plans.outputs import (
    BATCH,
    batch_name,
    batch_from_day,
    day_folders,
    day_from_batch,
    read_output,
    record_state,
    read_stored_layout,
)
from rxintake.plans.staging import stage_outputs, stage_validation_results
from rxintake.plans.tables import (
    OUTPUTS,
    TABLES,
    catalog_name,
    new_stamp,
    get_available_tables,
)
from rxintake.plans.writing import apply_pending_changes, write_outputs
from rxintake.sinks import append_parquet, logged_step, publish_tables
from rxintake.sources.xsd import XsdSet
from rxintake.storage import scratch_folder


def load_batch(
    envelopes: DataFrame, folder: str, xsds: XsdSet, options: LoadOptions | None = None
) -> None:
    """Load all envelopes as one batch, overwriting the outputs in ``folder``."""
    _load(
        _with_batch_column(envelopes, folder), [folder], xsds, options or LoadOptions()
    )


def load_days(
    envelopes: DataFrame,
    output_root: str,
    days: Sequence[date],
    xsds: XsdSet,
    options: LoadOptions | None = None,
) -> None:
    """Load each ``batch_day`` in ``days`` as its own batch into ``output_root/yyyyMMdd``.

    Rows are deduplicated within each day only, and the folders of other days are not modified.
    """
    selected = envelopes.where(F.col("batch_day").isin(list(days))).select(
        "*", batch_from_day()
    )
    _load(selected, day_folders(output_root, days), xsds, options or LoadOptions())


def load_stage(
    staged_df: DataFrame, folder: str, stamp: str | None = None
) -> list[str]:
    """Finish a load from already parsed messages, and return the names of the outputs written.

    ``staged_df`` holds the envelope columns and a ``parsed`` message struct with any schema. A
    child table is skipped if its nested field is missing from that schema. Staging data left by a
    failed load also has each envelope's ``status``, in which case the quarantine is written too.
    If the data spans several days, only the day matching the name of ``folder`` is loaded.
    """
    spark = staged_df.sparkSession
    stamp = stamp or new_stamp()
    output_names = OUTPUTS
    if "status" not in staged_df.columns:
        output_names = get_available_tables(dispensations(staged_df))
        staged_df = staged_df.withColumn("status", F.lit(ACCEPTED))
    validation_df = with_product_count(_filter_to_batch(staged_df, folder))
    with logged_step("load", BatchDate=stamp), scratch_folder(
        spark, "load"
    ) as scratch_dir:
        options = LoadOptions(stamp, output_names)
        outputs = stage_outputs(validation_df, scratch_dir, options)
        record_state(spark, [folder], options, complete=False)
        write_outputs(spark, outputs, [folder])
        record_state(spark, [folder], options, complete=True)
    return list(output_names)


def publish_batch(
    envelopes: DataFrame,
    database: str,
    xsds: XsdSet,
    location: str | None = None,
    options: LoadOptions | None = None,
) -> list[str]:
    """Load all envelopes as one batch into six managed tables, and return their qualified names.

    Existing tables are overwritten. The database is created if it does not exist, at ``location``
    if given. The session's current database is unchanged.
    """
    spark = envelopes.sparkSession
    options = replace(options or LoadOptions(), outputs=TABLES)
    with logged_step("publish", BatchDate=options.stamp), scratch_folder(
        spark, "load"
    ) as scratch_dir:
        batch_df = _with_batch_column(envelopes, database)
        validation_df = stage_validation_results(batch_df, xsds, scratch_dir, options)
        outputs = stage_outputs(validation_df, scratch_dir, options)
        tables = {catalog_name(name): outputs[name].drop(BATCH) for name in TABLES}
        publish_tables(spark, tables, database, location)
    return [f"{database}.{name}" for name in tables]


def publish_days(
    spark: SparkSession,
    output_root: str,
    days: Sequence[date],
    database: str,
    location: str | None = None,
) -> list[str]:
    """Publish loaded days together as six managed tables with a ``batch_day`` column.

    The tables use the days' stored layout, which must be the same for all days.
    """
    folders = day_folders(output_root, days)
    apply_pending_changes(spark, folders)
    read_stored_layout(spark, folders)
    stored_tables = {
        catalog_name(name): read_output(spark, folders, name) for name in TABLES
    }
    tables = {
        name: df.select("*", day_from_batch()).drop(BATCH)
        for name, df in stored_tables.items()
    }
    publish_tables(spark, tables, database, location)
    return [f"{database}.{name}" for name in tables]


def _load(
    envelopes: DataFrame, folders: Sequence[str], xsds: XsdSet, options: LoadOptions
) -> None:
    """Validate, stage and write envelopes. Existing output is intact until all rows are staged."""
    spark = envelopes.sparkSession
    stamp = options.stamp
    with logged_step("load", BatchDate=stamp), scratch_folder(
        spark, "load"
    ) as scratch_dir:
        validation_df = stage_validation_results(envelopes, xsds, scratch_dir, options)
        outputs = stage_outputs(validation_df, scratch_dir, options, xsds)
        record_state(spark, folders, options, complete=False)
        write_outputs(spark, outputs, folders)
        if options.audit_path:
            append_parquet(
                build_audit_records(validation_df, folders, stamp), options.audit_path
            )
        if options.writes_all:
            record_state(spark, folders, options, complete=True)


def _with_batch_column(df: DataFrame, folder: str) -> DataFrame:
    return df.withColumn(BATCH, F.lit(batch_name(folder)))


def _filter_to_batch(staged_df: DataFrame, folder: str) -> DataFrame:
    batches = (
        collect_distinct_values(staged_df, BATCH) if BATCH in staged_df.columns else []
    )
    if len(batches) <= 1:
        return _with_batch_column(staged_df, folder)
    if batch_name(folder) not in batches:
        raise ValueError(
            f"the folder must be named after one of the stage's batches: {batches}"
        )
    return staged_df.where(F.col(BATCH) == batch_name(folder))
