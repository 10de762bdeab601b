"""Reprocess quarantined messages against a different XSD."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.message import ARRIVAL_ORDER, DISPENSATION_KEY
from rxintake.names import quoted, unique_names
from rxintake.operators.decode import TEXT, VERSION
from rxintake.operators.dedupe import deduplicate_dispensations
from rxintake.operators.dispense import dispensations
from rxintake.operators.validate import accepted, is_accepted
from rxintake.plans.keys import DIGEST, build_key_digests, key_digest
from rxintake.plans.options import LoadOptions
from rxintake.plans.outputs import (
    BATCH,
    MANIFEST,
    is_complete,
    read_output,
    read_quarantine,
    record_state,
    read_stored_layout,
)
from rxintake.plans.staging import stage_outputs, stage_validation_results
from rxintake.plans.tables import MESSAGES, PATIENTS, QUARANTINE, TABLES, new_stamp
from rxintake.plans.writing import update_outputs, apply_pending_changes
from rxintake.sources.xsd import NEW_XSD, XsdSet
from rxintake.storage import exists, join_path, scratch_folder, stage


def replay_quarantine(
    spark: SparkSession,
    folders: str | Sequence[str],
    xsds: XsdSet,
    xsd_file: str | None = NEW_XSD,
    stamp: str | None = None,
) -> DataFrame:
    """Revalidate each batch's quarantine against ``xsd_file``, and release the valid envelopes.

    Released rows with new keys are inserted into the batch's tables using the stored layout, and
    new columns from the XSDs are added. Existing rows keep their values. An interrupted replay is
    safe to rerun. Returns one row per quarantined envelope, with its original ``reason``, whether
    it was ``released``, and ``n_inserted``, the number of rows it added to the messages table.
    """
    folders = [folders] if isinstance(folders, str) else list(folders)
    apply_pending_changes(spark, folders)
    table_names = [
        name
        for name in TABLES
        if all(exists(spark, join_path(f, name)) for f in folders)
    ]
    options = LoadOptions(
        stamp or new_stamp(), table_names, **read_stored_layout(spark, folders)
    )
    keyed_tables = [
        name for name in (MESSAGES, PATIENTS) if name == MESSAGES or name in table_names
    ]
    known_keys = build_key_digests(
        {name: read_output(spark, folders, name) for name in keyed_tables}
    )

    quarantine = read_quarantine(spark, *folders)
    (row_id,) = unique_names(["row_id"], quarantine.columns)
    envelopes = quarantine.drop(TEXT, VERSION).withColumn(
        row_id, F.monotonically_increasing_id()
    )
    with scratch_folder(spark, "replay") as scratch_dir:
        validation_df = stage_validation_results(
            envelopes, xsds, scratch_dir, options, xsd_file
        )
        rejected = validation_df.where(~is_accepted()).select(
            *map(quoted, quarantine.columns)
        )
        outputs = stage_outputs(
            validation_df, scratch_dir, options, known=known_keys
        ) | {QUARANTINE: rejected}
        del outputs[MANIFEST]
        outcomes = stage(
            _build_replay_outcomes(validation_df, outputs[MESSAGES], row_id)
        )
        for folder in folders:
            record_state(spark, [folder], options, is_complete(spark, folder))
        update_outputs(spark, outputs, folders, replacing=[QUARANTINE])
    return outcomes


def upgrade_load(
    spark: SparkSession, folders: str | Sequence[str], xsds: XsdSet
) -> DataFrame:
    """Apply extended XSDs to completed loads by replaying with the XSD for each message version."""
    return replay_quarantine(spark, folders, xsds, xsd_file=None)


def _build_replay_outcomes(
    validation_df: DataFrame, new_messages: DataFrame, row_id: str
) -> DataFrame:
    """Return the release status and inserted row count of each replayed envelope.

    Identical lines without an arrival number share a fallback ``envelope_id``, so their inserted
    rows are attributed to the first of those lines.
    """
    envelope_keys = [BATCH, "envelope_id"]
    records = dispensations(accepted(validation_df)).select(
        BATCH, *DISPENSATION_KEY, *ARRIVAL_ORDER
    )
    deduplicated = deduplicate_dispensations(records, [BATCH]).select(
        *envelope_keys, key_digest(MESSAGES, records)
    )
    inserted = deduplicated.join(
        build_key_digests({MESSAGES: new_messages}), [BATCH, DIGEST], "semi"
    )
    counts = inserted.groupBy(*envelope_keys).agg(F.count("*").alias("n_inserted"))
    first_row_ids = (
        validation_df.where(is_accepted())
        .groupBy(*envelope_keys)
        .agg(F.min(row_id).alias(row_id))
    )
    with_counts = validation_df.join(
        counts.join(first_row_ids, envelope_keys).drop(*envelope_keys), row_id, "left"
    )
    n_inserted = F.zeroifnull("n_inserted").alias("n_inserted")
    return with_counts.select(
        "envelope_id", "reason", is_accepted().alias("released"), n_inserted
    )
