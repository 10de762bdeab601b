"""Incrementally load envelope files into daily tables as they arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxintake.execution import (
    cluster_by_column,
    collect_distinct_values,
    run_concurrently,
)
from rxintake.names import quoted
from rxintake.operators.dedupe import (
    build_key_filter,
    prefilter_by_keys,
    build_duplicate_key_filter,
    split_by_filter,
)
from rxintake.operators.dispense import dispensations
from rxintake.operators.legacy import columnwise_fingerprints
from rxintake.operators.validate import accepted
from rxintake.plans.keys import DIGEST, build_key_digests, drop_known_files
from rxintake.plans.options import LoadOptions
from rxintake.plans.outputs import (
    BATCH,
    MANIFEST,
    SEGMENTS,
    batch_name,
    read_output,
    read_state,
    record_state,
    read_stored_layout,
)
from rxintake.plans.staging import DEDUP_KEY, stage_outputs, stage_validation_results
from rxintake.plans.tables import MESSAGES, PATIENTS, PRODUCTS, new_stamp
from rxintake.plans.writing import (
    update_outputs,
    compact_outputs,
    apply_pending_changes,
)
from rxintake.sinks import write_parquet
from rxintake.sources.xsd import XsdSet
from rxintake.storage import exists, join_path, scratch_folder, stage
from rxintake.streaming.deliveries import start

# Per-day index of dispensation, patient row and file digests.
KEY_INDEX = "_ledger/keys"

# Number of micro-batches appended to a day's index between compactions.
DELIVERIES_PER_COMPACTION = 16

_INDEXED_OUTPUTS = (MESSAGES, PATIENTS, MANIFEST)


def start_load(
    envelopes: DataFrame,
    xsds: XsdSet,
    folder: str,
    every: str | None = None,
    options: LoadOptions | None = None,
) -> StreamingQuery:
    """Incrementally load a stream of landing files into one ``folder/yyyyMMdd`` per day.

    Outputs and layout match the batch load, and each micro-batch gets its own load stamp. A
    micro-batch skips files already ingested for that day, including by a batch load, and appends
    only new rows, so files can arrive out of order and arbitrarily late. Deduplication reads a
    compact key index for each affected day instead of scanning the tables.
    """
    options = options or LoadOptions()
    if not options.writes_all or options.audit_path:
        raise ValueError("a stream writes all outputs, and no audit records")
    batched_df = envelopes.withColumn(
        BATCH, F.element_at(F.split("file_path", "/"), -2)
    )
    writer = batched_df.writeStream.foreachBatch(
        lambda micro_batch_df, _: load_micro_batch(
            micro_batch_df, folder, xsds, options
        )
    )
    return start(envelopes.sparkSession, writer, folder, every)


def load_micro_batch(
    envelopes: DataFrame, output_root: str, xsds: XsdSet, options: LoadOptions
) -> None:
    """Idempotently append complete landing files to the outputs of their ``batch``."""
    spark, options = envelopes.sparkSession, replace(options, stamp=new_stamp())
    with scratch_folder(spark, "delivery") as scratch_dir:
        validated_df = stage_validation_results(envelopes, xsds, scratch_dir, options)
        folders = [
            join_path(output_root, batch)
            for batch in collect_distinct_values(validated_df, BATCH)
        ]
        if read_stored_layout(spark, folders) not in ({}, options.layout):
            raise ValueError(
                f"{output_root} holds days in another layout than {options.layout}"
            )
        run_concurrently(
            spark,
            [partial(_prepare_day_index, spark, folder, options) for folder in folders],
        )

        known_keys_df = read_output(
            spark, folders, KEY_INDEX, f"{DIGEST} binary", missing_ok=True
        )
        unprocessed_df = drop_known_files(validated_df, known_keys_df, scratch_dir)
        outputs = stage_outputs(
            unprocessed_df, scratch_dir, options, xsds, known_keys_df
        )
        outputs[KEY_INDEX] = cluster_by_column(build_key_digests(outputs), BATCH)
        update_outputs(spark, outputs, folders)
        if options.legacy_fingerprint and folders:
            # Skipped files have no staged segments, but may come from an interrupted attempt.
            copies = (
                outputs[SEGMENTS]
                if unprocessed_df is validated_df
                else dispensations(accepted(validated_df))
            )
            _update_legacy_fingerprints(copies, folders, scratch_dir)


def _prepare_day_index(spark: SparkSession, folder: str, options: LoadOptions) -> None:
    """Rebuild or compact a day's key index as needed.

    Any other job that writes the day clears ``indexed_deliveries``, which forces a rebuild.
    """
    apply_pending_changes(spark, [folder])
    state = read_state(spark, folder)
    n_indexed = state.get("indexed_deliveries", 0)
    if n_indexed == 0:
        existing_outputs = [
            name for name in _INDEXED_OUTPUTS if exists(spark, join_path(folder, name))
        ]
        if existing_outputs:
            digests_df = build_key_digests(
                {name: read_output(spark, [folder], name) for name in existing_outputs}
            )
            write_parquet(
                digests_df.select(DIGEST).hint("rebalance"),
                join_path(folder, KEY_INDEX),
            )
    elif n_indexed % DELIVERIES_PER_COMPACTION == 0:
        compact_outputs(spark, [folder], [KEY_INDEX])
    is_complete = state.get("complete", False)
    record_state(
        spark, [folder], options, is_complete, indexed_deliveries=n_indexed + 1
    )


def _update_legacy_fingerprints(
    copies: DataFrame, folders: Sequence[str], scratch_dir: str
) -> None:
    """Recompute the legacy fingerprints of previously stored rows to include ``copies``.

    This changes stored values, so the product table of each affected day is rewritten.
    """
    spark = copies.sparkSession
    key_cols = list(DEDUP_KEY)
    ledger_df = read_output(spark, folders, SEGMENTS)
    duplicate_filter = build_duplicate_key_filter(
        prefilter_by_keys(ledger_df, copies, key_cols), key_cols
    )
    duplicate_filter = stage(duplicate_filter, join_path(scratch_dir, "stored-repeats"))
    if duplicate_filter.isEmpty():
        return
    segments_df, copies = (
        split_by_filter(df, duplicate_filter, key_cols)[0] for df in (ledger_df, copies)
    )
    segments_df = stage(
        segments_df.join(copies, key_cols, "semi"), join_path(scratch_dir, "concerned")
    )
    expected_df = (
        columnwise_fingerprints(segments_df, [BATCH])
        .where("n_copies > 1")
        .drop("n_copies")
    )
    expected_df = expected_df.withColumnRenamed("compoundsID", "due_compoundsID")
    stored_df = prefilter_by_keys(
        read_output(spark, folders, PRODUCTS), segments_df, key_cols
    )
    outdated_df = (
        expected_df.join(stored_df, key_cols)
        .where("compoundsID != due_compoundsID")
        .select(expected_df.columns)
    )
    changes_df = stage(outdated_df.distinct(), join_path(scratch_dir, "changes"))

    changed_batches = collect_distinct_values(changes_df, BATCH)
    folders = [folder for folder in folders if batch_name(folder) in changed_batches]
    if folders:
        products_df = read_output(spark, folders, PRODUCTS)
        candidates_df, unchanged_df = split_by_filter(
            products_df, build_key_filter(changes_df, key_cols), key_cols
        )
        joined_df = cluster_by_column(
            candidates_df.join(changes_df, key_cols, "left"), BATCH
        )
        updated_df = joined_df.withColumn(
            "compoundsID", F.coalesce("due_compoundsID", "compoundsID")
        )
        outputs = {
            PRODUCTS: unchanged_df.union(
                updated_df.select(*map(quoted, products_df.columns))
            )
        }
        update_outputs(spark, outputs, folders, replacing=[PRODUCTS])
