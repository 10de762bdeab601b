"""Streaming views of the dispensations in an envelope stream. Neither view drops late data.

Both store one aggregate per key as state, so bursts of resends are partially aggregated before
the shuffle. Each record is tagged with its micro-batch ID to identify what that micro-batch
changed. Results do not depend on wall-clock time.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxintake.execution import collect_distinct_values
from rxintake.functions.operations import is_delete, precedence_order
from rxintake.message import ARRIVAL_ORDER, DISPENSATION_KEY, GUID
from rxintake.operators.dedupe import get_latest_per_key, prefilter_by_keys
from rxintake.operators.dispense import dispensations
from rxintake.operators.validate import parse_accepted_messages
from rxintake.plans.current import STATE_COLUMNS, extract_changes, drop_tombstones
from rxintake.sources.xsd import XsdSet
from rxintake.storage import join_path, read_or_empty, scratch_folder, stage
from rxintake.streaming.deliveries import (
    MICRO_BATCH_COLUMN,
    read_micro_batches,
    read_snapshot,
    start,
    with_micro_batch_id,
    write_delivery,
    write_snapshot,
)

WINNERS = "winners"
TOTALS = "totals"

_FIRST_COPY_COLUMNS = f"""
    messageID string, sessionID string, {GUID} string,
    envelope_id bigint, cnk string, numberOfUnits int
"""
_TOTAL_COLUMNS = (
    "nihiiPharmacyNumber string, n_live bigint, n_deleted bigint, n_units bigint"
)


def start_first_copies(
    envelopes: DataFrame, xsds: XsdSet, folder: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate dispensations, appending each to ``folder`` when its key first appears."""
    dispensations_df = dispensations(
        parse_accepted_messages(envelopes, xsds, GUID, "cnk", "numberOfUnits")
    )
    record = F.struct(
        "envelope_id", "product.cnk", "product.dispensation.numberOfUnits"
    )
    first_records_df = (
        with_micro_batch_id(dispensations_df, "delivered")
        .groupBy(*DISPENSATION_KEY)
        .agg(
            F.min_by(record, F.struct(*ARRIVAL_ORDER)).alias("copy"),
            (F.min("delivered") == F.max("delivered")).alias("is_new"),
        )
    )

    def append_new_records(updated: DataFrame, number: int) -> None:
        write_delivery(
            updated.where("is_new").select(*DISPENSATION_KEY, "copy.*"), folder, number
        )

    writer = first_records_df.writeStream.outputMode("update").foreachBatch(
        append_new_records
    )
    return start(envelopes.sparkSession, writer, folder, every)


def read_first_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row for each dispensation ingested so far."""
    return read_or_empty(spark, folder, _FIRST_COPY_COLUMNS).drop(MICRO_BATCH_COLUMN)


def start_live_totals(
    envelopes: DataFrame, xsds: XsdSet, folder: str, every: str | None = None
) -> StreamingQuery:
    """Apply creates, updates and deletes to maintain running totals per pharmacy.

    A record that becomes its GUID's current (highest-precedence) version is appended to
    ``folder/winners``. Its contribution is added to ``folder/totals``, and that of the superseded
    version is subtracted. Only the totals are rewritten. The state tracks which micro-batches
    contained each GUID, so only those are scanned for the superseded version.
    """
    changes_df = with_micro_batch_id(
        extract_changes(envelopes, xsds).drop("batch_day"), "delivered"
    )
    state_df = changes_df.groupBy(GUID).agg(
        F.max_by(
            F.struct("*"), F.struct(*precedence_order(), -F.col("delivered"))
        ).alias("winner"),
        F.collect_set("delivered").alias("deliveries"),
    )
    writer = state_df.writeStream.outputMode("update").foreachBatch(
        partial(_update_live_totals, folder)
    )
    return start(envelopes.sparkSession, writer, folder, every)


def read_live_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each pharmacy's live and deleted dispensation counts and its total live units."""
    return read_snapshot(spark, join_path(folder, TOTALS), _TOTAL_COLUMNS)


def read_live_dispensations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records behind the live totals: each GUID's current version, excluding deletes."""
    versions_df = read_or_empty(spark, join_path(folder, WINNERS), STATE_COLUMNS).drop(
        MICRO_BATCH_COLUMN
    )
    return drop_tombstones(get_latest_per_key(versions_df, [GUID], precedence_order()))


def _update_live_totals(folder: str, updated: DataFrame, number: int) -> None:
    spark = updated.sparkSession
    log_path = join_path(folder, WINNERS)
    totals_path = join_path(folder, TOTALS)
    changed_df = updated.where(F.col("winner.delivered") == number)
    with scratch_folder(spark, "winners") as scratch_dir:
        current_df = stage(
            changed_df.select("winner.*", "deliveries"), join_path(scratch_dir, WINNERS)
        )
        write_delivery(
            current_df.drop("deliveries").hint("rebalance"), log_path, number
        )
        totals_df = (
            read_snapshot(spark, totals_path, _TOTAL_COLUMNS, number - 1)
            .unionByName(_compute_total_deltas(current_df, sign=1))
            .unionByName(
                _compute_total_deltas(
                    _read_previous_winners(current_df, log_path, number), sign=-1
                )
            )
            .groupBy("nihiiPharmacyNumber")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("n_live", "n_deleted", "n_units")
                ]
            )
        )
        write_snapshot(totals_df.where("n_live + n_deleted > 0"), totals_path, number)


def _read_previous_winners(
    current_df: DataFrame, log_path: str, number: int
) -> DataFrame:
    """Return the superseded version of each GUID that also appeared in an earlier micro-batch."""
    amended_df = current_df.where(F.size("deliveries") > 1)
    batch_ids = collect_distinct_values(
        amended_df, F.explode(F.array_remove("deliveries", number))
    )
    log_df = read_micro_batches(
        current_df.sparkSession,
        log_path,
        f"{STATE_COLUMNS}, delivered bigint",
        batch_ids,
    )
    candidates_df = prefilter_by_keys(log_df, amended_df, [GUID])
    return get_latest_per_key(
        candidates_df.join(amended_df, GUID, "left_semi"), [GUID], ["delivered"]
    )


def _compute_total_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
    live_delta = F.when(is_delete(), 0).otherwise(sign)
    return versions_df.select(
        "nihiiPharmacyNumber",
        live_delta.alias("n_live"),
        (sign - live_delta).alias("n_deleted"),
        (live_delta * F.zeroifnull("numberOfUnits")).alias("n_units"),
    )
