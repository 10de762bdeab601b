"""Match rejected envelopes with their subsequent valid resends.

Each micro-batch logs a compact validation result per envelope, partitioned by arrival date, and is
joined with the logged results for nearby dates. There is no watermark, so files can arrive
arbitrarily late.
"""

from __future__ import annotations

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxintake.execution import collect_distinct_values
from rxintake.operators.dedupe import prefilter_by_keys
from rxintake.operators.skew import with_group_aggregates
from rxintake.operators.validate import is_accepted, validate
from rxintake.reports.validation import extract_message_id
from rxintake.sources.xsd import XsdSet
from rxintake.storage import join_path, read_or_empty, scratch_folder, stage
from rxintake.streaming.deliveries import (
    MICRO_BATCH_COLUMN,
    read_day_partitions,
    start,
    write_by_day,
    write_delivery,
)

VERDICTS = "verdicts"
PAIRS = "pairs"

# Target number of envelopes per salt bucket, for one message ID on each side of the join.
BLOCK_SIZE = 1024

_PAIR_COLUMNS = (
    "rejected_id bigint, accepted_id bigint, messageID string, wait_seconds bigint"
)


def start_resend_pairs(
    envelopes: DataFrame,
    xsds: XsdSet,
    folder: str,
    within: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Append each pair of a rejected envelope and an accepted resend with the same message ID.

    The resend must arrive at most ``within`` after the rejected envelope. Envelopes without a
    message ID or arrival time are still logged to ``folder/verdicts``, but are never matched.
    """
    verdicts = validate(envelopes, xsds).select(
        "envelope_id", "received_at", extract_message_id(), "status"
    )
    writer = verdicts.writeStream.foreachBatch(partial(_match_resends, folder, within))
    return start(envelopes.sparkSession, writer, folder, every)


def read_resend_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairs matched so far, with the rejection-to-resend delay in whole seconds."""
    return read_or_empty(spark, join_path(folder, PAIRS), _PAIR_COLUMNS).drop(
        MICRO_BATCH_COLUMN
    )


def _match_resends(
    folder: str, within: timedelta, verdicts: DataFrame, number: int
) -> None:
    """Log validation results and write each pair in the micro-batch that completes it."""
    spark = verdicts.sparkSession
    log_path = join_path(folder, VERDICTS)
    day = F.col("received_at").cast("date")
    window_days = math.ceil(within / timedelta(days=1))
    with scratch_folder(spark, "resends") as scratch_dir:
        new_df = stage(verdicts, join_path(scratch_dir, VERDICTS))
        write_by_day(new_df, log_path, number, day)
        offsets = [timedelta(offset) for offset in range(-window_days, window_days + 1)]
        days = {
            arrival_day + offset
            for arrival_day in collect_distinct_values(new_df, day)
            for offset in offsets
        }
        history_df = prefilter_by_keys(
            read_day_partitions(spark, log_path, new_df.schema, days, number),
            new_df,
            ["messageID"],
        )
        combined_df = new_df.withColumn("is_new", F.lit(True)).union(
            history_df.withColumn("is_new", F.lit(False))
        )
        candidates_df = stage(
            _with_block_counts(combined_df), join_path(scratch_dir, "blocks")
        )
        write_delivery(_pairs(candidates_df, within), join_path(folder, PAIRS), number)


def _with_block_counts(verdicts: DataFrame) -> DataFrame:
    """Add salt bucket counts, keeping only message IDs with both rejected and accepted envelopes.

    Only a message ID stuck in a retry loop gets multiple buckets.
    """
    bucket_counts = [
        F.ceil(F.count_if(~is_accepted()) / BLOCK_SIZE).alias("n_rows"),
        F.ceil(F.count_if(is_accepted()) / BLOCK_SIZE).alias("n_columns"),
    ]
    has_both_outcomes = (F.col("n_rows") > 0) & (F.col("n_columns") > 0)
    return with_group_aggregates(
        verdicts, ["messageID"], bucket_counts, "envelope_id", having=has_both_outcomes
    )


def _pairs(verdicts: DataFrame, within: timedelta) -> DataFrame:
    def assign_salt(count_col: str) -> Column:
        return F.pmod(F.xxhash64("envelope_id"), count_col)

    def explode_salts(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def build_join_side(
        alias: str, condition: Column, row_salt: Column, column_salt: Column
    ) -> DataFrame:
        envelope = F.struct("envelope_id", "received_at", "is_new").alias(alias)
        join_keys = "messageID", row_salt.alias("row"), column_salt.alias("column")
        return verdicts.where(condition).select(*join_keys, envelope)

    rejected_df = build_join_side(
        "failed", ~is_accepted(), assign_salt("n_rows"), explode_salts("n_columns")
    )
    accepted_df = build_join_side(
        "passed", is_accepted(), explode_salts("n_rows"), assign_salt("n_columns")
    )
    delay_micros = _to_epoch_micros("passed.received_at") - _to_epoch_micros(
        "failed.received_at"
    )
    return (
        rejected_df.join(accepted_df, ["messageID", "row", "column"])
        .where(F.col("failed.is_new") | F.col("passed.is_new"))
        .where(delay_micros.between(0, within // timedelta(microseconds=1)))
        .select(
            F.col("failed.envelope_id").alias("rejected_id"),
            F.col("passed.envelope_id").alias("accepted_id"),
            "messageID",
            F.floor(delay_micros / 1_000_000).alias("wait_seconds"),
        )
    )


def _to_epoch_micros(time: str) -> Column:
    return F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), time
    )
