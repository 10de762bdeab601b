"""Monitoring queries over an envelope stream. None of them drops late data."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rxintake.execution import collect_distinct_values, run_concurrently
from rxintake.functions.text import parse_local_time
from rxintake.operators.decode import VERSION, decode
from rxintake.operators.dedupe import null_safe_anti_join
from rxintake.operators.dispense import extract_sessions
from rxintake.operators.validate import (
    BAD_BASE64,
    INVALID_XML,
    MISSING_PAYLOAD,
    parse_accepted_messages,
    is_accepted,
    validate,
)
from rxintake.reports.structure import extract_path_usage
from rxintake.sources.xsd import XsdSet
from rxintake.storage import join_path, read_or_empty, scratch_folder, stage
from rxintake.streaming.deliveries import (
    read_day_partitions,
    read_snapshot,
    start,
    write_by_day,
    write_delivery,
    write_snapshot,
)

LATE_ENVELOPES = "late_envelopes"
TIMELY_MESSAGES = "timely_messages"
UNSTAMPED_ENVELOPES = "unstamped_envelopes"

_SUMMARY = "summary"
_REJECTION_REASONS = (MISSING_PAYLOAD, BAD_BASE64, INVALID_XML)
_PHARMACY_HOUR_KEY = ("nihiiPharmacyNumber", "hour_start")


def start_hourly_rejections(
    envelopes: DataFrame, xsds: XsdSet, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count envelopes and rejections by arrival hour, keeping one state row per hour."""
    hourly_counts_df = (
        validate(envelopes, xsds)
        .groupBy(_truncate_to_hour(F.col("received_at")))
        .agg(
            F.count("*").alias("n_envelopes"),
            *[
                F.count_if(F.col("status") == reason).alias(f"n_{reason}")
                for reason in _REJECTION_REASONS
            ],
            (F.count_if(~is_accepted()) / F.count("*")).alias("reject_rate"),
        )
    )
    return _start_summary_query(hourly_counts_df, folder, every)


def read_hourly_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Return the envelope count and rejection counts by reason for each arrival hour."""
    count_fields = ", ".join(
        f"n_{name} bigint" for name in ("envelopes", *_REJECTION_REASONS)
    )
    schema = f"hour_start timestamp_ntz, {count_fields}, reject_rate double"
    return read_snapshot(spark, join_path(folder, _SUMMARY), schema)


def start_path_register(
    envelopes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track all element paths in well-formed messages, keeping one state row per path."""
    path_stats_df = (
        extract_path_usage(decode(envelopes), ["envelope_id", VERSION])
        .groupBy("path")
        .agg(
            F.min("envelope_id").alias("first_envelope_id"),
            F.min_by(VERSION, "envelope_id").alias("first_version"),
            F.count("*").alias("n_envelopes"),
            F.max("repeats").alias("max_repeats"),
        )
    )
    return _start_summary_query(path_stats_df, folder, every)


def read_path_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return each element path seen so far, with its first envelope and usage statistics."""
    schema = """
        path string, first_envelope_id bigint, first_version string,
        n_envelopes bigint, max_repeats int
    """
    return read_snapshot(spark, join_path(folder, _SUMMARY), schema)


def start_pharmacy_hours(
    envelopes: DataFrame,
    xsds: XsdSet,
    folder: str,
    grace: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Record accepted messages by pharmacy and session hour.

    Envelopes that arrive more than ``grace`` after their session are routed to ``late_envelopes``,
    and those without an arrival time to ``unstamped_envelopes``. Lateness is computed from each
    envelope's timestamps rather than a watermark, so micro-batch order does not matter.
    """
    session_time = parse_local_time("sessionDateTime")
    sessions_df = (
        extract_sessions(parse_accepted_messages(envelopes, xsds))
        .where(session_time.isNotNull())
        .select("*", _truncate_to_hour(session_time))
        .withColumn("is_late", F.col("received_at") > session_time + F.lit(grace))
        .drop("dispensed")
    )
    writer = sessions_df.writeStream.foreachBatch(partial(_route_by_lateness, folder))
    return start(envelopes.sparkSession, writer, folder, every)


def read_pharmacy_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts of on-time messages and late envelopes per pharmacy and session hour."""

    def read_with_late_flag(table: str) -> DataFrame:
        schema = "nihiiPharmacyNumber string, hour_start timestamp_ntz"
        df = read_or_empty(spark, join_path(folder, table), schema)
        return df.select(
            *_PHARMACY_HOUR_KEY, F.lit(table == LATE_ENVELOPES).alias("is_late")
        )

    is_late = F.col("is_late")
    grouped = (
        read_with_late_flag(TIMELY_MESSAGES)
        .union(read_with_late_flag(LATE_ENVELOPES))
        .groupBy(*_PHARMACY_HOUR_KEY)
    )
    return grouped.agg(
        F.count_if(~is_late).alias("n_messages"), F.count_if(is_late).alias("n_late")
    )


def _route_by_lateness(folder: str, rows: DataFrame, number: int) -> None:
    """Route late and unstamped envelopes to their own tables, and append new on-time messages.

    On-time messages fall within the last day or two, so only those day partitions are scanned
    for duplicates.
    """
    spark = rows.sparkSession
    table = join_path(folder, TIMELY_MESSAGES)
    day = F.col("hour_start").cast("date")
    with scratch_folder(spark, "sessions") as scratch_dir:
        staged_df = stage(rows, join_path(scratch_dir, "sessions"))
        late_df = staged_df.where("is_late").drop("is_late")
        unstamped_df = staged_df.where(F.isnull("is_late")).drop("is_late")
        on_time_df = staged_df.where(~F.col("is_late")).select(
            *_PHARMACY_HOUR_KEY, "messageID"
        )
        existing_df = read_day_partitions(
            spark,
            table,
            on_time_df.schema,
            collect_distinct_values(on_time_df, day),
            before=number,
        )
        new_df = null_safe_anti_join(
            on_time_df.distinct(), existing_df, on_time_df.columns
        )
        writes = [
            partial(write_by_day, new_df, table, number, day),
            partial(write_delivery, late_df, join_path(folder, LATE_ENVELOPES), number),
            partial(
                write_delivery,
                unstamped_df,
                join_path(folder, UNSTAMPED_ENVELOPES),
                number,
            ),
        ]
        run_concurrently(spark, writes)


def _truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour, avoiding ``date_trunc``'s time zone conversion."""
    fields = (
        F.year(timestamp),
        F.month(timestamp),
        F.day(timestamp),
        F.hour(timestamp),
        F.lit(0),
        F.lit(0),
    )
    return F.make_timestamp_ntz(*fields).alias("hour_start")


def _start_summary_query(
    summary_df: DataFrame, folder: str, every: str | None
) -> StreamingQuery:
    """Start a query that writes a full snapshot of a small aggregate after each micro-batch."""
    writer = summary_df.writeStream.outputMode("complete").foreachBatch(
        lambda rows, number: write_snapshot(rows, join_path(folder, _SUMMARY), number)
    )
    return start(summary_df.sparkSession, writer, folder, every)
