"""A single messages table across all landing days, partitioned by session day.

Sessions arrive up to months late, so analysts who filter by session day would otherwise have to
scan every daily load. The table is append-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.execution import cluster_by_column
from rxintake.functions.patients import PATIENT_KEY, patient_key
from rxintake.functions.text import parse_iso_date
from rxintake.message import ARRIVAL_ORDER, DISPENSATION_KEY, GUID
from rxintake.operators.dedupe import (
    null_safe_anti_join,
    first_per_key,
    prefilter_by_keys,
)
from rxintake.operators.dispense import dispensations
from rxintake.operators.validate import parse_accepted_messages
from rxintake.plans.tables import LEADING_COLUMNS
from rxintake.sinks import append_parquet
from rxintake.sources.xsd import XsdSet
from rxintake.storage import (
    split_by_day,
    join_path,
    read_or_empty,
    scratch_folder,
    stage,
)

SESSION_DAY = "session_day"


def add_days(envelopes: DataFrame, xsds: XsdSet, path: str) -> None:
    """Append the earliest record for each key that is not yet in the table at ``path``.

    Landing days are committed one at a time, and adding a day again is a no-op. A resent message
    may have a different session day, so the key columns of all partitions are scanned, once for
    all landing days. Of the existing keys, only those of resent messages are shuffled.
    """
    spark = envelopes.sparkSession
    incoming = build_session_day_rows(
        dispensations(parse_accepted_messages(envelopes, xsds, GUID))
    )
    with scratch_folder(spark, "session-days") as scratch_dir:
        earliest = first_per_key(
            incoming, DISPENSATION_KEY, ["batch_day", *ARRIVAL_ORDER]
        )
        earliest = stage(earliest, join_path(scratch_dir, "earliest"))
        existing = prefilter_by_keys(
            read_or_empty(spark, path, incoming.schema), earliest, ["messageID"]
        )
        for _, new_rows in split_by_day(
            null_safe_anti_join(earliest, existing, DISPENSATION_KEY), "batch_day"
        ):
            append_parquet(cluster_by_column(new_rows, SESSION_DAY), path, SESSION_DAY)


def build_session_day_rows(records: DataFrame) -> DataFrame:
    """Project dispensations to the table schema. The session day falls back to the message date."""
    return records.select(
        *LEADING_COLUMNS,
        "nihiiPharmacyNumber",
        "dispensedWithPrescription",
        patient_key(records.columns).alias(PATIENT_KEY),
        "batch_day",
        *ARRIVAL_ORDER,
        parse_iso_date(F.coalesce("sessionDateTime", "messageCreateDate")).alias(
            SESSION_DAY
        ),
    )


def lateness_by_session_day(spark: SparkSession, path: str) -> DataFrame:
    """Return row, late-arrival and batch counts and the last landing day for each session day."""
    table = read_or_empty(spark, path, f"batch_day date, {SESSION_DAY} date")
    return table.groupBy(SESSION_DAY).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("batch_day") > F.col(SESSION_DAY)).alias("n_late"),
        F.count_distinct("batch_day").alias("n_batches"),
        F.max("batch_day").alias("last_batch_day"),
    )
