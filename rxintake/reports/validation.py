"""Validation reports by day and version, by sender, and by rejected message.

Most reports take ``results``, the output of :func:`rxintake.operators.validate.validate`. Message
and sender IDs are extracted from the raw text so that rejected messages can be attributed too.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.execution import cluster_by_column, evaluate_once, run_concurrently
from rxintake.functions.text import extract_tag_value
from rxintake.operators.decode import TEXT, VERSION
from rxintake.operators.dispense import SESSION_COLUMNS
from rxintake.operators.skew import with_group_aggregates
from rxintake.operators.validate import is_accepted, is_valid, validate
from rxintake.operators.xml_nodes import check_well_formed
from rxintake.sinks import replace_partitions
from rxintake.sources.xsd import NEW_XSD, OLD_XSD, XsdSet, xsd_for
from rxintake.storage import join_path, stage

CORRUPT_IDS = "corrupt_message_ids"
PROCESSED_FILES = "processed_files"


def extract_message_id() -> Column:
    """Extract the message ID from an envelope's XML text, even if it is malformed."""
    return extract_tag_value(TEXT, "messageID").alias("messageID")


def extract_sender_id() -> Column:
    """Extract the pharmacy number from an envelope's XML text, even if it is malformed."""
    return extract_tag_value(TEXT, "nihiiPharmacyNumber").alias("nihiiPharmacyNumber")


def report_daily_validation(results: DataFrame, output_dir: str) -> DataFrame:
    """Count validation results by landing day and version, and write each day's detail tables.

    Corrupt message IDs and file names overwrite the matching day partitions of
    ``corrupt_message_ids`` and ``processed_files`` in ``output_dir``.
    """
    rejected = F.col("rejected")
    outcomes = stage(
        results.select(
            "batch_day",
            "file_name",
            F.col(VERSION).alias("version"),
            (~is_accepted()).alias("rejected"),
            F.when(~is_accepted(), extract_message_id()).alias("messageID"),
        )
    )

    def write_distinct(table: str, column: str) -> None:
        values = outcomes.select("batch_day", column).dropna().distinct()
        replace_partitions(
            cluster_by_column(values, "batch_day"),
            join_path(output_dir, table),
            "batch_day",
        )

    writes = [
        partial(write_distinct, CORRUPT_IDS, "messageID"),
        partial(write_distinct, PROCESSED_FILES, "file_name"),
    ]
    run_concurrently(results.sparkSession, writes)
    return outcomes.groupBy("batch_day", "version").agg(
        F.count("*").alias("n_envelopes"),
        F.count_if(~rejected).alias("n_accepted"),
        F.count_if(rejected).alias("n_rejected"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct("messageID").alias("n_corrupt_ids"),
        F.count_if(rejected & F.col("messageID").isNull()).alias("n_unidentified"),
    )


def check_xsd_compatibility(decoded: DataFrame, xsds: XsdSet) -> DataFrame:
    """Count the decoded messages each XSD accepts per version, to show the impact of rerouting."""
    text = F.col(TEXT)
    passes_old = F.col("old")
    passes_new = F.col("new")
    validated = evaluate_once(
        decoded.where(text.isNotNull()),
        old=is_valid(text, xsds.paths[OLD_XSD]),
        new=is_valid(text, xsds.paths[NEW_XSD]),
    )
    # Only the few messages that fail both XSDs need a well-formedness check.
    syntax_check_input = validated.withColumn(
        TEXT, F.when(~passes_old & ~passes_new, text)
    )
    by_version = check_well_formed(
        syntax_check_input, TEXT, [VERSION, "old", "new"]
    ).groupBy(
        F.col(VERSION).alias("version"), xsd_for(F.col(VERSION)).alias("routed_xsd")
    )
    return by_version.agg(
        F.count_if(passes_old & passes_new).alias("n_both"),
        F.count_if(passes_old & ~passes_new).alias("n_v1_only"),
        F.count_if(~passes_old & passes_new).alias("n_v2_only"),
        F.count_if("well_formed").alias("n_neither"),
        F.count_if(~passes_old & ~passes_new & ~F.col("well_formed")).alias(
            "n_malformed"
        ),
    )


def get_repair_states(results: DataFrame) -> DataFrame:
    """Classify rejected message IDs by whether a valid copy came later, only earlier, or never."""
    passed = F.col("passed")
    received_at = F.col("received_at")
    arrivals = results.select(
        extract_message_id(), "envelope_id", received_at, is_accepted().alias("passed")
    )
    first_rejected_at = F.col("first_rejected_at")
    rejected_message_history = with_group_aggregates(
        stage(arrivals),
        ["messageID"],
        [F.min(F.when(~passed, received_at)).alias("first_rejected_at")],
        split_by="envelope_id",
        having=first_rejected_at.isNotNull(),
    )
    repaired_at = F.min(
        F.when(passed & (received_at >= first_rejected_at), received_at)
    )
    state = (
        F.when(repaired_at.isNotNull(), "repaired")
        .when(F.bool_or(passed), "accepted_earlier")
        .otherwise("missing")
    )
    return rejected_message_history.groupBy("messageID").agg(
        F.count_if(~passed).alias("n_rejected"),
        F.min(first_rejected_at).alias("first_rejected_at"),
        repaired_at.alias("repaired_at"),
        state.alias("state"),
    )


def score_sender_quality(results: DataFrame) -> DataFrame:
    """Score each sending pharmacy by rejections, resends and old versions. Requires ``parsed``."""
    n_rejected = F.count_if(~is_accepted())
    n_messages = F.count_distinct(f"parsed.{SESSION_COLUMNS['messageID']}")
    return results.groupBy(extract_sender_id()).agg(
        F.count("*").alias("n_envelopes"),
        n_rejected.alias("n_rejected"),
        (n_rejected / F.count("*")).alias("reject_rate"),
        (F.count_if(is_accepted()) - n_messages).alias("n_resends"),
        F.count_if(F.col("xsd_file") == OLD_XSD).alias("n_old_version"),
        F.max_by(VERSION, F.when(is_accepted(), F.col("envelope_id"))).alias(
            "last_version"
        ),
        F.max("received_at").alias("last_received_at"),
    )


def estimate_rejection_rates(
    envelopes: DataFrame, xsds: XsdSet, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate each day's rejection rate by validating a sampled ``fraction`` of its envelopes.

    Sampling uses a hash of ``envelope_id``, so it is independent of payload and row order.
    """
    n_buckets = 2**32
    is_sampled = (
        F.pmod(F.xxhash64("envelope_id", F.lit(seed)), F.lit(n_buckets))
        < fraction * n_buckets
    )
    sample_results = validate(envelopes.where(is_sampled), xsds).select(
        "batch_day", "status"
    )
    outcomes = sample_results.unionByName(
        envelopes.where(~is_sampled).select("batch_day"), allowMissingColumns=True
    )
    n_sampled = F.count("status")
    n_rejected = F.count_if(~is_accepted())
    return outcomes.groupBy("batch_day").agg(
        F.count("*").alias("n_envelopes"),
        n_sampled.alias("n_sampled"),
        n_rejected.alias("n_sampled_rejected"),
        F.try_divide(n_rejected, n_sampled).alias("reject_rate"),
    )
