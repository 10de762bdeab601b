"""Reports on loaded, dropped and late-arriving records, and reconciliation against claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxintake.execution import evaluate_once
from rxintake.functions.json_text import (
    dataset_name,
    parse_json_members,
    get_json_number,
    get_member,
)
from rxintake.functions.operations import is_delete, is_update
from rxintake.functions.patients import PATIENT_KEY, patient_columns, patient_key
from rxintake.functions.text import parse_iso_date
from rxintake.message import ARRIVAL_ORDER, DISPENSATION_KEY, GUID
from rxintake.names import quoted
from rxintake.operators.components import connected_components
from rxintake.operators.dedupe import (
    deduplicate_messages,
    first_per_key,
    deduplicate_dispensations,
)
from rxintake.operators.dispense import extract_sessions
from rxintake.operators.skew import with_group_aggregates
from rxintake.operators.validate import is_accepted
from rxintake.storage import stage


def find_duplicate_dispensations(dispensations: DataFrame) -> DataFrame:
    """Return each duplicated key with its landing day range and number of distinct variants."""
    variant = F.struct(
        "operation",
        patient_key(dispensations.columns),
        "dispensedWithPrescription",
        "product.cnk",
        "product.dispensation.numberOfUnits",
    )
    key_stats = dispensations.groupBy(*DISPENSATION_KEY).agg(
        F.count("*").alias("n_copies"),
        F.count_distinct("envelope_id").alias("n_envelopes"),
        F.count_distinct("batch_day").alias("n_days"),
        F.min("batch_day").alias("first_day"),
        F.max("batch_day").alias("last_day"),
        F.count_distinct(variant).alias("n_variants"),
    )
    return key_stats.where(F.col("n_copies") > 1)


def find_patient_key_collisions(dispensations: DataFrame) -> DataFrame:
    """Find keys shared by multiple patient rows and measure the fan-out when joining messages."""
    attributes = list(map(quoted, patient_columns(dispensations.columns)))
    staged = stage(dispensations.select(*DISPENSATION_KEY, *ARRIVAL_ORDER, *attributes))
    key = patient_key(staged.columns).alias(PATIENT_KEY)
    patients = (
        staged.select(*attributes)
        .distinct()
        .select(key, F.lit(True).alias("is_patient"))
    )
    combined = patients.union(
        deduplicate_dispensations(staged).select(key, F.lit(False))
    )
    n_patients = F.count_if("is_patient")
    n_messages = F.count_if(~F.col("is_patient"))
    key_counts = combined.groupBy(PATIENT_KEY).agg(
        n_patients.alias("n_patient_rows"),
        n_messages.alias("n_message_rows"),
        (n_messages * (n_patients - 1)).alias("n_extra_rows"),
    )
    return key_counts.where(F.col("n_patient_rows") > 1)


def count_envelope_outcomes(validation_results: DataFrame) -> DataFrame:
    """Count envelopes by outcome for each landing file, treating all files as one batch."""
    file_keys = ["batch_day", "file_name"]
    envelopes = stage(
        extract_sessions(validation_results).select(
            *file_keys,
            "envelope_id",
            "status",
            "messageID",
            "sessionID",
            F.array_distinct(f"dispensed.product.{GUID}").alias("guids"),
        )
    )
    received_counts = envelopes.groupBy(*file_keys).agg(
        F.count("*").alias("n_envelopes"),
        F.count_if(~is_accepted()).alias("n_quarantined"),
        F.count_if(is_accepted() & (F.size("guids") == 0)).alias("n_without_products"),
    )
    dispensations = envelopes.select(
        *file_keys,
        "envelope_id",
        "messageID",
        "sessionID",
        F.explode("guids").alias(GUID),
    )
    loaded_counts = (
        first_per_key(dispensations, DISPENSATION_KEY, ["envelope_id"])
        .groupBy(*file_keys)
        .agg(
            F.count_distinct("envelope_id").alias("n_loaded"),
            F.count("*").alias("n_message_rows"),
            F.count(GUID).alias("n_product_rows"),
        )
    )
    n_classified = (
        F.col("n_quarantined") + F.col("n_without_products") + F.col("n_loaded")
    )
    return (
        received_counts.join(loaded_counts, file_keys, "left")
        .fillna(0)
        .select(
            *received_counts.columns,
            "n_loaded",
            (F.col("n_envelopes") - n_classified).alias("n_only_repeats"),
            "n_message_rows",
            "n_product_rows",
        )
    )


def completeness_by_lag(sessions: DataFrame) -> DataFrame:
    """Compute each session day's cumulative completeness by arrival lag, deduplicating resends."""
    arrivals = sessions.select(
        "messageID",
        "envelope_id",
        "nihiiPharmacyNumber",
        parse_iso_date("sessionDateTime").alias("session_day"),
        F.datediff("batch_day", parse_iso_date("sessionDateTime")).alias("lag_days"),
    )
    lag_counts = (
        deduplicate_messages(arrivals)
        .where(F.col("session_day").isNotNull())
        .groupBy("session_day", "lag_days")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("nihiiPharmacyNumber").alias("n_pharmacies"),
        )
    )
    # Window partitions stay small: each session day has at most one row per landing day.
    day_window = Window.partitionBy("session_day")
    running_total = F.sum("n_messages").over(day_window.orderBy("lag_days"))
    return lag_counts.withColumn(
        "complete_share", running_total / F.sum("n_messages").over(day_window)
    )


def parse_claims(lines: DataFrame, dataset: str = "claims") -> DataFrame:
    """Parse the claims dataset from raw JSON lines. Non-numeric amounts become null."""
    members = F.col("members")
    claim_lines = lines.where(dataset_name("file_path") == dataset)
    return evaluate_once(
        claim_lines, members=parse_json_members(F.col("line_text"))
    ).select(
        *[get_member(members, key).alias(key) for key in ("claimId", GUID, "status")],
        get_json_number(F.col("line_text"), "amount").alias("amount"),
    )


def match_claims(products: DataFrame, claims: DataFrame) -> DataFrame:
    """Count product rows and distinct claims and sum paid amounts per GUID in either input."""
    distinct_claims = claims.select("claimId", GUID, "status", "amount").distinct()
    paid = F.when(F.col("status") == "paid", F.col("amount").try_cast("double"))
    combined = distinct_claims.select(
        GUID, F.lit(True).alias("is_claim"), paid.alias("paid")
    ).union(products.select(GUID, F.lit(False), F.lit(None)))
    n_products = F.count_if(~F.col("is_claim"))
    n_claims = F.count_if("is_claim")
    state = (
        F.when(n_claims == 0, "unclaimed")
        .when(n_products == 0, "unknown_dispensation")
        .otherwise("matched")
    )
    return (
        combined.where(F.col(GUID).isNotNull())
        .groupBy(GUID)
        .agg(
            n_products.alias("n_product_rows"),
            n_claims.alias("n_claims"),
            F.sum("paid").alias("paid_amount"),
            state.alias("state"),
        )
    )


def find_orphan_amendments(dispensations: DataFrame) -> DataFrame:
    """Find GUIDs that have only updates or deletes and no original record.

    Each row includes the pharmacy and message ID of the first amendment, so the original can be
    requested from that sender.
    """
    first_record = F.min(F.struct(*ARRIVAL_ORDER, "nihiiPharmacyNumber", "messageID"))
    guid_stats = (
        dispensations.where(F.col(GUID).isNotNull())
        .groupBy(GUID)
        .agg(
            F.bool_and(is_update() | is_delete()).alias("only_amended"),
            first_record["nihiiPharmacyNumber"].alias("nihiiPharmacyNumber"),
            first_record["messageID"].alias("first_messageID"),
            F.min("batch_day").alias("first_day"),
            F.count_if(is_update()).alias("n_updates"),
            F.count_if(is_delete()).alias("n_deletes"),
        )
    )
    return guid_stats.where("only_amended").drop("only_amended")


def cluster_linked_messages(sessions: DataFrame) -> DataFrame:
    """Group messages into connected components, linked directly or transitively by shared GUIDs.

    Each message links only to the minimum message ID for each of its GUIDs, so the edge count is
    linear rather than quadratic in the number of messages sharing a GUID. Each GUID is counted
    once, under that same minimum message ID.
    """
    guids = F.explode_outer(f"dispensed.product.{GUID}").alias(GUID)
    message_guids = stage(sessions.select("messageID", guids).distinct())
    owner = F.min("messageID").alias("owner")
    edges = with_group_aggregates(
        message_guids,
        [GUID],
        [owner, F.count("*").alias("n")],
        "messageID",
        having=F.col("n") > 1,
    )
    roots = connected_components(edges, "messageID", "owner").withColumnRenamed(
        "node", "messageID"
    )

    guid_owners = (
        message_guids.dropna().groupBy(GUID).agg(owner).select("owner", F.lit(1))
    )
    guid_counts = message_guids.select("messageID", F.lit(0).alias("n_owned")).union(
        guid_owners
    )
    members = stage(
        guid_counts.groupBy("messageID")
        .agg(F.sum("n_owned").alias("n_owned"))
        .join(roots, "messageID", "left")
        .select(
            "messageID", F.coalesce("root", "messageID").alias("group_id"), "n_owned"
        )
    )
    cluster_sizes = [
        F.count("*").alias("n_messages"),
        F.sum("n_owned").alias("n_guids"),
    ]
    clusters = with_group_aggregates(
        members, ["group_id"], cluster_sizes, split_by="messageID"
    )
    return clusters.select("messageID", "group_id", "n_messages", "n_guids")
