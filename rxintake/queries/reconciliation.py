"""Reconciliation queries for duplicates, late arrivals, amendments and claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxintake.message import DISPENSATION_KEY, GUID, prune_message_schema
from rxintake.queries import inputs
from rxintake.reports import reconciliation
from rxintake.sources.tables import read_table


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dispensations and whether their values match."""
    dispensations = inputs.dispensations(spark, data_dir, "cnk", "numberOfUnits")
    return reconciliation.find_duplicate_dispensations(dispensations)


def patient_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient keys shared by multiple distinct patient rows."""
    return reconciliation.find_patient_key_collisions(
        inputs.dispensations(spark, data_dir)
    )


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded, duplicate, empty and quarantined envelopes per landing file."""
    validation_results = inputs.read_validation_results(
        spark, data_dir, prune_message_schema(GUID)
    )
    return reconciliation.count_envelope_outcomes(validation_results)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each session day after each subsequent landing day."""
    return reconciliation.completeness_by_lag(inputs.read_sessions(spark, data_dir))


def claims_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the dispensed products with the claims in ``feed_lines`` by GUID."""
    products = (
        inputs.dispensations(spark, data_dir).select(*DISPENSATION_KEY).distinct()
    )
    claims = reconciliation.parse_claims(read_table(spark, data_dir, "feed_lines"))
    return reconciliation.match_claims(products, claims)


def amendment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each original message with all its updates and deletes."""
    return reconciliation.cluster_linked_messages(
        inputs.read_sessions(spark, data_dir, GUID)
    )


def orphan_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updated or deleted dispensations whose original was never accepted."""
    return reconciliation.find_orphan_amendments(inputs.dispensations(spark, data_dir))
