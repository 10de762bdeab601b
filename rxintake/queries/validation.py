"""Queries for payload decoding, XSD validation and validation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.message import prune_message_schema
from rxintake.operators.decode import TEXT, VERSION
from rxintake.operators.validate import validate
from rxintake.queries import inputs
from rxintake.reports import faults, validation
from rxintake.sources.tables import read_envelopes, read_xsds
from rxintake.storage import new_folder_path


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's decoded text, number of stripped prefixes and version."""
    return inputs.texts(spark, data_dir).select(
        "envelope_id", TEXT, "n_prefixes", VERSION
    )


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's validation status against the XSD for its version."""
    results = inputs.read_validation_results(spark, data_dir)
    return results.select(
        "envelope_id", F.col(VERSION).alias("version"), "xsd_file", "status"
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation by day and version, and write each day's corrupt IDs and files."""
    folder = new_folder_path(spark, "validation")
    return validation.report_daily_validation(
        inputs.read_validation_results(spark, data_dir), folder
    )


def validation_error_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every error in each invalid message, with its sender, location and violated rule."""
    xsds = read_xsds(spark, data_dir)
    return faults.find_validation_errors(
        validate(read_envelopes(spark, data_dir), xsds), xsds
    )


def validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation errors by descending frequency, with an example of each."""
    return faults.summarize_validation_errors(validation_error_details(spark, data_dir))


def version_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that each of the two XSDs would accept, per version."""
    return validation.check_xsd_compatibility(
        inputs.texts(spark, data_dir), read_xsds(spark, data_dir)
    )


def sampled_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's rejection rate from a 10% sample of its envelopes."""
    envelopes = read_envelopes(spark, data_dir)
    return validation.estimate_rejection_rates(envelopes, read_xsds(spark, data_dir))


def quarantine_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected messages were repaired by a resend and which are still missing."""
    return validation.get_repair_states(inputs.read_validation_results(spark, data_dir))


def pharmacy_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejections, resends and use of outdated versions per sending pharmacy."""
    return validation.score_sender_quality(
        inputs.read_validation_results(spark, data_dir, prune_message_schema())
    )
