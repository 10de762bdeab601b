"""Readers for a data directory's envelopes at each load step, parsing only what a query needs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxintake.execution import collect_distinct_values
from rxintake.message import GUID, prune_message_schema
from rxintake.operators import dispense
from rxintake.operators.decode import decode
from rxintake.operators.inference import infer_schema
from rxintake.operators.validate import accepted, is_accepted, validate
from rxintake.plans.current import get_current_dispensations
from rxintake.plans.tables import build_deduplicated_rows
from rxintake.sources.tables import read_envelopes, read_table, read_xsds

# Wildcard that selects all elements of a message.
ALL_ELEMENTS = "*"


def read_landing_days(spark: SparkSession, data_dir: str) -> list[date]:
    """Return the distinct envelope landing days in sorted order."""
    return collect_distinct_values(
        read_table(spark, data_dir, "envelopes"), "batch_day"
    )


def texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all envelopes with their decoded text and version."""
    return decode(read_envelopes(spark, data_dir))


def read_validation_results(
    spark: SparkSession, data_dir: str, schema: StructType | None = None
) -> DataFrame:
    """Return all envelopes with their validation status, plus parsed XML if ``schema`` is given."""
    return validate(read_envelopes(spark, data_dir), read_xsds(spark, data_dir), schema)


def messages(spark: SparkSession, data_dir: str, *elements: str) -> DataFrame:
    """Return accepted envelopes, parsing only the identifier elements and the given ``elements``.

    Each element includes all nested fields that the XSDs allow.
    """
    envelopes = read_envelopes(spark, data_dir)
    xsds = read_xsds(spark, data_dir)
    full_schema = xsds.schema
    if xsds.needs_inference:
        full_schema = infer_schema(
            validate(envelopes, xsds).where(is_accepted()), full_schema
        )
    read_schema = (
        full_schema
        if ALL_ELEMENTS in elements
        else prune_message_schema(*elements, whole=full_schema)
    )
    return accepted(validate(envelopes, xsds, read_schema))


def read_sessions(spark: SparkSession, data_dir: str, *elements: str) -> DataFrame:
    """Return the session of every accepted envelope, including resent messages."""
    return dispense.extract_sessions(messages(spark, data_dir, *elements))


def dispensations(spark: SparkSession, data_dir: str, *elements: str) -> DataFrame:
    """Return one row per product in each accepted envelope, including duplicates."""
    return dispense.dispensations(messages(spark, data_dir, GUID, *elements))


def kept(spark: SparkSession, data_dir: str, *elements: str) -> DataFrame:
    """Return deduplicated dispensations, keeping the first row received per key."""
    return build_deduplicated_rows(dispensations(spark, data_dir, *elements))


def read_current_dispensations(
    spark: SparkSession, data_dir: str, *elements: str
) -> DataFrame:
    """Return the current dispensations after applying all updates and deletes."""
    return get_current_dispensations(dispensations(spark, data_dir, *elements))
