"""Schema discovery for messages and envelopes: paths, types, attributes and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.operators.inference import to_dotted_path, infer_paths, override_types
from rxintake.queries import inputs
from rxintake.reports import structure
from rxintake.sources.tables import read_table, read_xsds
from rxintake.sources.xsd import OLD_XSD
from rxintake.sources.xsd_rules import parse_leaf_types


def schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the merged schema of all well-formed messages, with one row per path."""
    paths = infer_paths(inputs.texts(spark, data_dir))
    return paths.select(
        to_dotted_path("path").alias("path"), "is_array", "is_struct", "leaf_type"
    )


def type_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leaf field's inferred type, old XSD type (matched by name) and final type."""
    declared_types = parse_leaf_types(read_xsds(spark, data_dir).texts[OLD_XSD])
    paths = override_types(infer_paths(inputs.texts(spark, data_dir)), declared_types)
    return paths.where(~F.col("is_struct")).select(
        to_dotted_path("path").alias("path"),
        F.col("leaf_type").alias("inferred_type"),
        "declared_type",
        "final_type",
    )


def type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that don't match their declared numeric or boolean type, per version."""
    return structure.count_type_mismatches(inputs.texts(spark, data_dir))


def schema_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect elements that are added, removed or become arrays between consecutive landing days."""
    days = inputs.read_landing_days(spark, data_dir)
    return structure.detect_daily_schema_drift(inputs.texts(spark, data_dir), days)


def xsd_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each XSD with its messages to report used, unused and undeclared elements."""
    return structure.compare_xsd_usage(
        inputs.texts(spark, data_dir), read_xsds(spark, data_dir)
    )


def xml_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage of identifier schemes, contact types and currencies in accepted messages."""
    messages = inputs.messages(spark, data_dir, "hcparty.id", "telecom", "price")
    return structure.count_attribute_usage(messages)


def patient_prefix_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patient keys built from the patient fields available in ``envelope_lines``."""
    return structure.count_patient_key_variants(
        read_table(spark, data_dir, "envelope_lines")
    )
