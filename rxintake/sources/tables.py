"""Readers for a data directory that stores each table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.execution import rebalance_if_skewed
from rxintake.sources.xsd import NEW_XSD, XsdSet
from rxintake.storage import join_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(join_path(data_dir, f"{name}.parquet"))


def read_envelopes(
    spark: SparkSession, data_dir: str, name: str = "envelopes"
) -> DataFrame:
    """Read an envelope table, rebalancing it if needed so that parsing uses every core."""
    return rebalance_if_skewed(read_table(spark, data_dir, name))


def read_xsds(spark: SparkSession, data_dir: str) -> XsdSet:
    """Load the XSDs from the ``xsd_files`` table."""
    return XsdSet.from_table(_read_xsd_table(spark, data_dir, "xsd_files"))


def read_pilot_xsds(spark: SparkSession, data_dir: str) -> XsdSet:
    """Load the XSDs, replacing the new XSD with the last ``pilot_xsd_files`` entry by file name."""
    pilot = (
        _read_xsd_table(spark, data_dir, "pilot_xsd_files")
        .orderBy(F.desc("file_name"))
        .first()
    )
    return XsdSet.from_texts(
        spark, {**read_xsds(spark, data_dir).texts, NEW_XSD: pilot.xsd_text}
    )


def _read_xsd_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema("file_name string, xsd_text string")
    return reader.parquet(join_path(data_dir, f"{name}.parquet"))
