"""Queries that process all envelopes as one batch, write a single table and read it back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.functions.lists import (
    flatten_non_null,
    size_or_zero,
    first_or_null,
    join_or_null,
)
from rxintake.operators.dispense import EVENT, HEADER, dispensations
from rxintake.operators.validate import rejected
from rxintake.plans import tables
from rxintake.plans.tables import LEADING_COLUMNS, STAMP
from rxintake.queries import inputs
from rxintake.sinks import read_json, write_json, write_parquet
from rxintake.storage import join_path, new_folder_path


def parsed_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the parsed struct of each accepted message and return its keys and array sizes."""
    messages = inputs.messages(spark, data_dir, inputs.ALL_ELEMENTS)
    header = f"parsed.{HEADER}"
    event = f"parsed.{EVENT}"
    return _write_and_read_back(messages, "parsed.parquet").select(
        "envelope_id",
        f"{header}.messageID",
        f"{header}.messageCreateDate",
        f"{header}.version",
        F.col(f"{event}.id").alias("sessionID"),
        f"{event}.sessionDateTime",
        f"{event}.PharmacyID.nihiiPharmacyNumber",
        size_or_zero(f"{event}.dispensedForSamePrescription").alias("n_prescriptions"),
        size_or_zero(
            flatten_non_null(f"{event}.dispensedForSamePrescription.product")
        ).alias("n_rx_products"),
        size_or_zero(f"{event}.dispensedWithoutPrescription.product").alias(
            "n_otc_products"
        ),
        size_or_zero(f"{event}.pharmaceuticalCareActivities.drugRelatedProblem").alias(
            "n_problems"
        ),
        size_or_zero(f"{event}.metaDataList.metaData").alias("n_metadata"),
    )


def union_dispenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per dispensed product, prescribed or not, with all its nested fields."""
    dispensation_rows = dispensations(
        inputs.messages(spark, data_dir, inputs.ALL_ELEMENTS)
    )
    return _write_and_read_back(dispensation_rows, "dispensations.parquet").select(
        "envelope_id",
        "position",
        "operation",
        "patient",
        "messageID",
        "messageCreateDate",
        "sessionID",
        "sessionDateTime",
        "nihiiPharmacyNumber",
        "dispensationGUID",
        "product.cnk",
        "product.dispensation.numberOfUnits",
        "dispensedWithPrescription",
        first_or_null("hcparty.name").alias("hcparty_name"),
    )


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected envelope in full, with its decoded text and rejection reason."""
    records = rejected(inputs.read_validation_results(spark, data_dir))
    path = join_path(new_folder_path(spark, "tables"), tables.QUARANTINE)
    write_json(records, path)
    return read_json(spark, path, records.schema).select(
        "envelope_id",
        "batch_day",
        "operation",
        "patient",
        "smc",
        "smc_decoded",
        "smcversionpre",
        "reason",
    )


def messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per message, session and dispensation, with the pharmacy and patient key."""
    return _store_keyed_table(inputs.kept(spark, data_dir), tables.MESSAGES)


def patient_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct attribute sets and keys of patients who received a product."""
    patients = tables.patient_table(
        inputs.dispensations(spark, data_dir), tables.new_stamp()
    )
    return _write_and_read_back(patients, tables.PATIENTS)


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write identified products as typed columns. Arrays are returned as strings or counts."""
    return _store_keyed_table(
        inputs.kept(spark, data_dir, "product"), tables.PRODUCTS
    ).select(
        *LEADING_COLUMNS,
        "patient",
        "patientConcat",
        "dispensedWithPrescription",
        "nihiiPharmacyNumber",
        "cnk",
        "productName",
        "galenicForm",
        "numberOfUnits",
        F.col("VALUE").alias("price"),
        "currency",
        "reimbursed",
        "lotNumber",
        F.col("product_dispensation_administrationInstructions_text").alias(
            "instruction_text"
        ),
        join_or_null("site").alias("sites"),
        join_or_null("dayperiod").alias("dayperiods"),
        size_or_zero("compound").alias("n_compound"),
        size_or_zero("pharmaceuticalCare").alias("n_pharmaceuticalCare"),
        "compoundsID",
        STAMP,
    )


def hcparty_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prescriber of each dispensation. Arrays are returned as strings."""

    def format_key_values(column: str, attribute: str) -> Column:
        def format_item(item: Column) -> Column:
            return F.concat_ws(
                "=", F.coalesce(item[attribute], F.lit("")), item["_VALUE"]
            )

        return join_or_null(F.transform(column, format_item))

    def format_address(address: Column) -> Column:
        return F.concat_ws(",", address["street"], address["zip"], address["city"])

    return _store_keyed_table(
        inputs.kept(spark, data_dir, "hcparty"), tables.PRESCRIBERS
    ).select(
        *LEADING_COLUMNS,
        format_key_values("id", "_scheme").alias("ids"),
        join_or_null("type").alias("types"),
        join_or_null("name").alias("names"),
        join_or_null(F.transform("address", format_address)).alias("addresses"),
        format_key_values("telecom", "_kind").alias("telecoms"),
        STAMP,
    )


def metadata_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session's key-value metadata for each dispensation."""
    entries = F.transform(
        "metaData", lambda entry: F.concat_ws("=", entry["key"], entry["value"])
    )
    return _store_keyed_table(
        inputs.kept(spark, data_dir, "metaDataList"), tables.METADATA
    ).select(
        *LEADING_COLUMNS,
        size_or_zero("metaData").alias("n_metaData"),
        join_or_null(entries).alias("entries"),
        STAMP,
    )


def care_activities_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session's drug-related problems for each dispensation."""
    deduplicated = inputs.kept(spark, data_dir, "pharmaceuticalCareActivities")
    return _store_keyed_table(deduplicated, tables.CARE_ACTIVITIES).select(
        *LEADING_COLUMNS,
        "activityType",
        size_or_zero("drugRelatedProblem").alias("n_problems"),
        join_or_null("drugRelatedProblem.code").alias("codes"),
        join_or_null(flatten_non_null("drugRelatedProblem.cause")).alias("causes"),
        join_or_null(flatten_non_null("drugRelatedProblem.intervention")).alias(
            "interventions"
        ),
        join_or_null(flatten_non_null("drugRelatedProblem.result")).alias("results"),
        STAMP,
    )


def _store_keyed_table(kept: DataFrame, name: str) -> DataFrame:
    return _write_and_read_back(
        tables.build_keyed_tables(kept, tables.new_stamp(), [name])[name], name
    )


def _write_and_read_back(rows: DataFrame, name: str) -> DataFrame:
    path = join_path(new_folder_path(rows.sparkSession, "tables"), name)
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
