"""Queries on dispensed products, compounded mixtures, prescribers and pharmaceutical care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxintake.message import DISPENSATION_KEY
from rxintake.operators.legacy import columnwise_fingerprints, build_columnwise_segments
from rxintake.queries import inputs
from rxintake.reports import care, mixtures
from rxintake.sources.tables import read_table
from rxintake.storage import stage


def compounds_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint of each compounded mixture."""
    mixture_rows = mixtures.select_mixtures(inputs.kept(spark, data_dir, "compound"))
    return mixture_rows.select(*DISPENSATION_KEY, "n_compounds", "compoundsID")


def compounds_id_columnwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy column-wise fingerprint for each message and GUID."""
    dispensations = inputs.dispensations(spark, data_dir, "substancecode", "quantity")
    return columnwise_fingerprints(stage(build_columnwise_segments(dispensations)))


def compound_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue of distinct mixtures with their dispensing statistics."""
    return mixtures.build_recipe_catalogue(
        mixtures.select_mixtures(inputs.kept(spark, data_dir, "compound"))
    )


def similar_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of distinct mixtures that share most of their ingredients."""
    return mixtures.find_similar_recipes(inputs.kept(spark, data_dir, "compound"))


def substance_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingredient usage in mixtures after applying updates and deletes."""
    return mixtures.summarize_ingredient_usage(
        inputs.read_current_dispensations(spark, data_dir, "compound")
    )


def product_register_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current dispensations by pharmacy and by the drug class in ``medicines``."""
    current = inputs.read_current_dispensations(
        spark, data_dir, "cnk", "numberOfUnits", "price"
    )
    return care.volumes_by_drug_class(current, read_table(spark, data_dir, "medicines"))


def care_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dispensations that include pharmaceutical care."""
    elements = "cnk", "productInformation", "activityType", "drugRelatedProblem.code"
    return care.dispensations_with_care(inputs.kept(spark, data_dir, *elements))


def drug_related_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per drug-related problem, whether recorded at product or session level."""
    elements = "dispensationGUID", "cnk", "drugRelatedProblem"
    return care.recorded_problems(inputs.read_sessions(spark, data_dir, *elements))


def patient_pathologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's reported diseases and allergies."""
    return care.reported_pathologies(
        inputs.read_sessions(spark, data_dir, "max-Patient")
    )


def metadata_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each message's channel, till and note metadata into columns."""
    sessions = inputs.read_sessions(spark, data_dir, "metaDataList")
    return care.metadata_columns(sessions, ["channel", "till", "note"])


def prescriber_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per prescriber, with the latest details and volumes."""
    elements = "cnk", "hcparty.id", "hcparty.name", "hcparty.type", "address.city"
    return care.prescribers(inputs.kept(spark, data_dir, *elements))
