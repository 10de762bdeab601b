"""Batch manifests, which record each batch's input files, message versions and fields."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from rxintake.operators.align import TypedColumn, conform
from rxintake.operators.decode import VERSION
from rxintake.operators.inference import to_dotted_path, infer_paths, override_types
from rxintake.operators.validate import is_accepted
from rxintake.plans.outputs import BATCH, MANIFEST, read_output
from rxintake.plans.tables import STAMP
from rxintake.sources.xsd import OLD_XSD, XsdSet
from rxintake.sources.xsd_rules import parse_leaf_types

FILE = "file"

_COLUMNS = f"""
    kind string, name string, n_envelopes bigint, field_type string, is_array boolean,
    {STAMP} string
"""


def build_manifest_rows(
    validation_df: DataFrame, stamp: str, xsds: XsdSet | None = None
) -> DataFrame:
    """Build each batch's manifest from its staged validation results.

    Versions come from the accepted envelopes, or from the rejected ones if none was accepted.
    If ``xsds`` is given for type resolution, the fields of all well-formed XML are also inferred.
    """
    file_name, version = (
        TypedColumn.of(validation_df, name).to(StringType())
        for name in ("file_name", VERSION)
    )
    files = validation_df.groupBy(BATCH, file_name.alias("name")).agg(
        F.count("*").alias("n_envelopes")
    )

    version_counts = validation_df.groupBy(BATCH, version.alias("name")).agg(
        F.count("*").alias("n_all"), F.count_if(is_accepted()).alias("n_accepted")
    )
    any_accepted = F.sum("n_accepted").over(Window.partitionBy(BATCH)) > 0
    n_envelopes = F.when(any_accepted, F.col("n_accepted")).otherwise(F.col("n_all"))
    versions = version_counts.withColumn("n_envelopes", n_envelopes).where(
        "n_envelopes > 0"
    )

    entries_by_kind = {FILE: files, "version": versions}
    if xsds is not None:
        entries_by_kind["field"] = _infer_fields(validation_df, xsds)
    schema = StructType.fromDDL(f"{BATCH} string, {_COLUMNS}")
    manifest_dfs = [
        conform(df.withColumns({"kind": F.lit(kind), STAMP: F.lit(stamp)}), schema)
        for kind, df in entries_by_kind.items()
    ]
    return reduce(DataFrame.union, manifest_dfs).where(F.isnotnull("name"))


def read_manifests(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the manifests of the given batches. A streamed batch has one per delivery."""
    return read_output(spark, folders, MANIFEST, _COLUMNS, missing_ok=True)


def _infer_fields(validation_df: DataFrame, xsds: XsdSet) -> DataFrame:
    paths = override_types(
        infer_paths(validation_df, [BATCH]), parse_leaf_types(xsds.texts[OLD_XSD])
    )
    field_type = F.when(F.col("is_struct"), "struct").otherwise(F.col("final_type"))
    return paths.withColumns({"name": to_dotted_path("path"), "field_type": field_type})
