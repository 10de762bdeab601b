"""Builders for the six relational tables derived from dispensing messages.

Each builder takes ``batch_cols``, the columns that identify an independent batch. Rows are
deduplicated within each batch only, and these columns are passed through to the output.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.functions.compounds import COMPOUND_PATH, fingerprint
from rxintake.functions.patients import PATIENT_KEY, attribute_columns, patient_key
from rxintake.message import (
    ARRIVAL_ORDER,
    COMPOUNDS,
    DISPENSATION_KEY,
    GUID,
    TABLE_SUBTREES,
)
from rxintake.names import quoted
from rxintake.operators.align import TypedColumn
from rxintake.operators.dedupe import deduplicate_dispensations
from rxintake.operators.unfold import unfold

MESSAGES = "smc_messages.parquet"
PATIENTS = "smc_patient.parquet"
PRODUCTS = "smc_product.parquet"
PRESCRIBERS = "smc_hcparty.parquet"
METADATA = "smc_metaDataList.parquet"
CARE_ACTIVITIES = "smc_pharmaceuticalCareActivities.parquet"
QUARANTINE = "corruptedRecords.json"

TABLES = (MESSAGES, PATIENTS, PRODUCTS, PRESCRIBERS, METADATA, CARE_ACTIVITIES)
OUTPUTS = (*TABLES, QUARANTINE)

STAMP = "BatchDate"

# The subtree flattened into each child table.
SUBTREES = {
    PRODUCTS: "product",
    PRESCRIBERS: "hcparty",
    METADATA: "metaDataList",
    CARE_ACTIVITIES: "pharmaceuticalCareActivities",
}

# Leading columns of every table except the patient table.
LEADING_COLUMNS = (
    *DISPENSATION_KEY,
    "operation",
    "sessionDateTime",
    "messageCreateDate",
)


def new_stamp() -> str:
    """Return the current timestamp as a string, used to tag all rows of a run."""
    return datetime.now().isoformat(sep=" ", timespec="microseconds")


def catalog_name(table: str) -> str:
    """Return a table's catalog name, e.g. ``metadatalist`` for ``smc_metaDataList.parquet``."""
    return table.removeprefix("smc_").removesuffix(".parquet").lower()


def get_available_tables(dispensations: DataFrame) -> list[str]:
    """Return all table names except those whose subtree is missing from the input schema."""
    unavailable = [
        name
        for name, subtree in SUBTREES.items()
        if subtree not in dispensations.columns
    ]
    return [name for name in TABLES if name not in unavailable]


def row_key(table: str, columns: Sequence[str]) -> Sequence[str]:
    """Return the key columns that identify a row in the table."""
    return (
        [*attribute_columns(columns), PATIENT_KEY]
        if table == PATIENTS
        else DISPENSATION_KEY
    )


def build_deduplicated_rows(
    dispensations: DataFrame, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the first row received per key, with its patient key, for the five keyed tables."""
    return deduplicate_dispensations(
        select_table_columns(dispensations, batch_cols), batch_cols
    )


def select_table_columns(
    dispensations: DataFrame, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the columns used by :func:`build_deduplicated_rows`, without removing duplicates."""
    return dispensations.select(
        *batch_cols,
        *LEADING_COLUMNS,
        *ARRIVAL_ORDER,
        "nihiiPharmacyNumber",
        "dispensedWithPrescription",
        "patient",
        patient_key(dispensations.columns).alias(PATIENT_KEY),
        *[name for name in SUBTREES.values() if name in dispensations.columns],
    )


def patient_table(
    df: DataFrame, run_timestamp: str, batch_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct combination of patient attributes with its patient key.

    ``df`` must contain all dispensations, including duplicates, or all messages that have one.
    """
    attributes = map(quoted, attribute_columns(df.columns))
    patients = df.select(*batch_cols, *attributes).distinct()
    return patients.withColumns(
        {PATIENT_KEY: patient_key(df.columns), STAMP: F.lit(run_timestamp)}
    )


def build_keyed_tables(
    deduplicated: DataFrame,
    run_timestamp: str,
    table_names: Collection[str] = TABLES,
    batch_cols: Sequence[str] = (),
    box_values: bool = False,
) -> dict[str, DataFrame]:
    """Build the requested per-dispensation tables by projecting :func:`build_deduplicated_rows`."""
    timestamped = deduplicated.withColumn(STAMP, F.lit(run_timestamp))
    leading_cols = [*batch_cols, *LEADING_COLUMNS]
    flatten_table = partial(unfold, box_values=box_values, established=TABLE_SUBTREES)
    tables = {}
    for name in table_names:
        if name == MESSAGES:
            context_cols = [
                "nihiiPharmacyNumber",
                "dispensedWithPrescription",
                PATIENT_KEY,
            ]
            tables[name] = timestamped.select(*leading_cols, *context_cols, STAMP)
        elif name == PRODUCTS:
            tables[name] = flatten_table(
                _build_product_rows(timestamped, leading_cols), omit={f"product_{GUID}"}
            )
        elif name in SUBTREES:
            tables[name] = flatten_table(
                timestamped.select(*leading_cols, STAMP, SUBTREES[name])
            )
    return tables


def _build_product_rows(df: DataFrame, leading_cols: Sequence[str]) -> DataFrame:
    """Build product rows, computing ``compoundsID`` unless the legacy one is already present."""
    if "compoundsID" not in df.columns:
        compounds = TypedColumn.of(df, "product").at(COMPOUND_PATH).to(COMPOUNDS)
        df = df.withColumn("compoundsID", fingerprint(compounds))
    return df.dropna(subset=["messageID", GUID]).select(
        *leading_cols,
        "patient",
        PATIENT_KEY,
        "dispensedWithPrescription",
        "nihiiPharmacyNumber",
        "compoundsID",
        STAMP,
        "product",
    )
