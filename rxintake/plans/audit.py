"""Audit table of input and output row counts for each step of each load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.execution import create_literal_df
from rxintake.operators.decode import VERSION
from rxintake.operators.validate import is_accepted
from rxintake.plans.outputs import BATCH, batch_name, read_output
from rxintake.plans.tables import MESSAGES, PATIENTS, PRODUCTS, QUARANTINE, STAMP

# Each entry is (step name, input count column, output count column, target table).
_STEPS = (
    ("decode", "envelopes", "texts", QUARANTINE),
    ("validate", "texts", "accepted", QUARANTINE),
    ("explode", "accepted", "dispensations", None),
    ("dedupe", "dispensations", "keys", MESSAGES),
    ("product", "keys", "products", PRODUCTS),
    ("patient", "dispensations", "patients", PATIENTS),
)

_STORED_COUNTS = {"keys": MESSAGES, "products": PRODUCTS, "patients": PATIENTS}


def build_audit_records(
    validation_results: DataFrame, folders: Sequence[str], load_stamp: str
) -> DataFrame:
    """Return one audit record per batch and step of a completed load, including zero counts.

    Counts for the early steps come from the staged ``validation_results``, and the rest from the
    written tables, so no message is parsed again.
    """
    spark = validation_results.sparkSession
    batches = [
        {BATCH: batch_name(folder), "folder": folder.rstrip("/")} for folder in folders
    ]
    counts = create_literal_df(spark, batches, f"{BATCH} string, folder string")
    validation_counts = validation_results.groupBy(BATCH).agg(
        F.count("*").alias("envelopes"),
        F.count(VERSION).alias("texts"),
        F.count_if(is_accepted()).alias("accepted"),
        F.sum("n_products").alias("dispensations"),
    )
    counts = counts.join(validation_counts, BATCH, "left")
    for count_col, table in _STORED_COUNTS.items():
        stored_df = read_output(spark, folders, table, f"{STAMP} string")
        counts = counts.join(
            stored_df.groupBy(BATCH).agg(F.count("*").alias(count_col)), BATCH, "left"
        )

    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.col(rows_in).alias("rows_in"),
            F.col(rows_out).alias("rows_out"),
            F.concat("folder", F.lit("/"), F.lit(target_table)).alias("target_path"),
        )
        for step, rows_in, rows_out, target_table in _STEPS
    ]
    return counts.fillna(0).select(
        BATCH, F.inline(F.array(*steps)), F.lit(load_stamp).alias(STAMP)
    )
