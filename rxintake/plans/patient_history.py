"""SCD Type 2 history of patient attributes, with a validity period for each state.

Each merge writes one ``merged_on`` partition with the periods closed and opened on that day. On
read, a period's closed record supersedes its open one. Unchanged patients are not written, and
patients absent from the day's input are not shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.operators.dedupe import prefilter_by_keys
from rxintake.operators.validate import accepted, validate
from rxintake.sinks import replace_partitions
from rxintake.sources.xsd import XsdSet
from rxintake.storage import split_by_day, read_or_empty

ATTRIBUTES = ("patient_birth_year", "patient_sex", "patient_zip")

_MERGED_ON = "merged_on"

_COLUMNS = {
    "patient": "string",
    "valid_from": "date",
    "valid_to": "date",
    **dict.fromkeys(ATTRIBUTES, "string"),
}


def merge_days(envelopes: DataFrame, xsds: XsdSet, path: str) -> None:
    """Merge the accepted envelopes into the history at ``path``, in ascending day order."""
    for day, states in split_by_day(
        get_daily_states(accepted(validate(envelopes, xsds))), "batch_day"
    ):
        merge_day(states, day, path)


def get_daily_states(messages: DataFrame) -> DataFrame:
    """Return the ``state`` from the latest envelope per patient and landing day."""
    with_patient = messages.where(F.col("patient").isNotNull())
    state = F.max_by(F.struct(*ATTRIBUTES), "envelope_id")
    return with_patient.groupBy("patient", "batch_day").agg(state.alias("state"))


def merge_day(states: DataFrame, day: date, path: str) -> None:
    """Merge one day of :func:`get_daily_states`: close changed periods and open new ones.

    Days must be merged in ascending order. The latest day may be merged again with the same,
    corrected or additional states. A day that predates a patient's latest period fails the job and
    leaves the history unchanged.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    state = F.col("state")
    incoming = states.where(F.col("batch_day") == day).select("patient", state)
    records = _read_records(states.sparkSession, path)
    is_same_day = F.col(_MERGED_ON) == day
    candidates = prefilter_by_keys(records.where(~is_same_day), incoming, ["patient"])
    existing = candidates.union(records.where(is_same_day)).select(
        "patient", valid_from, F.struct(*ATTRIBUTES).alias("state")
    )
    patients = (
        existing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("patient")
        .agg(
            F.max(valid_from).alias("latest"),
            F.max(F.when(valid_from < day, F.struct(valid_from, state))).alias(
                "before"
            ),
            F.max(F.when(valid_from == day, state)).alias("merged"),
            F.max(F.when(valid_from.isNull(), state)).alias("reported"),
        )
    )
    affected_patients = patients.where(F.isnotnull("reported") | F.isnotnull("merged"))
    periods = affected_patients.select(
        "patient", F.inline(_build_validity_periods(day))
    )
    output_df = periods.select(
        "patient", valid_from, valid_to, "state.*", F.lit(day).alias(_MERGED_ON)
    )
    replace_partitions(output_df, path, _MERGED_ON)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read every patient's validity periods. ``valid_to`` is null for the current period."""
    periods = _read_records(spark, path).groupBy("patient", "valid_from", *ATTRIBUTES)
    return periods.agg(F.max("valid_to").alias("valid_to")).select(*_COLUMNS)


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in {**_COLUMNS, _MERGED_ON: "date"}.items()
    )
    is_retracted = F.col("valid_from").eqNullSafe(F.col("valid_to"))
    return read_or_empty(spark, path, schema).where(~is_retracted)


def _build_validity_periods(day: date) -> Column:
    """Build the array of a patient's validity periods that are closed or opened on ``day``.

    A state corrected by a rerun of the same day is kept as a zero-length period. This ensures that
    the day's partition is overwritten even if no period ends on that day any more.
    """

    def build_period(state: Column, start: Column, end: Column) -> Column:
        return F.struct(
            start.alias("valid_from"), end.alias("valid_to"), state.alias("state")
        )

    merge_date = F.lit(day)
    null_date = F.lit(None).cast("date")
    previous = F.col("before")
    merged_state = F.col("merged")
    state = F.coalesce("reported", merged_state)
    has_changed = state.isNotNull() & ~state.eqNullSafe(previous["state"])
    periods = F.array(
        F.when(
            has_changed & previous.isNotNull(),
            build_period(previous["state"], previous["valid_from"], merge_date),
        ),
        F.when(has_changed, build_period(state, merge_date, null_date)),
        F.when(
            merged_state != state, build_period(merged_state, merge_date, merge_date)
        ),
    )
    out_of_order_error = F.raise_error(f"the history already holds days after {day}")
    return F.when(F.col("latest") > day, out_of_order_error).otherwise(
        F.array_compact(periods)
    )
