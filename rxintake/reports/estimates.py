"""Single-pass approximate aggregations using bounded-size sketches merged across tasks."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Theta sketches with 2**13 entries are exact up to that size, with about 1.1% error beyond it.
# Their union is unaffected by row order or duplicates.
_LOG_SKETCH_ENTRIES = 13

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def build_patient_sketches(sessions: DataFrame) -> DataFrame:
    """Build a theta sketch of patients per pharmacy and landing day, to store and merge later."""
    sketch = F.theta_sketch_agg(F.xxhash64("patient"), _LOG_SKETCH_ENTRIES)
    return (
        sessions.where(F.col("patient").isNotNull())
        .groupBy("nihiiPharmacyNumber", "batch_day")
        .agg(F.count("*").alias("n_envelopes"), sketch.alias("patients"))
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients over a cube of pharmacy and day. Null dimensions mark totals."""
    merged_sketch = F.theta_union_agg("patients", _LOG_SKETCH_ENTRIES)
    return sketches.cube("nihiiPharmacyNumber", "batch_day").agg(
        F.sum("n_envelopes").alias("n_envelopes"),
        F.theta_sketch_estimate(merged_sketch).alias("n_patients"),
    )


def estimate_payload_percentiles(
    envelopes: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate the given percentiles of payload size, in characters, per landing day."""
    size = F.length("smc")
    probabilities = [percentile / 100 for percentile in percentiles]
    daily_stats = (
        envelopes.where(F.col("smc").isNotNull())
        .select("batch_day", size.alias("size"))
        .groupBy("batch_day")
        .agg(
            F.count("*").alias("n_envelopes"),
            F.max("size").alias("max_size"),
            F.percentile_approx("size", probabilities, _PERCENTILE_ACCURACY).alias(
                "sizes"
            ),
        )
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "sizes")
    exploded = daily_stats.select(
        "*", F.explode(by_percentile).alias("percentile", "payload_size")
    )
    return exploded.select(
        "batch_day", "percentile", "n_envelopes", "max_size", "payload_size"
    )


def find_frequent_patients(envelopes: DataFrame, support: float = 0.002) -> DataFrame:
    """Find all patients whose fraction of the envelopes is at least ``support``.

    False positives are possible, but not below ``support / 2``. The sketch tracks enough items
    to keep the frequency error under ``support / 4``.
    """
    k = math.ceil(2 / support)
    max_items_tracked = math.ceil(16 / support)
    top_k = F.call_function(
        "approx_top_k", F.col("patient"), F.lit(k), F.lit(max_items_tracked)
    )
    summary = envelopes.where(F.col("patient").isNotNull()).agg(
        top_k.alias("top"), F.count("*").alias("n_total")
    )
    counts = summary.select(F.inline("top").alias("patient", "n_envelopes"), "n_total")
    return counts.where(F.col("n_envelopes") >= 0.75 * support * F.col("n_total"))
