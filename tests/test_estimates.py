"""Tests that sketch-based and sample-based estimates stay within their error bounds."""

import math
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from rxintake.queries.validation import sampled_validation
from rxintake.reports.estimates import (
    estimate_distinct_patients,
    find_frequent_patients,
    build_patient_sketches,
)
from rxintake.reports.validation import estimate_rejection_rates
from rxintake.sources.tables import read_table
from tests.brute_force.feed import read_feed
from tests.comparison import assert_rows, collect_rows


@pytest.fixture(params=["large_dir", "awkward_dir"])
def feed_dir(request):
    return request.getfixturevalue(request.param)


def _get_holdout_days(feed):
    return [max(feed.days) - timedelta(days_back) for days_back in range(3)]


def test_patient_sketches_stay_small_at_high_cardinality(spark):
    visits = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("patient"),
        F.lit("1").alias("nihiiPharmacyNumber"),
        F.make_date(F.lit(2024), F.lit(2), F.col("id") % 7 + 1).alias("batch_day"),
    )
    sketches = build_patient_sketches(visits)
    assert sketches.agg(F.max(F.length("patients"))).first()[0] < 140_000
    grand_total = (
        estimate_distinct_patients(sketches).where("batch_day is null").first()
    )
    assert grand_total.n_patients == pytest.approx(200_000, rel=0.05)


def test_finds_frequent_patients_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 3000
    patient = (
        F.when(bucket < 1000, "third")
        .when(bucket < 1006, "edge")
        .when(bucket < 1008, "rare")
    )
    envelopes = spark.range(600_000).select(
        patient.otherwise(F.hex("id")).alias("patient")
    )
    estimated_counts = dict(
        collect_rows(find_frequent_patients(envelopes).drop("n_total"))
    )
    assert estimated_counts == pytest.approx({"third": 200_000, "edge": 1200}, abs=600)


def test_ten_percent_sample_estimates_rejection_rate_regardless_of_row_order(
    spark, feed_dir, xsds
):
    days = read_feed(feed_dir).days
    estimates = collect_rows(sampled_validation(spark, feed_dir))
    assert {row[0]: row[1] for row in estimates} == {
        day: len(days[day].envelopes) for day in days
    }
    for day, total, n, _, rate in estimates:
        true_rate = len(days[day].rejected) / total
        assert abs(n - 0.1 * total) <= 1.5 * math.sqrt(total) + 1
        assert (
            abs(rate - true_rate)
            <= 5 * math.sqrt(true_rate * (1 - true_rate) / n) + 3 / n
            if n
            else not rate
        )
    reordered_df = (
        read_table(spark, feed_dir, "envelopes").orderBy(F.desc("smc")).repartition(3)
    )
    assert_rows(estimate_rejection_rates(reordered_df, xsds), estimates)
