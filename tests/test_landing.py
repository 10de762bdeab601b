"""Tests for reading landing files. The malformed lines are synthetic."""

import json
from collections import Counter
from datetime import date, datetime

from pyspark.sql import functions as F

from rxintake.execution import session_settings
from rxintake.sources.landing import (
    read_envelope_files,
    read_lines,
    with_new_patient_columns,
)
from tests.awkward import NUMBER_LITERAL_CASES
from tests.builders import write_lines
from tests.comparison import assert_rows, max_partition_fraction, collect_rows


def test_parses_declared_fields_and_preserves_corrupt_lines(spark, tmp_path):
    valid_record = {
        "patient_birth_year": 1970,
        "envelope_id": 7,
        "received_at": "2024-03-31T02:30:00",
    }
    lines = [
        json.dumps(valid_record | {"Operation": "other"}),
        "",
        '{"smc": "cut',
        "[{}]",
    ]
    write_lines(tmp_path / "202403" / "20240331" / "a b%.json.gz", lines)
    envelopes = read_envelope_files(spark, f"{tmp_path}/*/*/*.gz")
    assert_rows(
        envelopes.select(
            "patient_birth_year", "received_at", "operation", "corrupt_line"
        ),
        [
            ("1970", datetime(2024, 3, 31, 2, 30), None, None),
            (None, None, None, '{"smc": "cut'),
            (None, None, None, "[{}]"),
        ],
    )
    file_metadata = envelopes.select("file_name", "batch_day").distinct()
    assert_rows(file_metadata, [("a b%.json.gz", date(2024, 3, 31))])


def test_preserves_numeric_literal_formatting(spark, tmp_path):
    write_lines(tmp_path / "a.json", NUMBER_LITERAL_CASES)
    zip_codes = read_envelope_files(spark, str(tmp_path)).select("patient_zip")
    assert_rows(zip_codes, zip(NUMBER_LITERAL_CASES.values()))


def test_new_patient_fields_become_columns(spark, tmp_path):
    records = [
        {"patientInsurer": "i"},
        {"patient_ZIP": 1, "patientConcat": "c", "outpatient": "o"},
    ]
    write_lines(tmp_path / "a.json", map(json.dumps, records))
    envelopes = with_new_patient_columns(read_envelope_files(spark, str(tmp_path)))
    added_columns = ["patientConcat_", "patientInsurer", "patient_ZIP_"]
    assert envelopes.columns[-3:] == added_columns
    assert_rows(envelopes.select(added_columns), [(None, "i", None), ("c", None, "1")])


def test_small_file_with_many_lines_is_repartitioned_evenly(spark, tmp_path):
    write_lines(tmp_path / "flood.json.gz", ["{}"] * 20_000)
    for i in range(20):
        write_lines(tmp_path / f"{i}.json.gz", map(str, range(100)))
    write_lines(tmp_path / "plain.json", ["{}"])
    lines = read_lines(spark, str(tmp_path))
    assert lines.count() == 22_001
    assert max_partition_fraction(lines) < 1.1 / spark.sparkContext.defaultParallelism


def test_large_input_shuffles_only_oversized_files(spark, tmp_path):
    for i in range(20 * spark.sparkContext.defaultParallelism):
        write_lines(tmp_path / f"{i}.json.gz", map(str, range(100)))
    write_lines(tmp_path / "oversized.json.gz", map(str, range(300)))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        file_partitions = read_lines(spark, str(tmp_path)).select(
            "file_path", F.spark_partition_id()
        )
        partition_counts = Counter(
            path.rpartition("/")[2] for path, _ in set(collect_rows(file_partitions))
        )
    assert (
        partition_counts.pop("oversized.json.gz")
        == spark.sparkContext.defaultParallelism
    )
    assert set(partition_counts.values()) == {1}
