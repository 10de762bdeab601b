"""Tests for passthrough of non-message JSON sources. The malformed lines are synthetic."""

import pytest

from rxintake import ingest
from rxintake.plans.passthrough import dataset_folder, pass_through, profile_datasets
from rxintake.sources.tables import read_table
from tests.builders import write_lines
from tests.comparison import assert_matches_brute_force, assert_rows


@pytest.fixture
def passed(spark, tmp_path):
    def ingest_lines(*lines):
        write_lines(tmp_path / "stock.2024.json.gz", lines)
        ingest(
            spark,
            str(tmp_path / "stock.2024.json.gz"),
            str(tmp_path / "out"),
            "warehouse",
        )
        return spark.read.parquet(str(tmp_path / "out" / "stock"))

    return ingest_lines


def test_infers_types_and_preserves_all_leaf_fields(spark, data_dir, tmp_path):
    datasets = pass_through(read_table(spark, data_dir, "feed_lines"), str(tmp_path))
    profile = profile_datasets(spark, str(tmp_path), datasets)
    assert_matches_brute_force(profile, "json_passthrough", data_dir)


def test_nested_duplicate_and_corrupt_records_round_trip(passed):
    line = '{"day":"2024-02-19","lots":[{"n":1},null],"price":2}'
    df = passed(line, line, " ", '{"price":0.5,"lots":[{"n":', '{"price":1e-1}')
    valid_row = (None, "2024-02-19", [{"n": 1}, None], 2.0)
    corrupt_row = ('{"price":0.5,"lots":[{"n":', None, None, None)
    assert_rows(df, [valid_row, valid_row, corrupt_row, (None, None, None, 0.1)])


def test_preserves_keys_with_case_collisions_or_special_characters(passed):
    df = passed('{"id":1,"ID":2,"a b":{"OBJECT<":3,"x`y":4},"":5}')
    assert df.first().asDict(True) == {
        "": 5,
        "ID": 2,
        "a b": {"OBJECT<": 3, "x`y": 4},
        "id_": 1,
    }


def test_rerun_overwrites_output_even_with_empty_input(passed):
    assert passed("{}", "{}").count() == 2
    assert passed().count() == 0


def test_glob_input_is_stored_under_source_name(spark, tmp_path):
    write_lines(tmp_path / "in" / "a.json", ['{"n":1}'])
    write_lines(tmp_path / "in" / "b.json", ['{"n":2}'])
    ingest(spark, f"{tmp_path}/in/*.json", str(tmp_path), "counts")
    assert_rows(spark.read.parquet(str(tmp_path / "counts")), [(1,), (2,)])


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_dataset_folder_rejects_path_traversal(name):
    with pytest.raises(ValueError, match="cannot name"):
        dataset_folder("output", name)
