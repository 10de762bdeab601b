"""Tests for shared scratch storage and Spark execution helpers."""

import json
import logging
from pathlib import Path
from types import SimpleNamespace

import pytest

from rxintake.execution import (
    collect_distinct_values,
    run_concurrently,
    session_settings,
    sized_for,
)
from rxintake.sinks import write_parquet
from rxintake.storage import new_folder_path, scratch_folder, get_shared_root
from tests.comparison import get_dictionary_encoded_columns


def test_stage_paths_are_under_checkpoint_dir(spark):
    assert new_folder_path(spark, "stage").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_folder_is_deleted_on_success_and_kept_on_failure(spark):
    with scratch_folder(spark, "job") as success_dir:
        assert Path(success_dir).is_dir()
    with pytest.raises(KeyError), scratch_folder(spark, "job") as failure_dir:
        raise KeyError
    assert not Path(success_dir).exists() and Path(failure_dir).is_dir()


def test_collect_distinct_values_raises_when_limit_exceeded(spark):
    assert collect_distinct_values(spark.range(3), "id", limit=3) == [0, 1, 2]
    with pytest.raises(ValueError, match="more than 3"):
        collect_distinct_values(spark.range(4), "id", limit=3)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_settings_are_restored_after_an_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "2",
    }
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert {key: spark.conf.get(key, None) for key in settings} == original_settings


def test_shuffle_partitions_increase_only_for_large_stages(spark):
    cores = spark.sparkContext.defaultParallelism
    conf_key = "spark.sql.shuffle.partitions"
    default_partitions = spark.conf.get(conf_key)
    with sized_for(spark.range(0, 10_000, 1, 50 * cores)):
        assert int(spark.conf.get(conf_key)) >= 50 * cores
    with sized_for(spark.range(0, 10_000, 1, cores)):
        assert spark.conf.get(conf_key) == default_partitions


def test_every_write_is_logged_with_its_target(spark, tmp_path, caplog):
    target = str(tmp_path / "table")
    with caplog.at_level(logging.INFO, "rxintake.audit"):
        write_parquet(spark.range(1), target)
    (record,) = [
        json.loads(r.message) for r in caplog.records if r.name == "rxintake.audit"
    ]
    assert (record["target"], record["outcome"]) == (target, "succeeded")


def test_key_columns_are_written_without_dictionary_encoding(spark, tmp_path):
    df = spark.range(0, 100, 1, 1).selectExpr(
        "'m' AS messageID", "'create' AS operation"
    )
    write_parquet(df, str(tmp_path / "table"))
    assert get_dictionary_encoded_columns(tmp_path / "table") == {"operation"}
