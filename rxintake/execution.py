"""Helpers that tune Spark job execution without changing the results."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.functions.constants import struct_array_literal
from rxintake.names import quoted

MAX_CONCURRENT_JOBS = 8
MAX_LISTED_VALUES = 100_000

# Shuffled rows are about 5x their stored size, so each input split needs several partitions.
_PARTITIONS_PER_SPLIT = 4

# At or below this many splits per core, skewed splits cost more than a shuffle.
_MAX_TASK_WAVES = 4

# Split size for staged parse trees, small enough for a task to sort their products in memory.
_STAGE_SPLIT_SIZE = "32m"


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which
    would parse a message once per reference. It never pushes a filter below the generator that
    produces its columns. Predicate pushdown still applies to the other columns.
    """
    computed_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    other_columns = [quoted(name) for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(computed_struct)))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition a scan round-robin into :func:`get_task_count` partitions."""
    return df.repartition(get_task_count(df))


def get_task_count(df: DataFrame) -> int:
    """Return the number of equally sized tasks to use for a scan.

    The count is a multiple of the core count, since one extra task would leave all other cores
    idle while it runs. Large scans get several tasks per split to keep retries cheap.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    waves = 1 if df.isStreaming else df.rdd.getNumPartitions() // cores
    return cores if waves <= 1 else cores * waves * _PARTITIONS_PER_SPLIT


def rebalance_if_skewed(df: DataFrame) -> DataFrame:
    """Balance a Parquet scan's rows across cores before CPU-bound work.

    A large scan is shuffled only if a split exceeds the average number of rows per core. Skew is
    measured by footer row counts rather than bytes, since duplicates compress to almost nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= _MAX_TASK_WAVES * cores:
        return repartition_evenly(df)
    split_counts = (
        df.select(F.spark_partition_id().alias("split")).groupBy("split").count()
    )
    max_rows, total_rows = (
        split_counts.agg(F.max("count"), F.sum("count")).fillna(0).first()
    )
    return df if max_rows * cores <= total_rows else repartition_evenly(df)


def cluster_by_column(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` to write fewer, evenly sized files. Skewed partitions are split."""
    return rows.hint("rebalance", column)


def collect_distinct_values(
    rows: DataFrame, column: Column | str, limit: int = MAX_LISTED_VALUES
) -> list:
    """Collect the sorted distinct non-null values. Raise if the cardinality exceeds ``limit``."""
    values = [
        row[0] for row in rows.select(column).distinct().limit(limit + 1).collect()
    ]
    if len(values) > limit:
        raise ValueError(f"{column} has more than {limit} distinct values")
    return sorted(value for value in values if value is not None)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of config records without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        F.inline(struct_array_literal(records, schema))
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently to keep the cluster utilized.

    If one fails, pending actions are cancelled and the error is raised after the running ones
    finish.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def sized_for(staged: DataFrame) -> Iterator[None]:
    """Temporarily use small input splits and scale shuffle partitions to the staged data size."""
    spark = staged.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": _STAGE_SPLIT_SIZE}
    ):
        num_splits = staged.rdd.getNumPartitions()
        is_large = num_splits > spark.sparkContext.defaultParallelism
        min_partitions = _PARTITIONS_PER_SPLIT * num_splits if is_large else 1
        with session_settings(
            spark, {conf_key: str(max(min_partitions, int(spark.conf.get(conf_key))))}
        ):
            yield
