"""Shared helpers for starting streaming queries and reading and writing micro-batches.

After a failure, Spark replays a micro-batch with the same batch ID and input. Jobs write each
micro-batch to its own partition and read only earlier ones, so writes are idempotent: a retry
overwrites the failed attempt, and no rows are lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from rxintake.execution import cluster_by_column, session_settings
from rxintake.sinks import replace_partitions, write_parquet
from rxintake.storage import (
    exists,
    join_path,
    read_or_empty,
    read_text_file,
    write_text_file,
)

MICRO_BATCH_COLUMN = "delivery"
DAY_COLUMN = "day"

_LATEST_MICRO_BATCH_MARKER = "_newest_delivery"

# State grows with the input, so keep it off-heap in RocksDB unless the session overrides this.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query checkpointed under ``folder``."""
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    missing_defaults = {
        key: value
        for key, value in _STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with session_settings(spark, missing_defaults):
        return writer.option(
            "checkpointLocation", join_path(folder, "_checkpoint")
        ).start()


def with_micro_batch_id(rows: DataFrame, column_name: str) -> DataFrame:
    """Add a column with the micro-batch ID, which is only available from the task context."""

    @F.arrow_udf("bigint")
    def get_batch_id(placeholders: pa.Array) -> pa.Array:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        return pa.repeat(batch_id, len(placeholders))

    return rows.withColumn(column_name, get_batch_id(F.lit(True)))


def micro_batch_partition_name(number: int) -> str:
    """Return the partition directory name for a micro-batch ID."""
    return f"{MICRO_BATCH_COLUMN}={number}"


def write_delivery(rows: DataFrame, table: str, number: int) -> None:
    """Write a micro-batch to a table that is read in full or with :func:`read_micro_batches`."""
    write_parquet(rows, join_path(table, micro_batch_partition_name(number)))


def read_micro_batches(
    spark: SparkSession, table: str, schema: StructType | str, batch_ids: Iterable[int]
) -> DataFrame:
    """Read the given micro-batches without listing any other partitions."""
    return spark.read.schema(schema).parquet(
        *[join_path(table, micro_batch_partition_name(n)) for n in batch_ids]
    )


def write_by_day(rows: DataFrame, table: str, number: int, day: Column) -> None:
    """Write a micro-batch partitioned by day, for lookups with :func:`read_day_partitions`."""
    output_df = rows.withColumns({DAY_COLUMN: day, MICRO_BATCH_COLUMN: F.lit(number)})
    replace_partitions(
        cluster_by_column(output_df, DAY_COLUMN), table, DAY_COLUMN, MICRO_BATCH_COLUMN
    )


def read_day_partitions(
    spark: SparkSession,
    table: str,
    schema: StructType,
    days: Iterable[date],
    before: int,
) -> DataFrame:
    """Read rows with a micro-batch ID below ``before``, listing only the given day partitions."""
    folders = [join_path(table, f"{DAY_COLUMN}={day}") for day in days]
    folders = [folder for folder in folders if exists(spark, folder)]
    reader = spark.read.schema(
        StructType([*schema, StructField(MICRO_BATCH_COLUMN, LongType())])
    )
    rows = (
        reader.option("basePath", table).parquet(*folders)
        if folders
        else reader.parquet()
    )
    return rows.where(F.col(MICRO_BATCH_COLUMN) < before).select(*schema.names)


def write_snapshot(rows: DataFrame, table: str, number: int) -> None:
    """Write a full snapshot of a small table as of the given micro-batch.

    Writes alternate between two directories, so the previous snapshot stays intact for readers
    and retries.
    """
    write_parquet(rows.hint("rebalance"), _snapshot_folder(table, number))
    write_text_file(
        rows.sparkSession, join_path(table, _LATEST_MICRO_BATCH_MARKER), str(number)
    )


def read_snapshot(
    spark: SparkSession, table: str, schema: str, number: int | None = None
) -> DataFrame:
    """Read a micro-batch's snapshot, by default the latest. Only the last two are retained."""
    if number is None:
        marker_path = join_path(table, _LATEST_MICRO_BATCH_MARKER)
        number = (
            int(read_text_file(spark, marker_path) or 0)
            if exists(spark, marker_path)
            else 0
        )
    return read_or_empty(spark, _snapshot_folder(table, number), schema)


def _snapshot_folder(table: str, number: int) -> str:
    return join_path(table, "odd" if number % 2 else "even")
