"""Output sinks: Parquet directories, catalog tables and the JSON quarantine.

Every write logs one JSON record with its target and duration to the ``rxintake.audit`` logger.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rxintake.execution import run_concurrently
from rxintake.message import DISPENSATION_KEY

_LOG = logging.getLogger("rxintake.audit")

# Keep null fields and microsecond precision so that records round-trip unchanged.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Disable dictionary encoding for high-cardinality key and timestamp columns. Parquet would build
# a dictionary for each file and then fall back to plain encoding.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false"
    for name in (*DISPENSATION_KEY, "sessionDateTime")
}


@contextmanager
def logged_step(step: str, **context: str) -> Iterator[None]:
    """Log a step's name, context, outcome and duration when it ends."""
    start_time, outcome = time.monotonic(), "failed"
    try:
        yield
        outcome = "succeeded"
    finally:
        elapsed_ms = int(1000 * (time.monotonic() - start_time))
        _LOG.info(
            json.dumps(
                {"step": step, **context, "outcome": outcome, "millis": elapsed_ms}
            )
        )


def write_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the Parquet table at ``path``. An empty table keeps its schema."""
    with logged_step("write_parquet", target=path):
        writer = rows.write.mode("overwrite").options(**_NO_DICTIONARY_OPTIONS)
        writer.partitionBy(*partition_by).parquet(path)


def append_parquet(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Append rows to the Parquet table at ``path``."""
    with logged_step("append_parquet", target=path):
        rows.write.mode("append").partitionBy(*partition_by).parquet(path)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Existing files are replaced only when the whole job commits, so ``rows`` may be derived from
    the same table, and a retried task can reread its input.
    """
    with logged_step("replace_partitions", target=path):
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).parquet(path)


def write_json(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the JSON Lines directory at ``path``."""
    with logged_step("write_json", target=path):
        rows.write.mode("overwrite").partitionBy(*partition_by).options(
            **_JSON_OPTIONS
        ).json(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Overwrite the directory of text files at ``path``."""
    with logged_step("write_lines", target=path):
        lines.write.mode("overwrite").text(path)


def read_json(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines files written by :func:`write_json`."""
    return spark.read.schema(schema).options(**_JSON_OPTIONS).json(path)


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    database: str,
    location: str | None = None,
) -> None:
    """Create or overwrite managed tables, creating the database at ``location`` if needed."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)"
    if location:
        spark.sql(
            f"{statement} LOCATION :location",
            {"database": database, "location": location},
        )
    else:
        spark.sql(statement, {"database": database})

    def save_table(name: str) -> None:
        with logged_step("publish_table", database=database, table=name):
            tables[name].write.mode("overwrite").saveAsTable(
                f"{database}.{name}", "parquet"
            )

    run_concurrently(spark, [partial(save_table, name) for name in tables])
