"""Shared scratch storage and file system helpers.

Intermediate results are staged as Parquet tables under ``spark.checkpoint.dir``, so they survive
executor loss and downstream steps benefit from column pruning.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rxintake.execution import cluster_by_column, collect_distinct_values


def join_path(root: str, *parts: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([root.rstrip("/"), *parts])


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rxintake-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, or under the shared directory by default."""
    parent = parent or join_path(get_shared_root(spark), "rxintake")
    return join_path(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> Iterator[str]:
    """Create a scratch directory for a job's staged data and delete it on success.

    It is created under ``parent``, or under the shared directory by default. On failure, the
    staged data is kept so that the job can be resumed from it.
    """
    scratch_dir = new_folder_path(spark, label, parent)
    file_system, path = _get_fs_and_path(spark, scratch_dir)
    file_system.mkdirs(path)
    yield scratch_dir
    file_system.delete(path, True)


def stage(
    rows: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    dictionaries: bool = True,
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back to truncate lineage and avoid recomputation.

    ``dictionaries=False`` disables dictionary encoding, which speeds up writing high-cardinality
    strings but produces larger files.
    """
    spark = rows.sparkSession
    path = path or new_folder_path(spark, "stage")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if not dictionaries:
        writer = writer.option("parquet.enable.dictionary", "false")
    writer.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def split_by_day(rows: DataFrame, day_column: str) -> Iterator[tuple[date, DataFrame]]:
    """Materialize ``rows`` once, then yield each day and its rows in chronological order."""
    with scratch_folder(rows.sparkSession, "days") as scratch_dir:
        staged = stage(
            cluster_by_column(rows, day_column),
            join_path(scratch_dir, "rows"),
            [day_column],
        )
        if not staged.where(F.isnull(day_column)).isEmpty():
            raise ValueError(f"some rows have no {day_column}")
        for day in collect_distinct_values(staged, day_column):
            yield day, staged.where(F.col(day_column) == day)


def read_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    return spark.read.schema(schema).parquet(*([path] if exists(spark, path) else []))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the given path or URI."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    file_system, path = _get_fs_and_path(spark, pattern)
    return sorted(
        match.getPath().toString() for match in file_system.globStatus(path) or ()
    )


def get_data_file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map the name of each Spark part file directly under ``directory`` to its size in bytes."""
    escaped_dir = re.sub(r"[*?\[\]{}]", r"\\\g<0>", directory)
    file_system, pattern = _get_fs_and_path(spark, join_path(escaped_dir, "part-*"))
    files = file_system.globStatus(pattern) or ()
    return {file.getPath().getName(): file.getLen() for file in files}


def publish_files(spark: SparkSession, staging_dir: str, table_dir: str) -> None:
    """Move staged data files into a table on the same file system. This is idempotent."""
    file_system, target = _get_fs_and_path(spark, table_dir)
    file_system.mkdirs(target)
    for name in get_data_file_sizes(spark, staging_dir):
        if not file_system.rename(
            *[
                _hadoop_path(spark, join_path(root, name))
                for root in (staging_dir, table_dir)
            ]
        ):
            raise OSError(f"could not move {name} from {staging_dir} to {table_dir}")


def read_json_file(spark: SparkSession, location: str) -> dict:
    """Read a JSON object from a small file. Return ``{}`` if the file is missing or empty."""
    text = read_text_file(spark, location) if exists(spark, location) else ""
    return json.loads(text or "{}")


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, such as an XSD or a marker file."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.create(path)) as stream:
        stream.write(text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, such as an XSD or a marker file."""
    file_system, path = _get_fs_and_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")


def _hadoop_path(spark: SparkSession, location: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _hadoop_path(spark, location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
