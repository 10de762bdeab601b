"""Runtime helpers for corpus operators: staging, bounded Arrow batches and per-worker caching."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rxintake.execution import session_settings
from rxintake.storage import join_path, scratch_folder, stage

Stage = Callable[[DataFrame], DataFrame]
Built = TypeVar("Built")

BATCH_BYTES = 8 << 20

_PARTITIONS_PER_SPLIT = 2

_STEP_SETTINGS = {
    # Lookups are staged before they are joined. That leaves a plain shuffle on both sides of the
    # join, which AQE requires to split a skewed key across tasks according to its size.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def staged_steps(source: DataFrame, label: str) -> Iterator[Stage]:
    """Yield a function that materializes a DataFrame to shared storage and reads it back.

    Losing an executor therefore recomputes at most part of one step. Staging tables are deleted on
    successful exit, so write results needed afterwards with :func:`rxintake.storage.stage`. Inside
    the block, the shuffle partition count scales with ``source`` to keep partition sizes stable.
    """
    spark = source.sparkSession
    step_ids = count()
    conf_key = "spark.sql.shuffle.partitions"
    n_partitions = max(
        _PARTITIONS_PER_SPLIT * source.rdd.getNumPartitions(),
        int(spark.conf.get(conf_key)),
    )
    settings = {**_STEP_SETTINGS, conf_key: str(n_partitions)}
    with scratch_folder(spark, label) as folder, session_settings(spark, settings):
        yield lambda df: stage(df, join_path(folder, f"step-{next(step_ids)}"))


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the smaller side to avoid sorting the larger side."""
    return df.hint("shuffle_hash")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size in bytes, unless it is already configured."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(BATCH_BYTES))


def map_batches(
    df: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(function, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Built], source: Any
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily evaluates ``factory(source)`` once per Python worker.

    ``source`` is broadcast, so it must have a fixed size (for example, a vocabulary).
    """
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["source"])
        return cache["built"]

    return get_or_create


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)
