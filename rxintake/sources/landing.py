"""Batch and streaming readers for landing files in plain or compressed JSON Lines format."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.execution import repartition_evenly, evaluate_once
from rxintake.functions.json_text import parse_json_members, get_member
from rxintake.functions.patients import (
    OTHER_ATTRIBUTES,
    PATIENT_KEY,
    patient_member_names,
    patient_members,
)
from rxintake.functions.text import is_blank
from rxintake.names import unique_names
from rxintake.storage import join_path

# Declared fields of a JSON envelope. Not every feed populates the first two.
ENVELOPE_FIELDS = {
    "envelope_id": "bigint",
    "received_at": "timestamp_ntz",
    "operation": "string",
    "patient": "string",
    "patient_birth_year": "string",
    "patient_sex": "string",
    "patient_zip": "string",
    "smc": "string",
}

# Map column holding undeclared envelope fields and those that don't match their declared type.
UNDECLARED_FIELDS = "other_members"

ENVELOPE_FILES = "*.gz"

# Maximum number of undeclared patient attributes promoted to columns. The rest share one column.
MAX_PATIENT_COLUMNS = 64

# String formats that can be cast losslessly to each typed field's column type.
_CANONICAL_PATTERNS = {
    "envelope_id": r"\A(?:0|-?[1-9][0-9]*)\z",
    "received_at": r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?\z",
}

# Extensions of unsplittable files, each of which must be read by a single task.
_UNSPLITTABLE = r"\.(gz|gzip|zst|zstd|deflate|snappy|lz4)$"

# Files full of resends compress so well that they hold this many times the usual messages per byte.
_WORST_CASE_EXPANSION = 16

# Input bytes per core in each streaming micro-batch.
_BYTES_PER_CORE = 32 * 1024 * 1024


def read_lines(spark: SparkSession, patterns: str | Sequence[str]) -> DataFrame:
    """Read the matching files into one row of ``file_path`` and ``line_text`` per line.

    Gzip files are unsplittable, so lines from files that could cause stragglers are repartitioned,
    at about 5% of the cost of parsing them. A large input of medium-sized files is not shuffled.
    """
    paths = [patterns] if isinstance(patterns, str) else list(patterns)
    text = spark.read.text(paths)
    metadata = F.col("_metadata")
    is_large = metadata["file_size"] > _max_unsplit_file_size(text, paths)
    needs_repartition = metadata["file_name"].rlike(_UNSPLITTABLE) & is_large
    repartitioned = repartition_evenly(_with_file_path(text.where(needs_repartition)))
    return _with_file_path(text.where(~needs_repartition)).unionByName(repartitioned)


def stream_lines(
    spark: SparkSession, pattern: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from the matching files as they arrive, regardless of modification time.

    A backlog is processed in micro-batches of up to ``max_files`` files if set. Otherwise,
    micro-batches have a byte limit proportional to the number of cores.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        n_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", n_cores * _BYTES_PER_CORE)
    return _with_file_path(reader.text(pattern))


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line as a JSON envelope.

    Each row has the declared fields, the source file, the landing day from the file path and the
    undeclared fields. A line that isn't a single JSON object is preserved in ``corrupt_line``. A
    missing ``envelope_id`` defaults to a hash of the line, so deduplication does not depend on row
    order or on how the input is split into files.
    """
    line = F.col("line_text")
    members = F.col("members")
    fields = {
        key: get_member(members, key).try_cast(dtype)
        for key, dtype in ENVELOPE_FIELDS.items()
    }
    fields["envelope_id"] = F.coalesce(fields["envelope_id"], F.xxhash64(line))

    def is_undeclared_or_mismatched(key: Column, value: Column) -> Column:
        type_mismatches = [
            (key == name)
            & (value.try_cast(ENVELOPE_FIELDS[name]).isNull() | ~value.rlike(pattern))
            for name, pattern in _CANONICAL_PATTERNS.items()
        ]
        return ~key.isin(*fields) | (value.isNotNull() & reduce(or_, type_mismatches))

    dir_name = F.regexp_extract("file_path", r"(?:^|/)(\d{8})/[^/]+$", 1)
    iso_day = F.regexp_replace(dir_name, r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")
    return evaluate_once(
        lines.where(~is_blank(line)), members=parse_json_members(line)
    ).select(
        "file_path",
        F.substring_index("file_path", "/", -1).alias("file_name"),
        iso_day.try_cast("date").alias("batch_day"),
        *[value.alias(key) for key, value in fields.items()],
        F.map_filter(members, is_undeclared_or_mismatched).alias(UNDECLARED_FIELDS),
        F.when(members.isNull(), line).alias("corrupt_line"),
    )


def read_envelope_files(
    spark: SparkSession, patterns: str | Sequence[str]
) -> DataFrame:
    """Read envelopes from the matching files; see :func:`parse_envelopes`."""
    return parse_envelopes(read_lines(spark, patterns))


def read_landing_days(
    spark: SparkSession,
    landing_root: str,
    days: Sequence[date],
    file_glob: str = ENVELOPE_FILES,
) -> DataFrame:
    """Read envelopes from ``landing_root/yyyyMM/yyyyMMdd``. Fail if a day has no matching files."""
    patterns = [
        join_path(landing_root, f"{day:%Y%m/%Y%m%d}", file_glob)
        for day in sorted(set(days))
    ]
    return read_envelope_files(spark, patterns)


def stream_landing(
    spark: SparkSession,
    landing_root: str,
    file_glob: str = ENVELOPE_FILES,
    max_files: int | None = None,
) -> DataFrame:
    """Stream envelopes from all landing days."""
    lines = stream_lines(
        spark, join_path(landing_root, "*", "[0-9]" * 8, file_glob), max_files
    )
    return parse_envelopes(repartition_evenly(lines))


def with_new_patient_columns(envelopes: DataFrame) -> DataFrame:
    """Promote undeclared fields whose names start with ``patient`` to columns.

    The ``MAX_PATIENT_COLUMNS`` most frequent fields each get a column; case-insensitive name
    collisions are resolved with trailing underscores. The rest go into
    ``other_patient_attributes`` and still contribute to the patient key. This triggers a scan of
    ``envelopes``, so load jobs call it on staged data.
    """
    if UNDECLARED_FIELDS not in envelopes.columns:
        return envelopes
    members = F.col(UNDECLARED_FIELDS)
    by_key = envelopes.select(
        F.explode(patient_member_names(members)).alias("key")
    ).groupBy("key")
    most_frequent = (
        by_key.count().orderBy(F.desc("count"), "key").take(MAX_PATIENT_COLUMNS + 1)
    )
    keys = sorted(row.key for row in most_frequent[:MAX_PATIENT_COLUMNS])
    names = unique_names(keys, taken=[*envelopes.columns, PATIENT_KEY])
    columns = [get_member(members, key).alias(name) for key, name in zip(keys, names)]
    if len(most_frequent) > len(keys):
        overflow = F.filter(
            patient_members(members), lambda member: ~member["name"].isin(keys)
        )
        columns.append(F.when(F.size(overflow) > 0, overflow).alias(OTHER_ATTRIBUTES))
    return envelopes.select("*", *columns).drop(UNDECLARED_FIELDS)


def source_file() -> Column:
    """Return the percent-decoded path of each row's source file."""
    path = F.col("_metadata.file_path")
    unescaped = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), unescaped).otherwise(path)


def _max_unsplit_file_size(text: DataFrame, paths: list[str]) -> int:
    """Return the largest file size within one core's share of the input at worst-case expansion."""
    spark = text.sparkSession
    min_partitions = _WORST_CASE_EXPANSION * spark.sparkContext.defaultParallelism
    if text.rdd.getNumPartitions() < min_partitions:
        return 0
    return (
        spark.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0]
        // min_partitions
    )


def _with_file_path(text: DataFrame) -> DataFrame:
    return text.select(
        source_file().alias("file_path"), F.col("value").alias("line_text")
    )
