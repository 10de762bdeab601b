"""Test helpers for comparing rows and inspecting query plans, partitions and output files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.brute_force import lines, messages, staged
from tests.brute_force.feed import read_feed


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows)) for rows in (collect_rows(df), expected)
    )
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert not missing and not unexpected, (
        f"{len(missing)} missing, such as {sorted(missing, key=repr)[:3]}; "
        f"{len(unexpected)} surplus, such as {sorted(unexpected, key=repr)[:3]}"
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = Counter(collect_rows(df.select(F.spark_partition_id()))).values()
    return max(sizes) / sum(sizes)


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under a directory."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_dictionary_encoded_columns(directory: Path) -> set[str]:
    """Return the columns that are dictionary-encoded in any Parquet file under a directory."""
    footers = [pq.read_metadata(path) for path in directory.rglob("part-*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    chunks = [group.column(i) for group in row_groups for i in range(group.num_columns)]
    assert chunks
    return {chunk.path_in_schema for chunk in chunks if chunk.has_dictionary_page}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_brute_force_impl(job_name: str):
    """Return the job's pure-Python reference implementation, or None if it has none."""
    candidates = (
        getattr(module, job_name, None) for module in (messages, lines, staged)
    )
    return next(filter(None, candidates), None)


def assert_matches_brute_force(df: DataFrame, job_name: str, data_dir: str) -> None:
    """Assert that the rows match the job's brute-force output, ignoring order.

    ``BatchDate`` varies between runs, so it only needs to be non-empty and the same in every row.
    """
    if "BatchDate" in df.columns:
        batch_dates = collect_rows(df.select("BatchDate").distinct())
        assert len(batch_dates) <= 1 and all(
            batch_date for (batch_date,) in batch_dates
        )
    assert_rows(
        df.drop("BatchDate"), find_brute_force_impl(job_name)(read_feed(data_dir))
    )


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return _normalize_value(sorted(value.items()))
    return float(f"{value:.10g}") if isinstance(value, float) else value
