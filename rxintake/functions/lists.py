"""Null-safe expressions for arrays of XML elements, treating a null array as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def size_or_zero(items: Column | str) -> Column:
    """Return the array size, or 0 if the array is null."""
    return F.coalesce(F.array_size(items), F.lit(0))


def array_or_empty(items: Column | str) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.coalesce(items, F.array())


def first_or_null(items: Column | str) -> Column:
    """Return the first element, or null if the array is null or empty."""
    return F.get(items, 0)


def flatten_non_null(arrays: Column | str) -> Column:
    """Flatten an array of arrays, skipping null arrays."""
    return array_or_empty(F.flatten(F.array_compact(arrays)))


def join_or_null(items: Column | str, separator: str = "|") -> Column:
    """Join the elements into a string, or return null if the array is null or empty."""
    return F.when(F.array_size(items) > 0, F.array_join(items, separator))
