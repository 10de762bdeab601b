"""Config values as query plan literals, each passed to Spark as a single JSON string."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, data_type: str) -> Column:
    """Build a nested literal of the given type. Date objects are serialized automatically."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def struct_array_literal(records: Iterable[Mapping], schema: str) -> Column:
    """Build an array-of-structs literal from a small number of records."""
    return typed_literal(list(records), f"array<struct<{schema}>>")


def lookup_value(mapping: Mapping[str, str], key: Column | str) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return F.try_element_at(typed_literal(dict(mapping), "map<string, string>"), key)
