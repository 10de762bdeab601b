"""Column expressions for strict parsing of JSON lines.

Spark's JSON reader is lenient: it splits a top-level array into rows, ignores anything after
the first value and accepts single quotes. Here a line is valid only if it is exactly one object,
so no part of a malformed line is silently lost. To check this in a single parse, the line is
placed in a JSON wrapper and followed by a sentinel, which must appear right after the first value.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, MapType, StringType, StructType

from rxintake.functions.text import trim_whitespace

_END_SENTINEL = "(end of the line)"

_NUMBER_MARKER = "(a number as it was written)"

# Matches values Spark's reader may have reformatted: numbers, or arrays and objects with numbers.
_MAYBE_REFORMATTED_PATTERN = r'\A(?:[\[{"]|-?0\z|-?[0-9]++[.eE])'

# Captures everything before the next number outside a string literal, then the number itself.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_object(line: Column, data_type: DataType) -> Column:
    """Parse a line into the given struct or map type, or null if not exactly one JSON object."""

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.get(F.map_keys(parsed["frame"]), 1) == _END_SENTINEL
        return F.when(parsed["broken"].isNull() & has_sentinel, parsed["frame"]["line"])

    wrapped = F.concat(
        F.lit('{"frame":{"line":'), line, F.lit(f',"{_END_SENTINEL}":null}}}}')
    )
    schema = (
        StructType()
        .add("frame", MapType(StringType(), data_type))
        .add("broken", StringType())
    )
    return _bind(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), unwrap)


def parse_json_variant(line: Column) -> Column:
    """Parse a line into a variant, or null if it is not exactly one JSON object."""

    def unwrap(parsed: Column) -> Column:
        has_sentinel = F.try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return F.when(has_sentinel, F.variant_get(parsed, "$[0]", "variant"))

    wrapped = F.concat(F.lit("["), line, F.lit(f',"{_END_SENTINEL}"]'))
    starts_with_brace = line.startswith("{") | trim_whitespace(line).startswith("{")
    return F.when(starts_with_brace, _bind(F.try_parse_json(wrapped), unwrap))


def parse_json_members(line: Column) -> Column:
    """Parse a line into a map of top-level members, or null if not exactly one JSON object.

    Non-string values are returned as JSON text, preserving the original number formatting. Spark's
    reader reformats numbers, so a line that may be affected is reparsed with its numbers quoted.
    """
    map_type = MapType(StringType(), StringType())
    quoted = F.regexp_replace(line, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    marker = re.escape(_NUMBER_MARKER)
    verbatim_members = F.transform_values(
        F.from_json(quoted, map_type),
        lambda _, value: F.regexp_replace(
            value, f'\\A{marker}|"{marker}([^"]*+)"', "$1"
        ),
    )

    def restore_number_format(members: Column) -> Column:
        needs_reparse = F.exists(
            F.map_values(members), lambda value: value.rlike(_MAYBE_REFORMATTED_PATTERN)
        )
        return F.when(needs_reparse, verbatim_members).otherwise(members)

    return _bind(parse_json_object(line, map_type), restore_number_format)


def get_json_number(line: Column, key: str) -> Column:
    """Return a top-level key's value if it is a JSON number. Numeric strings return null."""
    return parse_json_object(line, StructType().add(key, DoubleType()))[key]


def get_member(members: Column, key: Column | str) -> Column:
    """Return the value of ``key``, or null if missing. For duplicate keys, use the last value."""
    position = F.array_position(F.reverse(F.map_keys(members)), key).cast("int")
    return F.get(F.reverse(F.map_values(members)), position - 1)


def dataset_name(file_path: Column | str) -> Column:
    """Extract the dataset name from a file path: the base name up to the first dot."""
    return F.substring_index(F.substring_index(file_path, "/", -1), ".", 1)


def _bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Bind ``expr`` to a lambda variable so it is evaluated once, however often ``func`` uses it."""
    return F.transform(F.array(expr), func)[0]
