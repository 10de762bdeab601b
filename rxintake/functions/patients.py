"""Expressions for the join key between dispensations and the patient table."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxintake.functions.json_text import get_member
from rxintake.functions.lists import array_or_empty
from rxintake.names import quoted

PATIENT_PREFIX = "patient"
PATIENT_KEY = "patientConcat"
PATIENT_SEPARATOR = "||"

# Array of (name, value) structs for attributes without a dedicated column.
OTHER_ATTRIBUTES = "other_patient_attributes"


def patient_columns(columns: Iterable[str]) -> list[str]:
    """Return the patient attribute columns in the order used to build the key."""
    return sorted(
        name
        for name in columns
        if name.startswith(PATIENT_PREFIX) and name != PATIENT_KEY
    )


def attribute_columns(columns: Collection[str]) -> list[str]:
    """Return the columns that together identify a row in the patient table."""
    return [*patient_columns(columns), *{OTHER_ATTRIBUTES}.intersection(columns)]


def patient_attributes(columns: Collection[str]) -> Column:
    """Return non-null patient attributes, including ``OTHER_ATTRIBUTES``, as sorted (name, value)."""
    column_attributes = [
        F.struct(
            F.lit(name).alias("name"), F.col(quoted(name)).cast("string").alias("value")
        )
        for name in patient_columns(columns)
    ]
    other_attributes = (
        [array_or_empty(OTHER_ATTRIBUTES)] if OTHER_ATTRIBUTES in columns else []
    )
    attributes = F.concat(F.array(*column_attributes), *other_attributes)
    return F.sort_array(
        F.filter(attributes, lambda attribute: attribute["value"].isNotNull())
    )


def patient_key(columns: Collection[str]) -> Column:
    """Concatenate the non-null patient attributes into a key. Empty strings are preserved."""
    if OTHER_ATTRIBUTES in columns:
        return F.array_join(patient_attributes(columns)["value"], PATIENT_SEPARATOR)
    return F.concat_ws(PATIENT_SEPARATOR, *map(quoted, patient_columns(columns)))


def patient_member_names(members: Column) -> Column:
    """Return the sorted, distinct patient attribute keys of a JSON envelope."""
    names = F.filter(F.map_keys(members), lambda name: name.startswith(PATIENT_PREFIX))
    return F.sort_array(F.array_distinct(names))


def patient_members(members: Column) -> Column:
    """Return a JSON envelope's non-null patient attributes as (name, value), sorted by name."""
    attributes = F.transform(
        patient_member_names(members),
        lambda name: F.struct(
            name.alias("name"), get_member(members, name).alias("value")
        ),
    )
    return F.filter(attributes, lambda attribute: attribute["value"].isNotNull())
