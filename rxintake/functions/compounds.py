"""Fingerprints of compounded preparations, computed per row from the compound array."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Path to the compound array within a product struct.
COMPOUND_PATH = "description.magistralPreparation.compound"

# Delimiters between the values within a segment and between segments.
VALUE_SEPARATOR = "|"
SEGMENT_SEPARATOR = "||"

# Number format with enough decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def get_compounds(product_col: str = "product") -> Column:
    """Return the compound array of a product that matches the declared schema."""
    return F.col(f"{product_col}.{COMPOUND_PATH}")


def ingredient_code(compound: Column) -> Column:
    """Return a compound's substance code, falling back to its medicinal product code."""
    return F.coalesce(
        compound["substance"]["substancecode"],
        compound["medicinalproduct"]["intendedProduct"],
    )


def plain_number(value: Column) -> Column:
    """Format a number in its shortest non-scientific form, with digits on both sides of the point."""
    return F.call_function("format_number", value, F.lit(_FULL_PRECISION_FORMAT))


def fingerprint(compounds: Column) -> Column:
    """Build a fingerprint from each compound's ``code|quantity|unit``, or null if there are none.

    Compounds are sorted by ``order``, nulls last, with ties broken by array position.
    """

    def build_sortable_segment(compound: Column, index: Column) -> Column:
        quantity = compound["quantity"]
        values = (
            ingredient_code(compound),
            plain_number(quantity["decimal"]),
            quantity["unit"],
        )
        return F.struct(
            compound["order"].isNull().alias("unordered"),
            compound["order"].alias("order"),
            index.alias("place"),
            F.concat_ws(VALUE_SEPARATOR, *values).alias("segment"),
        )

    segments = F.sort_array(F.transform(compounds, build_sortable_segment))["segment"]
    return F.when(
        F.array_size(compounds) > 0, F.array_join(segments, SEGMENT_SEPARATOR)
    )


def legacy_fingerprint_segment(compounds: Column) -> Column:
    """Build a product's legacy fingerprint segment: all substances, then quantities, then units."""
    return F.concat_ws(
        VALUE_SEPARATOR,
        compounds["substance"]["substancecode"],
        F.transform(compounds["quantity"]["decimal"], plain_number),
        compounds["quantity"]["unit"],
    )
