"""Expressions that interpret an envelope's ``operation``, ignoring case and surrounding whitespace."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxintake.functions.text import trim_whitespace


def is_update() -> Column:
    """Return whether the row updates a dispensation. Never null."""
    return _normalized_operation().eqNullSafe("update")


def is_delete() -> Column:
    """Return whether the row deletes a dispensation. Never null."""
    return _normalized_operation().eqNullSafe("delete")


def precedence_order() -> list[Column]:
    """Return the sort keys for a GUID's versions. The version that sorts last is current.

    The latest ``messageCreateDate`` takes precedence. Ties are broken by operation (delete, then
    update, then any other), then by the later envelope, then by the earlier position in the message.
    """
    priority = F.when(is_delete(), 2).when(is_update(), 1).otherwise(0)
    return [
        F.col("messageCreateDate"),
        priority,
        F.col("envelope_id"),
        -F.col("position"),
    ]


def _normalized_operation() -> Column:
    return F.lower(trim_whitespace(F.col("operation")))
