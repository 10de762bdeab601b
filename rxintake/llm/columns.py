"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.execution import evaluate_once
from rxintake.names import unique_names


def text_or_empty() -> Column:
    """Return the ``text`` column as a string, replacing nulls with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return text that Python can decode: nulls become empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reuse it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return unique_names([name], df.columns)[0]


def with_derived_columns(
    df: DataFrame, expr: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns from ``derive(expr)``. Downstream filters won't re-evaluate ``expr``."""
    name = unique_column_name(df, "computed")
    return (
        evaluate_once(df, **{name: expr})
        .withColumns(dict(derive(F.col(name))))
        .drop(name)
    )
