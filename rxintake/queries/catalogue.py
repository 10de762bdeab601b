"""Registry of predefined queries for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rxintake.queries import (
    content,
    discovery,
    estimates,
    loads,
    reconciliation,
    staged,
    tables,
    validation,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = (
        tables,
        loads,
        validation,
        discovery,
        staged,
        content,
        reconciliation,
        estimates,
    )
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
