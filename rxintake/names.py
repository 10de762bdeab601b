"""Helpers for column names derived from data, which may contain any character or collide."""

from __future__ import annotations

from collections.abc import Iterable

# Metadata key that stores a field's original name in the source.
ORIGIN = "origin"


def quoted(*steps: str) -> str:
    """Build a backtick-quoted reference to a column or nested field from its path segments."""
    return ".".join("`" + segment.replace("`", "``") + "`" for segment in steps)


def unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Append underscores to make each name unique. Comparison is case-insensitive, as in Spark."""
    used = {name.lower() for name in taken}
    unique = []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        unique.append(name)
    return unique
