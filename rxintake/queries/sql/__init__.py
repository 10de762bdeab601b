"""Reference DuckDB SQL for selected queries, run against views named after the tables.

The statements hard-code one known schema, whereas the library handles any schema. Tests compare
the results of the two implementations.
"""

from importlib.resources import files


def get_sql(query_name: str) -> str:
    """Return the SQL text for the named query."""
    return files(__package__).joinpath(f"{query_name}.sql").read_text(encoding="utf-8")
