"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

The statements are written for clarity, not speed. A ``${name}`` placeholder expands to the
statement or expression in ``name.sql``.
"""

import re
from importlib.resources import files


def duckdb_sql(name: str) -> str:
    """Load and expand the named SQL statement, which expects views named after the input tables."""
    return expand_sql((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the named SQL in parentheses."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{duckdb_sql(match[1])})", statement
    )
