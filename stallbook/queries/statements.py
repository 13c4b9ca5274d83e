"""Independent reference implementations of the queries in DuckDB SQL.

The statements read a snapshot's tables through views with the same names. They favor readability
over performance, and serve to verify the Spark jobs and document each query's exact semantics.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of queries that have a SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def duckdb_sql(name: str) -> str:
    """Return the fully expanded statement from `sql/<name>.sql`."""
    return expand_sql(_load_sql(name))


def expand_sql(statement: str) -> str:
    """Expand a statement into self-contained SQL.

    Files listed in its `-- uses:` line are prepended as CTEs. Each `({name})` placeholder is
    replaced with that file as an inline subquery, which can reference the CTEs in scope.
    """
    statement = _inline_subqueries(statement)
    ctes = ",\n".join(
        f"{name} AS (\n{_load_sql(name)})" for name in _resolve_dependencies(statement)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    match = re.search(r"^-- uses: (.+)$", statement, re.MULTILINE)
    names = match[1].split(", ") if match else []
    return list(
        dict.fromkeys(
            dep
            for name in names
            for dep in (*_resolve_dependencies(_load_sql(name)), name)
        )
    )


def _inline_subqueries(statement: str) -> str:
    return re.sub(
        r"\(\{([a-z_]+)\}\)", lambda match: f"(\n{_load_sql(match[1])})", statement
    )


def _load_sql(name: str) -> str:
    query_path, shared_path = (
        _SQL_DIR.joinpath(*folder, f"{name}.sql") for folder in ((), ("shared",))
    )
    return _inline_subqueries(
        (query_path if query_path.is_file() else shared_path).read_text(
            encoding="utf-8"
        )
    )
