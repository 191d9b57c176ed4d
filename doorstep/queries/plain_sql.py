"""Reference DuckDB SQL that the tests compare query results against. It is not written to scale.

`sql/<query>.sql` reads the input tables by name. A `-- uses: a, b` directive includes other statements,
from the same directory or from `sql/parts`, as common table expressions (CTEs).
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_sql_statement(query_name: str) -> bool:
    """Return whether the query has reference SQL. Fitted models and estimates cannot be expressed in SQL."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained statement for a query or shared part, with its dependencies as CTEs."""
    *dependencies, _ = TopologicalSorter(_build_dependency_graph(name)).static_order()
    if not dependencies:
        return _read_sql(name)
    ctes = ",\n".join(
        f"{dependency} AS (\n{_read_sql(dependency)})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_read_sql(name)})"


def _read_sql(name: str) -> str:
    directory = _SQL_DIR if has_sql_statement(name) else _SQL_DIR / "parts"
    return (directory / f"{name}.sql").read_text(encoding="utf-8")


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    graph = {name: uses_match[1].split(", ") if uses_match else []}
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph
