"""Reference SQL definitions (DuckDB dialect) of each job's output, stored in the ``sql`` directory next to its code.

The definitions favor readability over scalability and share no logic with the Spark plans. Tests validate the
jobs against them, and analysts can run them on an extract to verify a figure.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def build_definition_query(name: str) -> str:
    """Build a standalone query that evaluates the definition ``name`` against the input tables."""
    return prepend_definitions(f"SELECT * FROM {SQL_FILES[name].stem}")


def prepend_definitions(query: str) -> str:
    """Prepend a CTE for every definition that ``query`` references, directly or transitively."""
    dependencies: dict[str, list[str]] = {}
    pending = _find_referenced_definitions(query)
    while pending:
        name = pending.pop()
        if name not in dependencies:
            dependencies[name] = _find_referenced_definitions(_text(name))
            pending += dependencies[name]
    ctes = [
        f"{name} AS MATERIALIZED (\n{_text(name)})"
        for name in TopologicalSorter(dependencies).static_order()
    ]
    return (
        "WITH "
        + ",\n".join([*ctes, f"result AS (\n{query}\n)"])
        + "\nSELECT * FROM result"
    )


def _text(name: str) -> str:
    return SQL_FILES[name].read_text(encoding="utf-8")


def _find_referenced_definitions(query: str) -> list[str]:
    return sorted(SQL_FILES.keys() & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query))
