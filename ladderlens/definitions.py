"""Reference SQL definitions of the query results.

Each package has one ``sql/<name>.sql`` file per query, written in DuckDB's dialect against views named
after the input tables. The definitions are not optimized for scale; the tests use them as the expected
results for the Spark jobs.

A ``-- needs: a, b`` line declares dependencies on other definitions and makes them available as tables.
Writing ``a as b`` substitutes ``a`` for ``b`` in everything that follows, which allows a definition to be
reused with different settings.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def has_sql(name: str) -> bool:
    """Return whether a SQL definition with the given name exists."""
    return name in _load_sql_files()


def load_sql(name: str) -> str:
    """Return the named definition and its dependencies as a single SQL statement."""
    return with_dependencies(_load_sql_files()[name])


def with_dependencies(sql: str) -> str:
    """Prepend the definitions that ``sql`` depends on as common table expressions."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    if not ctes:
        return sql
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    for line in _DEPENDENCY_PATTERN.findall(sql):
        for dependency in line.split(", "):
            source, _, alias = dependency.partition(" as ")
            if (alias or source) not in ctes:
                _collect_dependencies(_load_sql_files()[source], ctes)
                ctes[alias or source] = _load_sql_files()[source]


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
