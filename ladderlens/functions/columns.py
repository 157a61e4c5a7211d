"""Small helpers for writing column expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, expr, from_json, lit

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def aliased_exprs(**expressions: str) -> list[Column]:
    """Alias each SQL expression by its keyword, as in ``agg(*aliased_exprs(sides="count(*)"))``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def json_literal(value: list | dict, schema: str) -> Column:
    """Build a large literal from JSON. The value is sent in one JVM call, whereas ``lit`` makes several per element."""
    return from_json(lit(json.dumps(value)), schema)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a single-row generator to block predicate pushdown.

    Catalyst inlines a projected expression into every filter that it pushes down. It cannot push
    through a generator, so an expensive parse wrapped this way is evaluated only once per row.
    """
    return explode(array(column))
