"""Tests that named queries match their reference SQL definitions."""

from __future__ import annotations

from ladderlens.definitions import has_sql, load_sql
from ladderlens.registry import discover_queries
from tests.comparison import assert_same_rows, run_sql
from tests.query_runs import runs


@runs(
    [query for name, query in discover_queries().items() if has_sql(name)],
    "sf0.01",
    "messy",
    "empty",
)
def test_query_matches_reference_sql(result, folders, query, tables):
    expected = run_sql(load_sql(query.__name__), folders[tables])
    assert expected.num_rows or tables == "empty"
    assert_same_rows(result, expected)


@runs(
    [query for name, query in discover_queries().items() if not has_sql(name)],
    "messy",
    "empty",
)
def test_query_without_reference_sql_handles_messy_and_empty_input(result, tables):
    assert (result.num_rows == 0) == (tables == "empty")
