"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa

from ladderlens.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-7
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        if pa.types.is_floating(actual[name].type):
            matches = np.isclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                tolerance,
                1e-12,
                equal_nan=True,
            )
            matches &= (
                actual[name].is_null().to_numpy() == expected[name].is_null().to_numpy()
            )
        else:
            pairs = zip(
                actual[name].to_pylist(), expected[name].to_pylist(), strict=True
            )
            matches = np.array([left == right for left, right in pairs])
        first_mismatch = int(np.argmin(matches))
        assert (
            matches.all()
        ), f"{name}: {actual.slice(first_mismatch, 1).to_pylist()} != {expected.slice(first_mismatch, 1).to_pylist()}"


def _normalize_table(table: pa.Table) -> pa.Table:
    """Make timestamps timezone-naive and sort rows by all columns, with floating-point columns as the last sort keys."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return pa.table(columns, names=table.column_names).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
