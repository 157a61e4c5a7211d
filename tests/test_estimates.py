"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from __future__ import annotations

import numpy as np

from ladderlens.definitions import load_sql
from ladderlens.estimates.distinct_players import (
    approx_subset_players,
    rolling_card_players,
)
from ladderlens.estimates.quantiles import league_quantiles
from tests.comparison import assert_same_rows, run_sql
from tests.query_runs import runs

DATASETS = ("sf0.1", "messy")


def assert_close_counts(actual, expected, key_columns, estimate_columns):
    assert_same_rows(
        actual.drop_columns(estimate_columns), expected.drop_columns(estimate_columns)
    )
    actual, expected = (
        table.sort_by([(key, "ascending") for key in key_columns])
        for table in (actual, expected)
    )
    for column in estimate_columns:
        exact_counts = expected[column].to_numpy()
        error = abs(actual[column].to_numpy() - exact_counts)
        assert (error <= np.maximum(0.05 * exact_counts, 3)).mean() >= 0.9
        assert (error <= np.maximum(0.15 * exact_counts, 5)).all()


@runs([approx_subset_players], *DATASETS)
def test_subset_players(result, folders, tables):
    exact = run_sql(load_sql("exact_subset_players"), folders[tables])
    assert_close_counts(result, exact, ["id"], ["approx_players"])


@runs([rolling_card_players], *DATASETS)
def test_rolling_card_players(result, folders, tables):
    exact = run_sql(load_sql("exact_rolling_players"), folders[tables])
    estimate_columns = ["players_1d", "players_7d", "players_28d"]
    assert_close_counts(result, exact, ["code", "day"], estimate_columns)


@runs([league_quantiles], *DATASETS)
def test_league_quantiles(result, folders, tables):
    exact = run_sql(load_sql("sorted_league_values"), folders[tables])
    values_by_group = {
        (row["league"], row["metric"]): row["ascending"] for row in exact.to_pylist()
    }
    actual_rows = sorted(tuple(row.values()) for row in result.to_pylist())
    assert [row[:3] for row in actual_rows] == sorted(
        (*group, len(values)) for group, values in values_by_group.items()
    )
    for league, metric, n, *estimates in actual_rows:
        assert estimates == sorted(estimates)
        for percentile, estimate in zip((10, 50, 90, 99), estimates, strict=True):
            ranks = (
                np.flatnonzero(np.array(values_by_group[league, metric]) == estimate)
                + 1
            )
            assert abs(ranks - n * percentile / 100).min() <= 0.005 * n + 1
