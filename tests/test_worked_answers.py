"""Test named queries against hand-computed results to catch bugs shared by a query and its reference SQL."""

from __future__ import annotations

from datetime import date
from math import sqrt

import duckdb
import pytest

from ladderlens.registry import discover_queries
from tests.builders import DAY
from tests.query_runs import runs

WEEK_1 = date(2024, 9, 30)
WEEK_2 = date(2024, 10, 7)
WEEK_3 = date(2024, 10, 14)
FIRST_DAY = date(2024, 10, 1)

DIRTY_DAY_EXPECTED = {
    "dedup_exact": (
        "rec_id, sightings, mirrored, winner_conflict",
        "sightings > 1",
        [(1, 3, 1, True)],
    ),
    "cleaning_funnel": (
        "sightings, valid, after_exact, after_time, clean, fail_deck, fail_strength, fail_touch, fail_league, eligible",
        f"day = '{FIRST_DAY}'",
        [(7, 6, 4, 3, 2, 1, 1, 1, 1, 1)],
    ),
    "collection_lag": (
        "sightings, early, late, p50, p95, max_lag",
        f"day = '{FIRST_DAY}'",
        [(6, 1, 1, 60, 3 * DAY, 3 * DAY)],
    ),
    "deck_catalog_check": (
        "rec_id, problem, codes",
        "true",
        [
            (7, "cannot_evolve", "01"),
            (7, "deck_length", ""),
            (7, "evo_not_in_deck", "02"),
            (7, "repeated_card", "01"),
            (7, "unknown_card", "f0yy"),
            (7, "unknown_tower", "01"),
        ],
    ),
    "rematch_rings": (
        "utag, partners, ring_id, ring_size, ring_battles",
        "true",
        [("x", 1, "x", 3, 8), ("y", 2, "x", 3, 8), ("z", 1, "x", 3, 8)],
    ),
    "winner_flag_audit": (
        "flag, crown_lead, lines, share",
        "true",
        [("1", "side0", 1, 0.5), ("1", "unknown", 1, 0.5), ("absent", "level", 1, 1)],
    ),
    "log_field_drift": (
        "field, kind, lines, first_file, last_file",
        "NOT known",
        [
            ("arena", "null", 1, "b", "b"),
            ("crown", "number", 3, "a", "b"),
            ("crown", "string", 1, "a", "a"),
        ],
    ),
}


def assert_expected_rows(result, columns, condition, expected_rows):
    with duckdb.connect() as connection:
        connection.register("result", result)
        actual_rows = connection.sql(
            f"SELECT {columns} FROM result WHERE {condition} ORDER BY ALL"
        ).fetchall()
    assert actual_rows == [pytest.approx(row) for row in expected_rows]


@runs(map(discover_queries().get, DIRTY_DAY_EXPECTED), "dirty day")
def test_dirty_day_queries_return_expected_rows(result, query):
    assert_expected_rows(result, *DIRTY_DAY_EXPECTED[query.__name__])
