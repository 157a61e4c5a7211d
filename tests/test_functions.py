"""Tests for column expressions against hand-computed values."""

from __future__ import annotations

from datetime import UTC, date, datetime

import pytest

from ladderlens.functions.codes import (
    distinct_codes,
    codes_of,
    canonical_deck_id,
    holds,
    set_id,
)
from ladderlens.functions.rates import (
    rounded_percent,
    truncated_percent,
    wilson_interval,
)
from ladderlens.functions.times import (
    day_start,
    parse_utc_timestamp,
    utc_day,
    utc_month,
    utc_week,
)
from ladderlens.sources.tables import create_literal_df
from tests.builders import collect_sorted_rows


def evaluate_columns(spark, schema, row, *columns):
    (result,) = collect_sorted_rows(
        create_literal_df(spark, [row], schema).select(*columns)
    )
    return result


@pytest.mark.parametrize(
    ("packed", "codes"),
    [
        (None, []),
        ("", []),
        ("0", []),
        ("0a183", ["0a", "18"]),
        ("\n \U0001f3c1x", ["\n ", "\U0001f3c1x"]),
    ],
)
def test_packed_strings_split_into_two_character_codes(spark, packed, codes):
    assert evaluate_columns(spark, "packed string", [packed], codes_of("packed")) == (
        codes,
    )


def test_code_sets_are_deduplicated_and_sorted_by_code_point(spark):
    result = evaluate_columns(
        spark,
        "packed string",
        ["0a0A0a01f"],
        distinct_codes("packed"),
        set_id("packed"),
    )
    assert result == (["01", "0A", "0a"], "010A0a")


@pytest.mark.parametrize(
    ("deck", "deck_id"),
    [
        ("0807060504030201", "0102030405060708"),
        ("0107060504030201", "0101020304050607"),
        ("080706050403020", None),
        ("08070605040302010", None),
        (None, None),
    ],
)
def test_canonical_deck_id_requires_exactly_eight_codes(spark, deck, deck_id):
    assert evaluate_columns(
        spark, "deck string", [deck], canonical_deck_id("deck")
    ) == (deck_id,)


@pytest.mark.parametrize(("code", "held"), [("02", True), ("10", False), ("0", False)])
def test_code_lookup_does_not_match_across_card_boundaries(spark, code, held):
    assert evaluate_columns(
        spark,
        "deck string, code string",
        ["0102030405060708", code],
        holds("deck", "code"),
    ) == (held,)


@pytest.mark.parametrize(
    ("win", "count", "truncated", "rounded"),
    [
        (2, 3, 66.6, 66.7),
        (1, 16, 6.2, 6.3),
        (23, 80, 28.7, 28.8),
        (245, 254, 96.4, 96.5),
        (3_000_000, 4_000_000, 75.0, 75.0),
        (0, 0, 0.0, 0.0),
    ],
)
def test_truncated_and_rounded_percent(spark, win, count, truncated, rounded):
    columns = truncated_percent("win", "count"), rounded_percent("win", "count")
    assert evaluate_columns(spark, "win int, count int", [win, count], *columns) == (
        truncated,
        rounded,
    )


@pytest.mark.parametrize(
    ("win", "count", "ends"),
    [(81, 263, (0.2553, 0.3662)), (0, 20, (0, 0.1611)), (29, 29, (0.883, 1))],
)
def test_wilson_interval(spark, win, count, ends):
    result = evaluate_columns(
        spark,
        "win bigint, count bigint",
        [win, count],
        *wilson_interval("win", "count"),
    )
    assert result == pytest.approx(ends, abs=1e-4)


@pytest.mark.parametrize(
    "text",
    [
        "2024-10-01",
        "2024-10-01 12:00:00Z",
        "2024-10-01T12:00:00",
        "2024-10-01T12:00:00+00:00",
        "2024-10-01T12:00:00Z\n",
        "2024-10-01T12:00:00.Z",
        "2024-10-01T12:00:00.0123456789Z",
        "2023-02-29T12:00:00Z",
        "2024-10-01T24:00:00Z",
        "2024-10-01T23:59:60Z",
    ],
)
def test_invalid_timestamps_parse_to_null(spark, text):
    assert evaluate_columns(
        spark, "text string", [text], parse_utc_timestamp("text")
    ) == (None,)


def test_time_functions_use_utc_regardless_of_session_time_zone(large):
    timestamp = parse_utc_timestamp("text")
    columns = (
        timestamp,
        utc_day(timestamp),
        utc_week(timestamp),
        utc_month(timestamp),
        day_start(utc_day(timestamp)),
    )
    assert evaluate_columns(
        large, "text string", ["2024-11-01T00:00:01.999999999Z"], *columns
    ) == (
        datetime(2024, 11, 1, 0, 0, 1, 999_999, UTC),
        date(2024, 11, 1),
        date(2024, 10, 28),
        date(2024, 11, 1),
        datetime(2024, 11, 1, tzinfo=UTC),
    )
