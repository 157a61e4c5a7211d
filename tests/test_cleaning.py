"""Tests for deduplication, cutoff filtering, eligibility and per-side rows, using hand-computed cases."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest

from ladderlens import SEASON, Dataset, Settings, clean_sightings
from ladderlens.operators.sides import to_sides
from tests.builders import (
    DAY,
    DECK_A,
    DECK_B,
    START,
    battle,
    make_battles_df,
    swap_sides,
    player,
    collect_sorted_rows,
    make_sides_df,
)

CUTOFF_SECONDS = (SEASON.cutoff - START).total_seconds()


def kept(spark, records, settings=SEASON):
    return [
        rec_id
        for (rec_id,) in collect_sorted_rows(
            clean_sightings(make_battles_df(spark, records), settings), "rec_id"
        )
    ]


def test_dedup_keeps_lowest_rec_id_regardless_of_player_order(spark):
    duplicates = [
        battle(rec_id=9),
        swap_sides(battle(rec_id=4, mode="other")),
        battle(rec_id=7, round=None),
    ]
    assert kept(spark, duplicates) == [4]


def test_different_rounds_are_not_duplicates(spark):
    assert kept(spark, [battle(round=1), battle(round=2)]) == [1, 2]


@pytest.mark.parametrize(
    ("seconds", "survivors"),
    [
        ([0, 10], [1]),
        ([0, 11], [1, 2]),
        ([0, 8, 16, 24], [1]),
        ([31, 20, 10, 0], [1, 4]),
        ([0.1, 10.9], [1]),
        ([0.9, 11], [1, 2]),
    ],
)
def test_near_duplicates_chain_at_second_precision(spark, seconds, survivors):
    assert kept(spark, [battle(second) for second in seconds]) == survivors


@pytest.mark.parametrize("gap", [0, 1, 10, 15])
def test_duplicate_chain_across_many_time_buckets_keeps_one_battle(spark, gap):
    settings = replace(SEASON, near_gap_seconds=gap)
    assert kept(spark, [battle(step * gap) for step in range(400)], settings) == [1]
    assert (
        len(kept(spark, [battle(step * (gap + 1)) for step in range(400)], settings))
        == 400
    )


def test_dedup_key_pairs_elixir_with_its_player(spark):
    swapped_elixir = battle(5, player("#A", elixir=4.5), player("#B", elixir=2.25))
    assert kept(spark, [battle(), swap_sides(battle(3)), swapped_elixir]) == [1, 3]


def test_dedup_key_has_no_tag_and_elixir_concatenation_collision(spark):
    assert kept(
        spark,
        [battle(0, player("#A2", elixir=1.5)), battle(1, player("#A", elixir=21.5))],
    ) == [1, 2]


def test_cutoff_is_exclusive_with_no_upper_bound(spark):
    assert kept(
        spark,
        [
            battle(CUTOFF_SECONDS, round=1),
            battle(CUTOFF_SECONDS + 0.000001, round=2),
            battle(900 * DAY),
        ],
    ) == [2, 3]


def test_cutoff_filter_applies_before_dedup(spark):
    assert kept(spark, [battle(CUTOFF_SECONDS - 2), battle(CUTOFF_SECONDS + 3)]) == [2]


def test_ineligible_record_still_suppresses_its_duplicate(spark):
    sides_df = make_sides_df(spark, [battle(0, player("#A", touch=0)), battle(5)])
    assert collect_sorted_rows(sides_df, "rec_id", "eligible") == [(1, False)] * 2


def test_invalid_rows_are_dropped(spark):
    invalid_fields = [
        {"date": None},
        {"players": None},
        {"players": [player("#A")]},
        {"players": [None, player("#B")]},
    ]
    null_tag = battle(0, player(None))
    empty_tag = battle(0, player(""))
    assert kept(
        spark, [*(battle(**fields) for fields in invalid_fields), null_tag, empty_tag]
    ) == [6]


def test_cleaning_is_idempotent(spark, folders):
    dataset = Dataset(spark, folders["messy"])
    cleaned_df = dataset.clean_battles().select(*dataset.table("battles").columns)
    assert collect_sorted_rows(
        clean_sightings(cleaned_df, SEASON), "rec_id"
    ) == collect_sorted_rows(cleaned_df, "rec_id")


def test_eligibility_boundaries(spark):
    cases = [
        ({"strength": 14.75, "bestleague": 6}, True),
        ({"strength": 14.875}, False),
        ({"strength": float("nan")}, False),
        ({"bestleague": 5}, False),
        ({"touch": 2}, False),
        ({"touch": None}, False),
        ({"deck": DECK_A[:14]}, False),
        ({"deck": DECK_A + "09"}, False),
        ({"deck": None}, False),
    ]
    sides_df = make_sides_df(
        spark,
        [battle(60 * i, player("#A", **fields)) for i, (fields, _) in enumerate(cases)],
    )
    expected = [
        (rec_id, eligible) for rec_id, (_, eligible) in enumerate(cases, start=1)
    ]
    assert (
        collect_sorted_rows(sides_df.filter("side = 1"), "rec_id", "eligible")
        == expected
    )


@pytest.mark.parametrize(
    ("winner", "as_index", "first_wins"),
    [(1, False, 1), (None, False, 0), (1, True, 0), (None, True, 1)],
)
def test_sides_have_opposite_outcomes(spark, winner, as_index, first_wins):
    settings = replace(SEASON, winner_is_index=as_index)
    battles_df = make_battles_df(
        spark,
        [battle(0, player("#A", "0807060504030201", strength=14.5), winner=winner)],
    )
    sides_df = to_sides(clean_sightings(battles_df, settings), settings)
    assert collect_sorted_rows(
        sides_df,
        "side",
        "utag",
        "opponent",
        "deck_id",
        "opposing_deck_id",
        "win",
        "advantage",
    ) == [
        (0, "#A", "#B", DECK_A, DECK_B, first_wins, 0.5),
        (1, "#B", "#A", DECK_B, DECK_A, 1 - first_wins, -0.5),
    ]


def test_cutoff_is_later_of_lookback_start_and_collection_start():
    assert SEASON.cutoff == datetime(2024, 9, 30, tzinfo=UTC)
    assert replace(SEASON, weeks=10).cutoff == SEASON.collection_start
    assert abs(Settings().as_of - datetime.now(UTC)) < timedelta(minutes=1)


@pytest.mark.parametrize(
    "fields",
    [
        {"as_of": datetime(2024, 12, 2)},
        {"sizes": ()},
        {"sizes": (3, 3)},
        {"sizes": (9,)},
        {"player_cap": 9},
        {"top_n": 0},
    ],
)
def test_invalid_settings_raise_value_error(fields):
    with pytest.raises(ValueError):
        Settings(**fields)
