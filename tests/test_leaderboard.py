"""Tests for card subset statistics and leaderboard ranking."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from itertools import combinations
from math import comb

import pytest
from pyspark.sql.functions import col, expr, reverse

from ladderlens import SEASON, Dataset, build_leaderboard
from ladderlens.definitions import load_sql
from ladderlens.operators.leaderboard import compute_subset_statistics
from ladderlens.operators.subsets import (
    held_subsets,
    leave_one_out,
    subsets_by_position,
)
from ladderlens.operators.support import aggregate_all_subsets, find_supported_subsets
from ladderlens.plans.subsets import subset_counts_all
from ladderlens.sources.report import serialize_breakdowns
from ladderlens.sources.tables import create_literal_df
from tests.builders import (
    DECK_A,
    DECK_B,
    battle,
    player,
    collect_sorted_rows,
    make_sides_df,
)
from tests.comparison import assert_same_rows, run_sql

NO_THRESHOLDS = replace(SEASON, min_count=1, min_players=1)


@pytest.mark.parametrize(
    ("expand", "distinct"), [(subsets_by_position, False), (held_subsets, True)]
)
def test_subset_expansion_generates_all_combinations(spark, expand, distinct):
    codes = ["01", "01", "02", "03", "04", "05", "é0", "\U0001f3c11"]
    subsets_df = expand(
        create_literal_df(spark, [["".join(codes)]], "deck string"), "deck", range(1, 9)
    )
    cards = sorted(set(codes)) if distinct else codes
    assert collect_sorted_rows(subsets_df, "k", "id") == sorted(
        (k, "".join(c)) for k in range(1, 9) for c in combinations(cards, k)
    )


def test_leave_one_out(spark):
    variants_df = leave_one_out(
        create_literal_df(spark, [["0a0b0c"]], "id string"), "id"
    )
    assert collect_sorted_rows(variants_df, "card", "rest") == [
        ("0a", "0b0c"),
        ("0b", "0a0c"),
        ("0c", "0a0b"),
    ]


def test_subset_statistics_for_single_battle(spark):
    first = player(
        "#A", evo="020101", tower="f0", strength=14.5, league=7, ctrophies=1500
    )
    second = player("#B", DECK_B, evo=None, league=5, ctrophies=1800)
    stats_df = serialize_breakdowns(
        compute_subset_statistics(
            make_sides_df(spark, [battle(0, first, second)]), NO_THRESHOLDS
        )
    )
    stats_by_id = {row[1]: row[2:] for row in collect_sorted_rows(stats_df)}
    assert len(stats_by_id) == 213
    assert stats_by_id["05060708"] == ("[]", "[]", 2, 50.0, 2, 1, 0.0, 7, 1800)
    assert stats_by_id[DECK_A] == (
        '[["01",1,100.0],["02",1,100.0]]',
        '[["f0",1,100.0]]',
        1,
        100.0,
        1,
        1,
        0.5,
        7,
        1500,
    )
    assert stats_by_id[DECK_B] == ("[]", "[]", 1, 0.0, 1, 0, -0.5, 5, 1800)


@pytest.mark.parametrize("cap", [11, 100])
def test_distinct_player_counts_are_exact_up_to_cap(either, cap):
    """Each group's players use two decks that share one card, so summing per-deck counts would double-count them."""
    groups = {
        "a": (9, 80),
        "b": (10, 80),
        "c": (11, 80),
        "d": (70, 150),
        "e": (10, 79),
        "f": (120, 240),
    }
    decks = {
        name: [
            "".join(name + slot for slot in slots) for slots in ("01234567", "0abcdefg")
        ]
        for name in groups
    }
    side_counts = Counter(
        (decks[name][side // num_players % 2], f"#{side % num_players}")
        for name, (num_players, count) in groups.items()
        for side in range(count)
    )
    totals = [(deck_id, utag, count) for (deck_id, utag), count in side_counts.items()]
    plays_df = create_literal_df(
        either, totals, "deck_id string, utag string, count long"
    )
    supported_df = find_supported_subsets(
        plays_df, replace(SEASON, sizes=(1,), player_cap=cap)
    ).filter("id LIKE '_0'")
    assert collect_sorted_rows(supported_df, "id", "nbplayers") == [
        ("b0", 10),
        ("c0", 11),
        ("d0", min(cap, 70)),
        ("f0", cap),
    ]


def test_subset_totals_reconcile_with_battle_count(spark, folders):
    num_battles = Dataset(spark, folders["sf0.001"]).eligible_sides().count() // 2
    totals_df = (
        subset_counts_all(spark, folders["sf0.001"])
        .groupBy("k")
        .sum("count", "win", "advantage_sum")
    )
    assert collect_sorted_rows(totals_df) == [
        (k, 2 * num_battles * comb(8, k), num_battles * comb(8, k), 0)
        for k in SEASON.sizes
    ]


def test_leaderboard_is_invariant_to_side_swaps_duplicates_and_repartitioning(
    spark, folders
):
    battles_df = Dataset(spark, folders["sf0.001"]).table("battles")
    battles_df = battles_df.filter(
        "size(players) = 2 AND get(players, 0).utag <> get(players, 1).utag"
    )
    swapped_df = battles_df.withColumns(
        {"players": reverse("players"), "winner": expr("1 - coalesce(winner, 0)")}
    )
    duplicated_df = swapped_df.unionByName(
        battles_df.withColumn("rec_id", col("rec_id") + 10**9)
    ).repartition(7)
    leaderboards = [
        serialize_breakdowns(build_leaderboard(df, SEASON)).toArrow()
        for df in (duplicated_df, battles_df)
    ]
    assert leaderboards[0].num_rows
    assert_same_rows(*leaderboards)


def test_subset_totals_with_skewed_players_match_reference_sql(either, folders):
    plays_df = Dataset(either, folders["messy"]).plays(
        ["count", "win", "advantage_sum", "league", "ctrophy"]
    )
    expected = run_sql(load_sql("subset_totals"), folders["messy"])
    totals_df = aggregate_all_subsets(plays_df, SEASON.sizes, busy_decks=25)
    assert_same_rows(totals_df.select(expected.column_names).toArrow(), expected)
