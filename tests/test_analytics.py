"""Tests for analytics edge cases not covered by the shared datasets."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from ladderlens.analytics import lineups
from ladderlens.analytics.clans import build_membership_intervals
from ladderlens.analytics.lineups import find_top_lineups
from ladderlens.analytics.players import sessionize_duels, compute_streaks
from ladderlens.operators.dedup import get_recent_matches
from ladderlens.quality.collection import trace_duplicate_chains
from ladderlens.settings import SEASON
from ladderlens.sources.tables import create_literal_df
from tests.builders import (
    at,
    battle,
    make_battles_df,
    swap_sides,
    player,
    collect_sorted_rows,
    make_sides_df,
)


@pytest.mark.parametrize(("top_n", "block_size"), [(25, 5), (100_000, 16), (25, 256)])
def test_top_lineups_match_brute_force(spark, top_n, block_size):
    """Cover ten strong decks that share a card, a deck with a repeated card, and many ties."""
    rng = Random(8)
    codes = [f"{number:02x}" for number in range(90)]
    decks = [(["zz", *rng.sample(codes, 7)], 100, 90) for _ in range(10)] + [
        (["yy"] * 8, 100, 99)
    ]
    decks += [
        (rng.sample(codes, 8), *rng.choice([(90, 30), (180, 60), (100, 50)]))
        for _ in range(50)
    ]
    ranked_lineups = sorted(
        (
            -sum(1000 * win // count for _, count, win in lineup),
            -sum(count for _, count, _ in lineup),
            *sorted("".join(sorted(cards)) for cards, _, _ in lineup),
        )
        for lineup in combinations(decks, 3)
        if len({code for cards, _, _ in lineup for code in cards}) == 24
    )
    totals = [("".join(sorted(cards)), count, win) for cards, count, win in decks]
    result_df = find_top_lineups(
        create_literal_df(spark, totals, "deck_id string, count bigint, win bigint"),
        top_n,
        block_size,
    )
    expected = [
        (rank, *ids, -points, -count)
        for rank, (points, count, *ids) in enumerate(ranked_lineups, start=1)
    ]
    assert collect_sorted_rows(result_df) == expected[:top_n]


def test_lineup_search_prunes_cells_when_top_decks_share_a_card(spark, monkeypatch):
    rng = Random(9)
    original_take = lineups._CellQueue.take
    searched_batches = []

    def take_spy(queue, max_cells, threshold):
        searched_batches.append(original_take(queue, max_cells, threshold))
        return searched_batches[-1]

    monkeypatch.setattr(lineups._CellQueue, "take", take_spy)
    codes = [f"{number:02x}" for number in range(120)]
    top_decks = [
        ("".join(sorted(rng.sample(codes, 7))) + "zz", 1000, rng.randint(700, 900))
        for _ in range(5000)
    ]
    other_decks = [
        ("".join(sorted(rng.sample(codes, 8))), 1000, rng.randint(300, 600))
        for _ in range(2000)
    ]
    result_df = find_top_lineups(
        create_literal_df(
            spark, top_decks + other_decks, "deck_id string, count bigint, win bigint"
        )
    )
    assert (
        collect_sorted_rows(
            result_df, "contains(deck_a || deck_b || deck_c, 'zz')", "points > 2090"
        )
        == [(True, True)] * 1000
    )
    assert sum(map(len, searched_batches)) <= 10


def test_duplicate_chain_is_traced_to_first_record_across_partitions(large):
    matches_df = get_recent_matches(
        make_battles_df(large, [battle(7 * step) for step in range(500)]), SEASON
    )
    assert collect_sorted_rows(trace_duplicate_chains(matches_df, 10)) == [
        (step + 1, 1, step + 1, 7, 7 * step) for step in range(1, 500)
    ]


def test_streaks_and_memberships_are_not_split_across_partitions(large):
    history = (
        [(1, "#X")] * 200
        + [(0, "")] * 2
        + [(0, None)] * 3
        + [(1, "#X")] * 200
        + [(0, "#X")] * 90
    )
    records = [
        battle(60 * n, player("#A", ctag=ctag), winner=winner)
        for n, (winner, ctag) in enumerate(history)
    ]
    sides_df = make_sides_df(large, records).filter("utag = '#A'")
    assert collect_sorted_rows(compute_streaks(sides_df)) == [
        ("#A", 495, 200, 90, at(0), -90)
    ]
    assert collect_sorted_rows(build_membership_intervals(sides_df)) == [
        ("#A", 1, "#X", at(0), at(60 * 200), 200),
        ("#A", 2, None, at(60 * 200), at(60 * 205), 5),
        ("#A", 3, "#X", at(60 * 205), None, 290),
    ]


def test_duels_split_on_gaps_over_one_minute_and_deduplicate_rounds(spark):
    rounds = [
        battle(0, round=1),
        swap_sides(battle(60.9, round=3)),
        battle(90, round=3, winner=0),
        battle(151, round=1),
    ]
    assert collect_sorted_rows(sessionize_duels(make_sides_df(spark, rounds))) == [
        ("#A", "#B", at(0), 2, 2, 0, "#A"),
        ("#A", "#B", at(151), 1, 1, 0, "#A"),
    ]
