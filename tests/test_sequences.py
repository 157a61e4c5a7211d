"""Test change point detection and sequential pattern mining against brute-force search."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from math import log
from random import Random

import pytest

from ladderlens.analytics import paths
from ladderlens.analytics.change_points import (
    find_optimal_segmentation,
    find_change_points,
)
from ladderlens.analytics.paths import mine_sequential_patterns
from ladderlens.sources.tables import create_literal_df
from tests.builders import DAY, at, collect_sorted_rows


def brute_force_segments(counts, wins):
    def segment_cost(start, end):
        count = sum(counts[start:end])
        win = sum(wins[start:end])
        return 2 * log(sum(counts)) - 2 * sum(
            n * log(n / count) for n in (win, count - win) if n
        )

    num_days = len(counts)
    segmentations = (
        [0, *cuts, num_days]
        for num_cuts in range(num_days)
        for cuts in combinations(range(1, num_days), num_cuts)
    )
    best_bounds = min(
        segmentations,
        key=lambda bounds: round(
            sum(segment_cost(*segment) for segment in pairwise(bounds)), 9
        ),
    )
    return [
        segment_id
        for segment_id, segment in enumerate(pairwise(best_bounds), start=1)
        for _ in range(*segment)
    ]


def test_optimal_segmentation_matches_brute_force():
    """Mirrored series have two optimal segmentations; the tie is broken by the earlier change point."""
    rng = Random(1)
    for _ in range(400):
        daily_counts = rng.choices([1, 2, 4, 30], k=rng.randint(1, 4))
        days = [(count, rng.choice([0, count // 2, count])) for count in daily_counts]
        counts, wins = zip(
            *days, *rng.choice([[], days[-2::-1], days[::-1]]), strict=True
        )
        assert find_optimal_segmentation(counts, wins, 2.0) == brute_force_segments(
            counts, wins
        )
    assert find_optimal_segmentation([30, 2, 30], [30, 1, 0], 2.0) == [1, 2, 2]


def test_change_points_use_utc_dates_and_skip_inactive_days(large):
    """Card aa has a 75% win rate for five days and 25% after a gap. Card bb has a constant win rate."""
    days = [0, 1, 2, 3, 4, 9, 10, 11]
    rows = [
        (at((day - 0.5) * DAY), "aaaa", int(n % 4 < (3 if day < 5 else 1)))
        for day in days
        for n in range(40)
    ]
    rows += [(at(day * DAY), "bb", n % 2 * 2) for day in days for n in range(40)]
    assert collect_sorted_rows(
        find_change_points(
            create_literal_df(large, rows, "ts timestamp, deck_id string, win int")
        )
    ) == [
        ("aa", 1, at(0).date(), at(4 * DAY).date(), 200, 150, 0.75),
        ("aa", 2, at(9 * DAY).date(), at(11 * DAY).date(), 120, 30, 0.25),
        ("bb", 1, at(0).date(), at(11 * DAY).date(), 320, 160, 0.5),
    ]


@pytest.mark.parametrize(("min_players", "one_in"), [(6, 1000), (1, 9)])
def test_sequential_patterns_match_brute_force_subsequence_counts(
    large, min_players, one_in
):
    """Both cases set minimum support to 6 of 46 players. Exactly 6 histories contain w>x>y>z, including the 2 longest."""
    rng = Random(2)
    histories = [rng.sample("abcdefg", rng.randint(1, 6)) for _ in range(40)]
    histories += [list("wxyz")] * 4 + [list("awbxcydzefg"), list("gfwexdyczba")]
    rows = [
        (f"#{player}", deck, at(position // 2), 0, position, 0)
        for player, history in enumerate(histories)
        for position, deck in enumerate([*history, None, *history[::-1]])
    ]
    sides_df = create_literal_df(
        large,
        rows,
        "utag string, deck_id string, ts timestamp, round int, rec_id bigint, side int",
    )
    support_counts = Counter(
        path
        for history in histories
        for size in range(1, 12)
        for path in combinations(history, size)
    )
    expected = [
        (">".join(path), len(path), support, support / support_counts[path[:-1]])
        for path, support in support_counts.items()
        if len(path) > 1 and support >= 6
    ]
    assert collect_sorted_rows(
        mine_sequential_patterns(sides_df, min_players, one_in)
    ) == sorted(expected)
    assert ("w>x>y>z", 4, 6, 1.0) in expected


def make_sides_from_histories(spark, histories):
    rows = [
        (f"#{player}", deck, at(position), 0, position, 0)
        for player, history in enumerate(histories)
        for position, deck in enumerate(history)
    ]
    return create_literal_df(
        spark,
        rows,
        "utag string, deck_id string, ts timestamp, round int, rec_id bigint, side int",
    )


def test_players_are_not_shuffled_once_per_pattern_extension(large, traffic):
    """The last player's history is long enough to trigger per-deck lookups."""
    decks = [f"{i:03}" for i in range(300)]
    histories = [["first", deck] for deck in decks * 3] + [
        [decks[0], "first", *decks[1:]]
    ]
    actual = collect_sorted_rows(
        mine_sequential_patterns(
            make_sides_from_histories(large, histories), min_players=3
        ),
        "path",
        "players",
    )
    assert actual == [(f"first>{deck}", 3 if deck == decks[0] else 4) for deck in decks]
    assert traffic.rows < 30 * sum(map(len, histories))


def test_pattern_support_combines_long_and_short_histories(large, monkeypatch):
    monkeypatch.setattr(paths, "_LONGEST_TO_WALK", 3)
    patterns_df = mine_sequential_patterns(
        make_sides_from_histories(large, ["abc", "abc", "dabc", "abdc", "cbad"]),
        min_players=3,
    )
    assert collect_sorted_rows(patterns_df, "path", "players") == [
        ("a>b", 4),
        ("a>b>c", 4),
        ("a>c", 4),
        ("b>c", 4),
    ]
