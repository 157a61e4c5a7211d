"""Test redundancy pruning, skylines, FDR control and rank intervals against sequential reference implementations."""

from __future__ import annotations

from dataclasses import replace
from fractions import Fraction
from itertools import combinations
from math import comb
from random import Random

import numpy as np
import pytest

from ladderlens import SEASON
from ladderlens.analytics.discoveries import chernoff_p_value, with_q_values
from ladderlens.analytics.thinning import select_greedily, prune_redundant_subsets
from ladderlens.analytics.trade_offs import compute_skyline, with_costs
from ladderlens.definitions import load_sql, with_dependencies
from ladderlens.estimates import rank_intervals as intervals
from ladderlens.estimates.rank_intervals import (
    bootstrap_ranks,
    poisson_weights,
    rank_intervals,
)
from ladderlens.sources.tables import create_literal_df
from tests.builders import DECK_A, DECK_B, collect_sorted_rows, make_input_df
from tests.comparison import run_sql
from tests.query_runs import runs


def make_plays_df(spark, rows):
    return create_literal_df(
        spark, rows, "deck_id string, utag string, count bigint, win bigint"
    )


def test_pruning_keeps_one_entry_per_deck_and_drops_half_covered_subsets(spark):
    """Cards 05 to 08 are in both decks, so exactly half of their sides are already covered when they are evaluated."""
    plays_df = make_plays_df(spark, [(DECK_A, "#A", 10, 9), (DECK_B, "#B", 10, 1)])
    assert collect_sorted_rows(
        prune_redundant_subsets(
            plays_df, replace(SEASON, sizes=(1, 8), min_count=1, min_players=1)
        )
    ) == [
        (1, 1, "01", 1, 10, 9, 10, 10, 0.5),
        (1, 2, "09", 9, 10, 1, 10, 10, 1.0),
        (8, 1, DECK_A, 1, 10, 9, 10, 10, 0.5),
        (8, 2, DECK_B, 2, 10, 1, 10, 10, 1.0),
    ]


def test_multi_pass_selection_matches_sequential_greedy(large):
    """Size-1 subsets overlap randomly, with one in a third of the decks. Size-2 subsets form a dependency chain."""
    rng = Random(1)
    side_counts = {deck: rng.randint(1, 4) for deck in range(90)} | {
        100 + n: 20 - n for n in range(8)
    }
    decks_by_subset = {
        (1, rank): set(rng.sample(range(90), 30 if rank == 9 else rng.randint(1, 6)))
        for rank in range(200)
    }
    decks_by_subset |= {(2, rank): {100 + rank, 101 + rank} for rank in range(7)}
    covered, expected = set(), []
    for subset, decks in decks_by_subset.items():
        total_sides, uncovered_sides = (
            sum(map(side_counts.get, deck_set)) for deck_set in (decks, decks - covered)
        )
        if 2 * uncovered_sides > total_sides:
            covered |= decks
            expected.append((*subset, total_sides, uncovered_sides))
    rows = [
        (*subset, deck, side_counts[deck])
        for subset, decks in decks_by_subset.items()
        for deck in decks
    ]
    assert (
        collect_sorted_rows(
            select_greedily(
                create_literal_df(
                    large, rows, "k int, rank int, deck_id int, sides int"
                )
            )
        )
        == expected
    )


@pytest.mark.parametrize("costs", [[7], range(-3, 20), [-(2**31), 0, 1, 2**34]])
def test_skyline_matches_pairwise_dominance_check(large, costs):
    rng, rows = Random(2), []
    for i in range(700):
        count = rng.choice([10, 20, 30, 40, 60])
        cost = rng.choice(costs)
        rows.append(
            (
                i % 2,
                str(i),
                count,
                rng.randint(0, 6) + sorted(costs).index(cost) // 3,
                cost,
            )
        )
    # These two win ratios round to the same double, although the first is higher.
    rows += [(3, "a", 10**9, 10**9 - 1, 0), (3, "b", 2 * 10**9 - 2, 2 * 10**9 - 4, 0)]
    objectives = {row: (Fraction(row[3], row[2]), row[2], -row[4]) for row in rows}

    def dominates(left, right):
        pairs = zip(objectives[left], objectives[right], strict=True)
        return (
            left[0] == right[0]
            and objectives[left] != objectives[right]
            and all(a >= b for a, b in pairs)
        )

    skyline_df = compute_skyline(
        create_literal_df(
            large, rows, "k int, id string, count bigint, win bigint, cost bigint"
        )
    )
    expected = sorted(
        row for row in rows if not any(dominates(other, row) for other in rows)
    )
    assert (
        collect_sorted_rows(skyline_df, "k", "id", "count", "win", "cost") == expected
    )


def test_with_costs_counts_repeated_cards_and_drops_subsets_with_missing_costs(spark):
    cards_df = make_input_df(
        spark, "cards", [{"code": "0a", "cost": 3}, {"code": "0b", "cost": None}]
    )
    rows = [(2, subset_id, 1, 1) for subset_id in ("0a0a", "0a0b", "0A0a")]
    subsets_df = create_literal_df(
        spark, rows, "k int, id string, count bigint, win bigint"
    )
    assert collect_sorted_rows(with_costs(subsets_df, cards_df), "id", "cost") == [
        ("0a0a", 6)
    ]


def test_q_values_match_benjamini_hochberg_procedure(large):
    rng = Random(3)
    rows = [(i % 3 // 2, i, round(rng.random() ** 4, 3)) for i in range(900)]
    q_values_df = with_q_values(
        create_literal_df(large, rows, "k int, id int, p_value double"), ["k"], "id"
    )
    for _, family in q_values_df.toArrow().to_pandas().groupby("k"):
        for fdr in (0.0101, 0.0501, 0.3001):
            passing_p_values = (
                p
                for rank, p in enumerate(sorted(family.p_value), 1)
                if p <= fdr * rank / len(family)
            )
            assert (family.q_value <= fdr).equals(
                family.p_value <= max(passing_p_values)
            )


def test_chernoff_p_value_is_upper_bound_on_binomial_tail(spark):
    records_df = spark.range(-1, 82).selectExpr("id AS win", "80 AS count")
    for win, p_value in collect_sorted_rows(
        records_df.select("win", chernoff_p_value("win", "count"))
    ):
        tail = sum(comb(80, wins) for wins in range(min(max(win, 0), 80), 81)) / 2**80
        assert tail * (1 - 1e-9) <= p_value <= 20 * tail


def test_weights_are_independent_poisson_samples():
    weights = poisson_weights(
        np.random.default_rng(0).integers(-(2**63), 2**63, 20_000), 50
    )
    assert np.bincount(weights.ravel())[:5] / weights.size == pytest.approx(
        np.exp(-1) / [1, 1, 2, 6, 24], abs=2e-3
    )
    assert np.abs(np.corrcoef(weights.T) - np.eye(50)).max() < 0.04


@runs([rank_intervals], "sf0.01")
def test_intervals_approximate_percentiles_of_larger_bootstrap(result, folders, tables):
    actual = result.to_pandas().sort_values(["k", "rank"]).set_index("id")
    ranked = (
        run_sql(load_sql("top_per_size"), folders[tables]).to_pandas().set_index("id")
    )
    assert actual[ranked.columns].sort_index().equals(ranked.sort_index())
    sql = "SELECT id, utag, count(*) AS n, sum(win)::DOUBLE AS win FROM subset_appearances GROUP BY ALL"
    plays = run_sql(
        with_dependencies(f"-- needs: subset_appearances\n{sql}"), folders[tables]
    ).to_pandas()
    matrix = (
        plays[plays.id.isin(actual.index)].pivot(index="id", columns="utag").fillna(0)
    )
    weights = np.random.default_rng(1).poisson(1, (matrix["n"].shape[1], 2000))
    ratios = (
        (matrix["win"] @ weights / (matrix["n"] @ weights)).fillna(0).loc[actual.index]
    )
    for metric, draws in {
        "ratio": ratios,
        "rank": ratios.groupby(actual.k).rank("min", ascending=False),
    }.items():
        for bound, quantiles in {"low": [0.01, 0.09], "high": [0.91, 0.99]}.items():
            assert (
                actual[f"{metric}_{bound}"]
                .between(*np.quantile(draws, quantiles, axis=1))
                .mean()
                >= 0.95
            )


def test_intervals_cover_true_ratios_and_are_independent_of_execution_plan(
    spark, large, monkeypatch
):
    """Players vary far more than decks, so treating each player's 30 battles as independent would cause undercoverage."""
    rng = np.random.default_rng(2)
    settings = replace(SEASON, sizes=(8,))
    true_ratios = {f"{deck:016}": 0.4 + deck / 1000 for deck in range(200)}
    rows = [
        (
            deck,
            f"{deck} {player}",
            30,
            int(rng.binomial(30, ratio + rng.uniform(-0.35, 0.35))),
        )
        for deck, ratio in true_ratios.items()
        for player in range(40)
    ]
    actual = collect_sorted_rows(
        bootstrap_ranks(make_plays_df(spark, rows), settings, resamples=99)
    )
    assert (
        0.82
        <= np.mean(
            [
                low <= true_ratios[deck] <= high
                for _, deck, _, _, _, low, high, _, _ in actual
            ]
        )
        <= 0.96
    )
    monkeypatch.setattr(intervals, "_APPEARANCES_PER_SALT", 100)
    assert (
        collect_sorted_rows(
            bootstrap_ranks(make_plays_df(large, rows[::-1]), settings, resamples=99)
        )
        == actual
    )


def test_intervals_match_reference_bootstrap_without_exploding_resamples(
    large, traffic, monkeypatch
):
    """Some players have very large counts or out-of-range wins, so their sums require wider numeric types."""
    rng = Random(3)
    settings = replace(SEASON, sizes=(6, 8), min_count=1, min_players=1)
    decks = [
        sorted(rng.sample([f"{card:02}" for card in range(12)], 8)) for _ in range(30)
    ]
    rows = [
        (
            deck,
            player,
            count := rng.choice([1, 2, 3, 200, 40_000]),
            rng.randint(-1, count),
        )
        for deck in sorted(set(map(tuple, decks)))
        for player in rng.sample(range(40), rng.randint(1, 5))
    ]
    plays_df = make_plays_df(
        large, [("".join(deck), str(player), *totals) for deck, player, *totals in rows]
    )
    actual = collect_sorted_rows(traffic.add(bootstrap_ranks(plays_df, settings)))
    assert traffic.rows < 299 * len(actual)

    hashes = collect_sorted_rows(large.range(40), "id", "xxhash64(0, string(id))")
    weights = poisson_weights(np.array(hashes)[:, 1].copy(), 299)
    sums = {}
    for deck, player, *totals in rows:
        for subset in map("".join, [deck, *combinations(deck, 6)]):
            sums[subset] = sums.get(subset, 0) + np.outer(totals, weights[player])
    expected = []
    for k in settings.sizes:
        ids = sorted(subset for subset in sums if len(subset) == 2 * k)
        ratios = np.array(
            [sums[subset][1] / np.maximum(sums[subset][0], 1) for subset in ids]
        )
        ranks = np.array(
            [1 + (ratios > subset_ratios).sum(axis=0) for subset_ratios in ratios]
        )
        expected += zip(
            ids,
            *np.sort(ratios).T[[14, -15]],
            *np.sort(ranks).T[[14, -15]],
            strict=True,
        )
    assert [(row[1], *row[5:]) for row in actual] == expected
    monkeypatch.setattr(intervals, "_SUBSETS_PER_BLOCK", 100)
    monkeypatch.setattr(intervals, "_APPEARANCES_PER_SALT", 500_000)
    assert collect_sorted_rows(bootstrap_ranks(plays_df, settings)) == actual
