"""Tests for graph algorithms against brute-force reference results."""

from __future__ import annotations

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, split_part

from ladderlens.definitions import with_dependencies
from ladderlens.graphs import propagation
from ladderlens.graphs.components import connected_components
from ladderlens.graphs.similar_players import find_similar_players, similar_players
from ladderlens.graphs.spread import trace_adoptions
from ladderlens.graphs.strength import compute_deck_pagerank, fit_bradley_terry_ratings
from ladderlens.graphs.triangles import count_triangles
from ladderlens.operators.joins import BROADCAST_LIMIT_KEY
from ladderlens.sources.tables import create_literal_df
from ladderlens.storage.scratch import stage_by, stage_in_buckets
from tests.builders import (
    DAY,
    DECK_A,
    DECK_B,
    battle,
    player,
    collect_sorted_rows,
    make_sides_df,
)
from tests.comparison import run_sql
from tests.query_runs import runs


def test_connected_components_of_long_chain_star_and_self_loop(either):
    rng = Random(1)
    nodes = rng.sample(
        [f"{prefix}{i}" for prefix in ("n", "￮", "\U0001f3c1") for i in range(700)],
        2100,
    )
    chain = nodes[:1500]
    star = nodes[1500:2090]
    pair = nodes[2090:2092]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        pair,
        pair[::-1],
        (nodes[-1], nodes[-1]),
    ]
    components_df = connected_components(
        create_literal_df(either, edges, "a string, b string"), "a", "b"
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(group)) for group in (chain, star, pair) for node in group
    )


def test_pagerank_converges_on_slow_mixing_graph(spark):
    """Cover closed cycles, which trap the random walk, and a dangling node (an unbeaten deck)."""
    edges = ["ab", "ba", "ca", "ca", "cd", "de", "ef", "fd", "cg"]
    sides_df = create_literal_df(
        spark,
        [(*edge, 1) for edge in edges],
        "opposing_deck_id string, deck_id string, win int",
    )
    weights = np.array(
        [[edges.count(loser + winner) for loser in "abcdefg"] for winner in "abcdefg"],
        float,
    )
    weights[:, -1] = 1
    expected = np.linalg.solve(
        np.eye(7) - 0.85 * weights / weights.sum(axis=0), np.full(7, 0.15 / 7)
    )
    assert [
        score
        for _, score in collect_sorted_rows(
            compute_deck_pagerank(sides_df), "deck_id", "score"
        )
    ] == pytest.approx(expected, rel=1e-7)


def test_bradley_terry_single_iteration(spark):
    sides_df = make_sides_df(
        spark, [battle(0), battle(60), battle(120, player("#A"), player("#A"))]
    )
    assert collect_sorted_rows(fit_bradley_terry_ratings(sides_df, updates=1)) == [
        ("#A", 2, 2, 3 / 2),
        ("#B", 2, 0, 1 / 2),
    ]


def test_triangle_counts_with_hub_match_brute_force(large):
    rng, tags = Random(3), [f"#{i}" for i in range(40)]
    games = [rng.sample(tags, 2) for _ in range(900)] + [
        rng.sample(["hub", tag], 2) for tag in tags * 11
    ]
    games += [["loner", "#0"], ["self", "self"]]
    wins = Counter(map(tuple, games))
    game_counts = wins + Counter(pair[::-1] for pair in wins.elements())
    expected = {
        tag: [sum(src == tag for src, _ in game_counts), 0, 0, 0]
        for tag in [*tags, "hub", "loner"]
    }
    for triple in combinations(expected, 3):
        edges = list(pairwise([*triple, triple[0]]))
        min_games = min(game_counts[pair] for pair in edges)
        is_cycle = (
            abs(sum(np.sign(wins[pair] - wins[pair[::-1]]) for pair in edges)) == 3
        )
        for tag in triple:
            expected[tag] = np.add(
                expected[tag], [0, min_games > 0, is_cycle, is_cycle and min_games > 1]
            )
    rows = [
        side
        for winner, loser in games
        for side in ((winner, loser, 1), (loser, winner, 0))
    ]
    result_df = count_triangles(
        create_literal_df(large, rows, "utag string, opponent string, win int")
    )
    assert collect_sorted_rows(result_df) == sorted(
        (tag, *counts) for tag, counts in expected.items()
    )


def test_deck_adoption_is_traced_through_long_cascade(either):
    def make_win(seconds, winner, loser, **fields):
        return battle(seconds, player(winner, DECK_A), player(loser, DECK_B), **fields)

    records = [make_win(60 * step, f"p{step}", f"p{step + 1}") for step in range(20)]
    records += [
        make_win(0, "p0", "just"),
        make_win(7 * DAY, "just", "x"),
        make_win(0, "p0", "late"),
    ]
    records += [
        make_win(7 * DAY + 0.001, "late", "x"),
        make_win(0, "p0", "trained", game="practice"),
    ]
    records += [
        make_win(60, "trained", "tied"),
        make_win(60, "p0", "tied"),
        make_win(120, "tied", "x"),
    ]
    adoptions_df = trace_adoptions(make_sides_df(either, records)).filter(
        f"deck_id = '{DECK_A}'"
    )
    endpoints_df = adoptions_df.filter("utag NOT LIKE 'p%' OR utag IN ('p0', 'p19')")
    assert collect_sorted_rows(
        endpoints_df, "utag", "source", "origin", "depth", "cascade_size"
    ) == [
        ("just", "p0", "p0", 1, 22),
        ("late", None, "late", 0, 1),
        ("p0", None, "p0", 0, 22),
        ("p19", "p18", "p0", 19, 22),
        ("tied", "p0", "p0", 1, 22),
        ("trained", None, "trained", 0, 1),
    ]


def assert_close_to_best_neighbours(actual_rows, player_decks):
    deck_sets = {}
    for utag, deck_id in player_decks:
        deck_sets.setdefault(utag, set()).add(deck_id)
    deck_sets = {utag: decks for utag, decks in deck_sets.items() if len(decks) >= 5}
    player_index = {utag: row for row, utag in enumerate(deck_sets)}
    deck_index = {
        deck_id: column
        for column, deck_id in enumerate(set().union(*deck_sets.values()))
    }
    incidence = np.zeros((len(player_index), len(deck_index)), np.float32)
    for utag, row in player_index.items():
        incidence[row, [deck_index[deck_id] for deck_id in deck_sets[utag]]] = 1
    intersection = (incidence @ incidence.T).astype(float)
    jaccard = intersection / (
        np.add.outer(intersection.diagonal(), intersection.diagonal()) - intersection
    )
    np.fill_diagonal(jaccard, 0)

    actual_similarity = np.zeros(len(player_index))
    for utag, neighbour, similarity in actual_rows:
        assert not actual_similarity[player_index[utag]]
        assert similarity == jaccard[player_index[utag], player_index[neighbour]] >= 0.2
        actual_similarity[player_index[utag]] = similarity
    best_similarity = jaccard.max(axis=1)
    assert (actual_similarity >= 0.8 * best_similarity)[
        best_similarity >= 0.3
    ].mean() >= 0.9


@runs([similar_players], "sf0.01", "sf0.1", "messy")
def test_neighbours_have_exact_similarity_and_are_near_optimal(result, folders, tables):
    player_decks = run_sql(
        with_dependencies(
            "-- needs: eligible_sides\nSELECT utag, deck_id FROM eligible_sides"
        ),
        folders[tables],
    )
    assert_close_to_best_neighbours(
        *(
            (row.values() for row in table.to_pylist())
            for table in (result, player_decks)
        )
    )


def test_large_deck_sets_are_matched_among_many_identical_small_sets(large):
    rng = Random(2)
    player_decks = [(f"small{i}", str(deck)) for i in range(500) for deck in range(6)]
    for pair_id in range(60):
        size = rng.randint(10, 200)
        decks = [*range(6), *rng.sample(range(6, 3000), 3 * size)]
        player_decks += [(f"left{pair_id}", str(deck)) for deck in decks[: 2 * size]]
        player_decks += [
            (f"right{pair_id}", str(deck)) for deck in decks[:size] + decks[2 * size :]
        ]
    result_df = find_similar_players(
        create_literal_df(large, player_decks, "utag string, deck_id string")
    )
    assert_close_to_best_neighbours(
        collect_sorted_rows(
            result_df.filter("utag NOT LIKE 'small%' AND neighbour NOT LIKE 'small%'")
        ),
        player_decks[3000:],
    )
    assert result_df.filter("utag LIKE 'small%' AND similarity = 1").count() == 500


def test_deck_set_is_matched_with_superset_three_times_its_size(spark):
    player_decks = [
        (f"{subset_size} {pair_id} {size}", f"{subset_size} {pair_id} {deck}")
        for subset_size, superset_size in ((60, 200), (120, 380), (240, 760))
        for pair_id in range(40)
        for size in (subset_size, superset_size)
        for deck in range(size)
    ]
    result_df = find_similar_players(
        create_literal_df(spark, player_decks, "utag string, deck_id string")
    )
    case_stats_df = result_df.groupBy(split_part("utag", lit(" "), lit(1))).agg(
        count("*"), F.min("similarity")
    )
    assert [
        (players >= 72, similarity >= 0.3)
        for _, players, similarity in collect_sorted_rows(case_stats_df)
    ] == [(True, True)] * 3


def test_similar_pairs_are_found_when_a_third_of_players_share_hot_decks(large):
    player_decks = []
    for i in range(1500):
        hot_decks = ["hot", "hotter"] if i < 500 else []
        decks = [
            *hot_decks,
            *(f"couple {i // 2} {n}" for n in range(3)),
            *(f"own {i} {n}" for n in range(3)),
        ]
        player_decks += [(f"#{i * 7 % 1500}", deck) for deck in decks]
    result_df = find_similar_players(
        create_literal_df(large, player_decks, "utag string, deck_id string")
    )
    assert_close_to_best_neighbours(collect_sorted_rows(result_df), player_decks)


def allow_small_broadcasts(spark):
    spark.conf.set(BROADCAST_LIMIT_KEY, 20_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")


def test_small_ratings_table_is_not_rebroadcast_every_iteration(large, traffic):
    allow_small_broadcasts(large)
    wins = np.random.default_rng(4).poisson(0.1, (100, 100)) * (
        1 - np.eye(100, dtype=int)
    )
    games = [
        (f"{i:02}", f"{j:02}")
        for i, j in np.ndindex(100, 100)
        for _ in range(wins[i, j])
    ]
    rows = [
        side
        for winner, loser in games
        for side in ((winner, loser, 1), (loser, winner, 0))
    ]
    result_df = fit_bradley_terry_ratings(
        create_literal_df(large, rows, "utag string, opponent string, win int"),
        updates=3,
    )
    ratings = np.ones(100)
    for _ in range(3):
        ratings = (wins.sum(1) + 1) / (
            2 / (ratings + 1)
            + ((wins + wins.T) / np.add.outer(ratings, ratings)).sum(1)
        )
    assert [rating for *_, rating in collect_sorted_rows(result_df)] == pytest.approx(
        ratings, rel=1e-12
    )
    assert traffic.broadcast_rows <= 2 * len(ratings)


def test_small_pagerank_table_is_not_rebroadcast_every_iteration(large, traffic):
    allow_small_broadcasts(large)
    ring = [(f"{deck}", f"{(deck + 1) % 100}", 1) for deck in range(100)]
    result_df = compute_deck_pagerank(
        create_literal_df(
            large, ring, "opposing_deck_id string, deck_id string, win int"
        )
    )
    assert [
        score for (score,) in collect_sorted_rows(result_df, "score")
    ] == pytest.approx([0.01] * 100, rel=1e-7)
    assert traffic.broadcast_rows <= 2 * len(ring)


@pytest.fixture
def graph_traffic(large, traffic, monkeypatch):
    """Track data movement, including edge staging, for a graph whose nodes fit within the broadcast limit."""
    allow_small_broadcasts(large)
    monkeypatch.setattr(
        propagation, "stage_by", lambda df, *args: stage_by(traffic.add(df), *args)
    )
    monkeypatch.setattr(
        propagation,
        "stage_in_buckets",
        lambda df, key: stage_in_buckets(traffic.add(df), key),
    )
    return traffic


def test_pagerank_broadcasts_only_the_hub_deck(large, graph_traffic):
    star = [(f"{deck:02}", "hub", 1) for deck in range(100)]
    result_df = compute_deck_pagerank(
        create_literal_df(
            large, star, "opposing_deck_id string, deck_id string, win int"
        )
    )
    expected_leaves = [(deck, 0, 1, pytest.approx(1 / 186)) for deck, *_ in star]
    assert collect_sorted_rows(graph_traffic.add(result_df)) == [
        *expected_leaves,
        ("hub", 100, 0, pytest.approx(86 / 186)),
    ]
    assert graph_traffic.broadcast_rows <= 4


def test_bradley_terry_broadcasts_only_the_hub_player(large, graph_traffic):
    tags = [f"{i:02}" for i in range(100)]
    star = [side for tag in tags for side in (("hub", tag, 1), (tag, "hub", 0))]
    result_df = fit_bradley_terry_ratings(
        create_literal_df(large, star, "utag string, opponent string, win int"),
        updates=1,
    )
    assert collect_sorted_rows(graph_traffic.add(result_df)) == [
        *((tag, 1, 0, 2 / 3) for tag in tags),
        ("hub", 100, 100, 101 / 51),
    ]
    assert graph_traffic.broadcast_rows <= 4


def test_candidate_scoring_avoids_row_explosion_and_is_independent_of_chunk_size(
    large, traffic
):
    rng = Random(5)
    player_decks = [
        (f"#{i}", str(deck))
        for i in range(100)
        for deck in rng.sample(range(150), 20 + i)
    ]
    sides_df = create_literal_df(large, player_decks, "utag string, deck_id string")
    actual_rows = collect_sorted_rows(traffic.add(find_similar_players(sides_df)))
    assert_close_to_best_neighbours(actual_rows, player_decks)
    assert traffic.rows < 20 * len(player_decks)
    assert (
        collect_sorted_rows(find_similar_players(sides_df, piece_size=25))
        == actual_rows
    )
