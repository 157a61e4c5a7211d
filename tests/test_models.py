"""Models against exact solutions, held-out battles and planted patterns."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache
from itertools import islice
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from ladderlens import SEASON, Dataset
from ladderlens.definitions import load_sql, with_dependencies
from ladderlens.graphs.propagation import EDGES_PER_SHARD_KEY
from ladderlens.models import offers
from ladderlens.models.archetypes import deck_archetypes
from ladderlens.models.cheaters import cheater_prediction, predict_cheaters
from ladderlens.models.churn import player_churn, predict_churn
from ladderlens.models.embeddings import find_substitutes
from ladderlens.models.equilibrium import find_equilibrium, meta_equilibrium, solve_game
from ladderlens.models.logistic import fit_logistic_regression
from ladderlens.models.outcomes import (
    card_effects,
    estimate_card_effects,
    predict_winners,
    win_prediction,
)
from ladderlens.models.recommendations import deck_recommendations, recommend_decks
from ladderlens.models.suspicion import (
    rank_fair_play,
    score_accounts,
    suspicious_accounts,
    exclude_account_battles,
)
from ladderlens.operators.dedup import clean_sightings
from ladderlens.settings import LAST_TWO_WEEKS_START
from ladderlens.sources.tables import create_literal_df
from ladderlens.storage.scratch import stage
from tests.builders import (
    DAY,
    DECK_A,
    DECK_B,
    at,
    battle,
    make_battles_df,
    player,
    collect_sorted_rows,
    make_sides_df,
    make_input_df,
)
from tests.comparison import assert_same_rows, run_sql
from tests.query_runs import runs

SPLIT = pd.Timestamp(LAST_TWO_WEEKS_START.replace(tzinfo=None))


@cache
def true_sides(data_dir):
    sql = "-- needs: all_sides\nSELECT rec_id, side, ts, utag, deck_id, win, advantage, eligible FROM all_sides"
    return (
        run_sql(with_dependencies(sql), data_dir)
        .to_pandas()
        .sort_values(["rec_id", "side"])
    )


def multi_hot_encode(deck_ids):
    held = [set(re.findall("(?s)..", deck_id)) for deck_id in deck_ids]
    codes = sorted(set().union(*held))
    return codes, np.array([[code in cards for code in codes] for cards in held], float)


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@runs([card_effects], "sf0.001", "sf0.1", "messy")
def test_card_effects_are_the_exact_minimum(result, folders, tables):
    sides = true_sides(folders[tables]).query("eligible")
    codes, held = multi_hot_encode(sides.deck_id)
    features = np.column_stack([held[::2] - held[1::2], sides.advantage[::2]])
    labels = (sides.win[::2] > 0).to_numpy()
    weights = np.zeros(features.shape[1])
    for _ in range(12):
        chance = 1 / (1 + np.exp(-features @ weights))
        curvature = (features.T * chance * (1 - chance)) @ features + 10 * np.eye(
            len(weights)
        )
        weights -= np.linalg.solve(
            curvature, features.T @ (chance - labels) + 10 * weights
        )

    effects = result.to_pandas().set_index("feature")
    assert sorted(effects.index) == sorted([*codes, "advantage"])
    effects = effects.loc[[*codes, "advantage"]]
    assert effects.battles.tolist() == np.count_nonzero(features, axis=0).tolist()
    assert effects.odds_ratio.to_numpy() == pytest.approx(np.exp(weights), rel=1e-7)


@pytest.mark.parametrize("winner", [0, 1])
def test_card_effects_of_a_single_battle(spark, winner):
    effects = estimate_card_effects(
        clean_sightings(make_battles_df(spark, [battle(winner=winner)]), SEASON), SEASON
    )
    odds = dict(collect_sorted_rows(effects, "feature", "odds_ratio"))
    assert (odds["01"] > 1) == bool(winner)
    assert (odds["01"] * odds["0c"], odds["05"], odds["advantage"]) == pytest.approx(
        (1, 1, 1)
    )


def test_features_in_several_blocks_get_the_same_fit(spark):
    random = Random(5)
    tokens = [*"abcd" * 20, *"efghijklmnop"]
    rows = [
        (n % 2, random.sample(tokens, 3), random.sample(tokens, 3), random.random())
        for n in range(80)
    ]
    examples = create_literal_df(
        spark, rows, "label int, own array<string>, opposing array<string>, lead double"
    )
    full, divided = (
        dict(
            collect_sorted_rows(
                fit_logistic_regression(examples, ["lead"], 5.0, size).drop("uses")
            )
        )
        for size in (100, 9)
    )
    assert divided == pytest.approx(full, abs=1e-8)


@runs([win_prediction], "sf0.01", "sf0.1")
def test_win_prediction_on_held_out_battles(result, folders, tables):
    scored = result.to_pandas().sort_values("rec_id")
    later = true_sides(folders[tables]).query("eligible and side == 0 and ts >= @SPLIT")
    assert (scored.rec_id.tolist(), scored.label.tolist()) == (
        later.rec_id.tolist(),
        (later.win > 0).tolist(),
    )
    assert roc_auc(scored.probability, scored.label == 1) >= 0.56
    assert (
        -np.log(
            scored.probability.where(scored.label == 1, 1 - scored.probability)
        ).mean()
        <= 0.68
    )


def test_win_prediction_does_not_see_later_outcomes(spark, folders):
    battles = Dataset(spark, folders["sf0.001"]).clean_battles()
    is_later = col("ts") >= lit(LAST_TWO_WEEKS_START)
    outcomes = ("winner", "score0", "score1", "elixir0", "elixir1")
    altered = battles.withColumns(
        {name: when(is_later, 1 - col(name)).otherwise(col(name)) for name in outcomes}
    )
    scored = [
        predict_winners(each, SEASON, LAST_TWO_WEEKS_START).drop("label").toArrow()
        for each in (altered, battles)
    ]
    assert_same_rows(*scored)


@runs([player_churn], "sf0.01", "sf0.1")
def test_churn_on_the_held_out_fortnight(result, folders, tables):
    scored = result.to_pandas().set_index("utag")
    sides = true_sides(folders[tables])
    stayed = sides[
        sides.ts.between(SPLIT, SPLIT + pd.Timedelta(days=14), inclusive="left")
    ].utag
    assert scored.sides.to_dict() == Counter(sides[sides.ts < SPLIT].utag)
    assert (scored.churned != scored.index.isin(stayed)).all()
    assert roc_auc(scored.probability, scored.churned) >= 0.8


def test_churn_does_not_see_later_sides(spark, folders):
    sides = Dataset(spark, folders["sf0.001"]).sides()
    earlier = sides.where(col("ts") < lit(LAST_TWO_WEEKS_START))
    assert_same_rows(
        *(
            predict_churn(each, LAST_TWO_WEEKS_START).drop("churned").toArrow()
            for each in (earlier, sides)
        )
    )


@runs([deck_archetypes], "sf0.001", "sf0.1", "messy")
def test_archetypes_are_tight_and_described_exactly(result, folders, tables):
    decks = result.to_pandas()
    played = Counter(true_sides(folders[tables]).query("eligible").deck_id)
    assert sorted(zip(decks.deck_id, decks["count"], strict=True)) == sorted(
        played.items()
    )
    assert decks.archetype.between(0, 15).all()
    codes, held = multi_hot_encode(decks.deck_id)
    weights = decks["count"].to_numpy()
    nearest = np.full(len(decks), np.inf)
    for members in decks.groupby("archetype").indices.values():
        centre = np.average(held[members], axis=0, weights=weights[members])
        distances = ((held - centre) ** 2).sum(axis=1)
        nearest = np.minimum(nearest, distances)
        typical = sorted(
            (-share, code) for share, code in zip(centre, codes, strict=True) if share
        )[:8]
        assert set(decks.signature[members]) == {
            "".join(sorted(code for _, code in typical))
        }
        assert decks.distance[members].to_numpy() == pytest.approx(
            distances[members], abs=1e-9
        )
    from_single_centre = ((held - np.average(held, axis=0, weights=weights)) ** 2).sum(
        axis=1
    )
    assert weights @ decks.distance <= 0.7 * weights @ from_single_centre
    assert weights[decks.distance <= nearest + 1e-9].sum() >= 0.95 * weights.sum()


@runs([deck_recommendations], "sf0.001", "sf0.1", "messy")
def test_recommendations_are_complete_and_beat_popularity(result, folders, tables):
    sides = true_sides(folders[tables]).query("eligible")
    training = sides[sides.ts < SPLIT]
    tried = training.groupby("utag").deck_id.agg(set).to_dict()
    decks = (
        training.groupby("deck_id").utag.agg(["size", "nunique"]).query("nunique >= 10")
    )
    popular = decks.sort_values("size", ascending=False, kind="stable").index.tolist()

    offered = defaultdict(list)
    for utag, rank, deck_id, score in sorted(
        tuple(row.values()) for row in result.to_pylist()
    ):
        assert rank == len(offered[utag]) + 1
        assert rank == 1 or score <= offered[utag][-1][1]
        offered[utag].append((deck_id, score))
    assert offered.keys() <= tried.keys()
    for utag, played in tried.items():
        untried = set(popular) - played
        assert (
            len(untried & dict(offered[utag]).keys())
            == len(offered[utag])
            == min(5, len(untried))
        )

    if len(tried) >= 3000:
        later = (
            sides[(sides.ts >= SPLIT) & sides.utag.isin(tried)]
            .groupby("utag")
            .deck_id.agg(set)
        )
        hits = sum(
            not played.isdisjoint(dict(offered[utag])) for utag, played in later.items()
        )
        baseline = sum(
            not played.isdisjoint(
                islice((deck for deck in popular if deck not in tried[utag]), 5)
            )
            for utag, played in later.items()
        )
        assert hits > 1.2 * baseline


def test_even_a_players_least_used_deck_shapes_their_recommendations(spark):
    usual = [*"abcd" * 5]
    repertoires = {"fond of e": [*usual, "e"], "fond of f": [*usual, "f"]}
    repertoires |= {
        f"{decks}{number}": list(decks)
        for decks in ("abcd", "ex", "fy")
        for number in range(10)
    }
    played = [
        (utag, deck, at(0)) for utag, decks in repertoires.items() for deck in decks
    ]
    sides = create_literal_df(
        spark, played, "utag string, deck_id string, ts timestamp"
    )
    best = recommend_decks(sides, at(1), min_players=3, top_n=1).where(
        "utag LIKE 'fond%'"
    )
    assert collect_sorted_rows(best, "utag", "deck_id") == [
        ("fond of e", "x"),
        ("fond of f", "y"),
    ]


def test_decks_are_related_however_far_apart_in_a_repertoire(either):
    collection = [f"deck{number:02}" for number in range(40)]
    repertoires = {"newcomer": collection[:1], "loner": ["homemade"]}
    repertoires |= {f"collector{number}": collection for number in range(10)}
    repertoires |= {f"follower{number}": ["popular"] for number in range(50)}
    played = [
        (utag, deck, at(0)) for utag, decks in repertoires.items() for deck in decks
    ]
    sides = create_literal_df(
        either, played, "utag string, deck_id string, ts timestamp"
    )
    best = stage(recommend_decks(sides, at(1), min_players=3, top_n=39))
    assert collect_sorted_rows(best.where("utag = 'newcomer'"), "deck_id") == [
        (deck,) for deck in collection[1:]
    ]
    assert collect_sorted_rows(
        best.where("utag = 'loner' AND rank = 1"), "deck_id"
    ) == [("popular",)]


def test_offers_equal_scoring_every_deck_though_most_blocks_are_skipped(
    large, monkeypatch
):
    """Decks differ widely in length and some are alike. One player has no taste, and one has tried all but two."""
    random = np.random.default_rng(1)
    score_wave = offers._score_wave
    visits = []

    def watched(seekers, count, blocked, wave, top_n):
        visits.append(count * len(wave))
        return score_wave(seekers, count, blocked, wave, top_n)

    monkeypatch.setattr(offers, "_score_wave", watched)
    monkeypatch.setattr(offers, "_PLAYERS_PER_BLOCK", 30)
    traits = random.choice(
        random.normal(size=(300, 4)) * random.lognormal(size=(300, 1)), 500
    ).astype(np.float32)
    tastes = (
        random.normal(size=(100, 4)).astype(np.float32) * (np.arange(100) > 0)[:, None]
    )
    tried = [
        random.permutation(500)[: 498 if player == 1 else 40].tolist()
        for player in range(100)
    ]
    expected = [
        (f"#{player:02}", rank, str(place), scores[place])
        for player, scores in enumerate((tastes.astype(float) @ traits.T).round(6))
        for rank, place in enumerate(
            [at for at in np.argsort(-scores, stable=True) if at not in tried[player]][
                :3
            ],
            1,
        )
    ]
    players = zip(
        (f"#{player:02}" for player in range(100)), tastes.tolist(), tried, strict=True
    )
    players = create_literal_df(
        large, players, "utag string, taste array<float>, tried array<bigint>"
    )
    decks = create_literal_df(
        large, enumerate(traits.tolist()), "place bigint, traits array<float>"
    )
    assert (
        collect_sorted_rows(
            offers.find_top_offers(
                players, decks.selectExpr("*", "string(place) AS deck_id"), 3, 34
            )
        )
        == expected
    )
    assert sum(visits) < 0.3 * 100 * 15


@runs([meta_equilibrium], "sf0.1", "messy")
def test_no_proven_deck_beats_the_mix(result, folders, tables):
    decks = result.to_pandas().set_index("deck_id")
    proven = (
        run_sql(load_sql("played_decks"), folders[tables])
        .to_pandas()
        .query("supported")
        .set_index("deck_id")
    )
    assert decks.played_share.to_dict() == pytest.approx(
        (proven["count"] / proven["count"].sum()).to_dict()
    )
    met = (
        run_sql(load_sql("deck_matchups"), folders[tables])
        .to_pandas()
        .eval("payoff = (win + 1) / (count + 2)")
    )
    payoffs = met.pivot(index="deck_id", columns="against", values="payoff").reindex(
        decks.index, columns=decks.index
    )
    assert decks.mix_share.min() >= 0 and decks.mix_share.sum() == pytest.approx(1)
    assert decks.ratio_against_mix.to_numpy() == pytest.approx(
        payoffs.fillna(0.5) @ decks.mix_share
    )
    assert decks.ratio_against_mix.max() <= 0.501


def cycle_of_decks(spark):
    """Rock leads scissors by twice as much as the other two winners lead, so paper makes up half the mix."""
    records = [
        ("rock", "scissors", 8),
        ("scissors", "paper", 6),
        ("paper", "rock", 6),
        ("rock", "weak", 8),
    ]
    played = [
        side
        for winner, loser, wins in records
        for n in range(8)
        for side in (
            (winner, loser, "#A", int(n < wins)),
            (loser, winner, "#B", int(n >= wins)),
        )
    ]
    return create_literal_df(
        spark, played, "deck_id string, opposing_deck_id string, utag string, win int"
    )


def test_a_cycle_of_decks_is_mixed_by_its_leads(spark):
    mix = find_equilibrium(
        cycle_of_decks(spark), replace(SEASON, min_count=1, min_players=1)
    )
    expected = {"paper": 0.5, "rock": 0.25, "scissors": 0.25, "weak": 0}
    assert dict(collect_sorted_rows(mix, "deck_id", "mix_share")) == pytest.approx(
        expected, abs=0.01
    )


def test_a_game_of_over_a_thousand_decks_with_one_that_has_met_them_all(large):
    random = np.random.default_rng(0)
    names = [f"{number:04}" for number in range(1100)]
    strengths = random.normal(0, 0.1, 1100)
    have_met = random.random((1100, 1100)) < 0.02
    have_met[0] = True
    one_way = np.triu(
        have_met
        * (strengths[:, None] - strengths + random.normal(0, 0.1, have_met.shape)),
        1,
    )
    leads = (one_way - one_way.T).clip(-0.49, 0.49)
    rows = [
        (names[one], names[other], leads[one, other])
        for one, other in np.argwhere(leads)
    ]
    large.conf.set(EDGES_PER_SHARD_KEY, "100")
    decks = create_literal_df(large, zip(names), "deck_id string")
    solved = solve_game(
        decks,
        create_literal_df(large, rows, "deck_id string, against string, lead double"),
        0.001,
    )
    _, shares, reported = zip(*collect_sorted_rows(solved), strict=True)
    assert min(shares) >= 0 and sum(shares) == pytest.approx(1)
    assert (
        leads @ shares == pytest.approx(reported, abs=1e-9)
        and 0.5 + max(reported) <= 0.501
    )


def test_embeddings_find_cards_that_take_turns(spark):
    """In each of three styles, every deck position is filled by one of two cards."""
    random = Random(3)
    twins = {
        style: [(f"{style}{slot}", f"{style.upper()}{slot}") for slot in range(8)]
        for style in "abc"
    }
    decks = [
        "".join(sorted(random.choice(pair) for pair in twins[style]))
        for style in "abc" * 200
    ]
    sides = create_literal_df(
        spark,
        [(deck, f"#{n}") for n, deck in enumerate(decks)],
        "deck_id string, utag string",
    )
    codes = [code for pairs in twins.values() for pair in pairs for code in pair]
    cards = make_input_df(
        spark,
        "cards",
        [{"code": code, "name": code, "kind": "troop"} for code in [*codes, "zz"]],
    )
    best = find_substitutes(sides, cards).where("rank = 1")
    assert collect_sorted_rows(best, "code", "substitute", "size(vector)") == sorted(
        (code, code.swapcase(), 16) for code in codes
    )


def test_planted_bots_and_throwers_are_flagged_and_no_one_else(spark):
    random = Random(4)

    def someone(utag=None, **fields):
        return player(
            utag or f"#{random.randrange(80)}",
            **{"elixir": random.uniform(0, 8), **fields},
        )

    def any_time():
        return random.randrange(30 * DAY)

    sightings = [
        battle(any_time(), someone(), someone(), winner=random.randrange(2))
        for _ in range(1500)
    ]
    for number in range(40):
        sightings += [
            battle(600 * number, someone("#timer"), someone()),
            battle(any_time(), someone("#idle", touch=0), someone()),
            battle(any_time(), someone("#wasteful", elixir=60.0 + number), someone()),
            battle(any_time(), someone("#thrower"), someone("#catcher"), winner=0),
            battle(
                any_time(),
                someone("#1"),
                someone("#trainer"),
                game="practice",
                winner=0,
            ),
        ]
    sides = make_sides_df(spark, sightings)
    flagged = score_accounts(sides).where("flagged")
    signals = dict(collect_sorted_rows(flagged, "utag", "main_signal"))
    assert signals.pop("#thrower") in ("thrown_share", "top_opponent_share")
    assert signals == {
        "#timer": "steady_share",
        "#idle": "idle_share",
        "#wasteful": "mean_elixir",
        "#catcher": "top_opponent_share",
    }
    assert exclude_account_battles(sides, flagged).count() == 2 * (1500 + 40)


@runs([suspicious_accounts], "sf0.01", "messy")
def test_every_account_is_scored(result, folders, tables):
    assert sorted(result["utag"].to_pylist()) == sorted(
        set(true_sides(folders[tables]).utag)
    )
    assert np.isfinite(result["score"].to_numpy()).all()


def test_thrown_games_do_not_reach_the_fair_play_leaderboard(spark):
    """Deck A wins 50 of 80 honest battles. Forty thrown ones would put deck B ahead."""
    honest = [
        battle(60 * n, player(f"a{n}"), player(f"b{n}", DECK_B), winner=int(n < 50))
        for n in range(80)
    ]
    thrown = [
        battle(60 * n * n, player("#thrower"), player("#catcher", DECK_B), winner=0)
        for n in range(40)
    ]
    ranked = rank_fair_play(
        make_sides_df(spark, honest + thrown), replace(SEASON, sizes=(8,))
    )
    assert collect_sorted_rows(ranked, "rank", "id", "count", "win") == [
        (1, DECK_A, 80, 50),
        (2, DECK_B, 80, 30),
    ]


@runs([cheater_prediction], "sf0.1")
def test_cheaters_are_told_apart_among_accounts_first_judged_later(result):
    unseen = result.to_pandas().query("known_verdict.isna() and later_verdict.notna()")
    assert roc_auc(unseen.probability, unseen.later_verdict != "fair") >= 0.8


def test_cheater_prediction_does_not_see_later_verdicts(spark):
    judged = [
        ("#A", 0, "fair"),
        ("#B", 0, "unclear"),
        ("#B", 9, "BOT"),
        (None, 0, "bot"),
    ]
    reviews = [
        {
            "review_id": number,
            "utag": utag,
            "reviewed_at": at(seconds),
            "verdict": verdict,
        }
        for number, (utag, seconds, verdict) in enumerate(judged)
    ]
    predicted = predict_cheaters(
        make_sides_df(spark, [battle()]),
        make_input_df(spark, "account_reviews", reviews),
        at(9),
    )
    columns = "utag", "known_verdict", "later_verdict", "probability"
    assert collect_sorted_rows(predicted, *columns) == [
        ("#A", "fair", None, None),
        ("#B", None, "bot", None),
    ]
