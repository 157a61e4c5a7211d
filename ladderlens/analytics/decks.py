"""Deck-level analytics: loadouts, matchups, single-card swaps and skill-adjusted performance."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode

from ladderlens.functions.codes import distinct_codes, set_id
from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.rates import exact_ratio_sort_keys, rounded_percent
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ranking import top_n_per_group
from ladderlens.operators.subsets import held_subsets, leave_one_out
from ladderlens.operators.support import find_supported_subsets
from ladderlens.operators.totals import (
    is_supported_sql,
    aggregate_plays_by_deck,
    roll_up,
    find_supported_decks,
    aggregate_sides,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.storage.scratch import stage

_CORE_SIZE = 4


def deck_loadouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each supported deck by loadout (its combination of evolutions and tower)."""
    return compare_loadouts(Dataset(spark, data_dir).eligible_sides(), SEASON)


def compare_loadouts(sides: DataFrame, settings: Settings) -> DataFrame:
    """Return each loadout's side count, wins, rounded win rate and ``share`` of its deck's sides."""
    loadout_keys = ["deck_id", "evo_id", "tower_id"]
    sides_with_ids = sides.withColumns(
        {"evo_id": set_id("evo"), "tower_id": set_id("tower")}
    )
    plays = stage(
        aggregate_sides(sides_with_ids, [*loadout_keys, "utag"], ["count", "won"])
    )
    decks = aggregate_plays_by_deck(roll_up(plays, ["deck_id", "utag"])).filter(
        is_supported_sql(settings)
    )
    return join_lookup(
        roll_up(plays, loadout_keys),
        decks.selectExpr("deck_id", "count AS sides"),
        ["deck_id"],
    ).select(
        *loadout_keys,
        "count",
        col("won").alias("win"),
        rounded_percent("won", "count").alias("winrate"),
        *aliased_exprs(share="count / sides"),
    )


def deck_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head results between supported decks."""
    return build_deck_matchup_matrix(Dataset(spark, data_dir).eligible_sides(), SEASON)


def build_deck_matchup_matrix(sides: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate totals per ordered pair of supported decks that played each other, including mirror matches."""
    matchups = stage(
        sides.selectExpr(
            "deck_id", "opposing_deck_id AS against", "utag", "win", "advantage"
        )
    )
    supported_decks = stage(find_supported_decks(matchups, settings).select("deck_id"))
    for join_key in ("deck_id", "against"):
        matchups = join_lookup(
            matchups, supported_decks.toDF(join_key), [join_key], "semi"
        )
    pairs = aggregate_sides(
        matchups, ["deck_id", "against"], ["count", "win", "advantage_sum"]
    )
    return pairs.selectExpr(
        "deck_id",
        "against",
        "count",
        "win",
        "win / count AS win_ratio",
        "advantage_sum",
    )


def core_weaknesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each supported four-card core, return the opposing cards against which it has the lowest win ratio."""
    return find_worst_card_matchups(Dataset(spark, data_dir).eligible_sides(), SEASON)


def find_worst_card_matchups(
    sides: DataFrame, settings: Settings, top_n: int = 3
) -> DataFrame:
    """Return each core's ``top_n`` worst matchups among the cards it faced at least ``min_count`` times."""
    sides = stage(sides.select("deck_id", "opposing_deck_id", "utag", "win"))
    core_settings = replace(settings, sizes=(_CORE_SIZE,), player_cap=None)
    cores = find_supported_subsets(
        stage(aggregate_sides(sides, ["deck_id", "utag"])),
        core_settings,
        expand=held_subsets,
    )
    deck_vs_card = aggregate_sides(
        sides.withColumn("against", explode(distinct_codes("opposing_deck_id"))),
        ["deck_id", "against"],
    )
    # Collect matchups into an array (at most one entry per card in the game) so that each deck is exploded
    # into subsets once, rather than once per opposing card.
    matchups_by_deck = deck_vs_card.groupBy("deck_id").agg(
        *aliased_exprs(record="collect_list(struct(against, count, win))")
    )
    overall_ratios = cores.selectExpr("id", "win / count AS overall_ratio")
    deck_cores = join_lookup(
        held_subsets(matchups_by_deck, "deck_id", core_settings.sizes),
        overall_ratios,
        ["id"],
    )
    core_matchups = deck_cores.selectExpr("id", "overall_ratio", "inline(record)")
    matchup_totals = roll_up(
        core_matchups,
        ["id", "against"],
        *aliased_exprs(overall_ratio="max(overall_ratio)"),
    )
    worst_first = [*exact_ratio_sort_keys(), desc("count"), "against"]
    worst_matchups = top_n_per_group(
        matchup_totals.filter(f"count >= {settings.min_count}"),
        ["id"],
        worst_first,
        top_n,
    )
    return worst_matchups.select(
        "id", "rank", "against", "count", "win", "overall_ratio"
    )


def deck_card_swaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-card swaps that improve a played deck's win ratio, each with its z-score."""
    return find_improving_swaps(Dataset(spark, data_dir).eligible_sides())


def find_improving_swaps(sides: DataFrame, min_count: int = 20) -> DataFrame:
    """Return pairs of decks that differ by one card, worse deck first, with the two-proportion ``z`` score.

    Decks are self-joined on their seven shared cards. Each join key matches at most one deck per card in the
    game, so the fan-out is bounded regardless of log size.
    """
    totals = aggregate_sides(sides, ["deck_id"], ["count", "won"]).filter(
        f"count >= {min_count}"
    )
    variants = leave_one_out(
        stage(totals.filter(set_id("deck_id") == col("deck_id"))), "deck_id"
    )
    worse = variants.selectExpr(
        "rest", "deck_id", "card AS card_out", "count", "won AS win"
    )
    better = variants.selectExpr(
        "rest",
        "deck_id AS better_id",
        "card AS card_in",
        "count AS better_count",
        "won AS better_win",
    )
    pooled_ratio = "(win + better_win) / (count + better_count)"
    standard_error = (
        f"sqrt({pooled_ratio} * (1 - {pooled_ratio}) * (1 / count + 1 / better_count))"
    )
    return (
        worse.join(better, "rest")
        .filter(
            "cast(better_win AS decimal(19)) * count > cast(win AS decimal(19)) * better_count"
        )
        .select(
            "deck_id",
            "better_id",
            "card_out",
            "card_in",
            "count",
            "win",
            "better_count",
            "better_win",
        )
        .selectExpr(
            "*", f"(better_win / better_count - win / count) / {standard_error} AS z"
        )
    )


def skill_adjusted_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust deck performance for player skill, using each player's results with other decks as the baseline."""
    return adjust_for_skill(Dataset(spark, data_dir).plays(), SEASON)


def adjust_for_skill(plays: DataFrame, settings: Settings) -> DataFrame:
    """Compute each supported deck's ``performance``: its wins divided by its players' ``expected_wins``.

    A player's expected win ratio is their win ratio with other decks, with Laplace smoothing (one win, one loss).
    """
    player_totals = roll_up(plays, ["utag"]).selectExpr(
        "utag", "count AS career_count", "win AS career_win"
    )
    decks = roll_up(
        join_lookup(plays, player_totals, ["utag"]),
        ["deck_id"],
        *aliased_exprs(
            players="count(*)",
            expected_wins="sum((career_win - win + 1) / (career_count - count + 2) * count)",
            top_player_sides="max(count)",
        ),
    )
    return (
        decks.filter(is_supported_sql(settings))
        .selectExpr("*", "try_divide(win, expected_wins) AS performance")
        .selectExpr("*", "top_player_sides / count AS top_player_share")
        .drop("top_player_sides")
    )
