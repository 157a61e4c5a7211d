"""Alternative deck and subset rankings: by segment, by period, by confidence bound, and as closed itemsets."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, desc, explode, lit

from ladderlens.functions.rates import wilson_interval
from ladderlens.functions.times import utc_month, utc_week
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.ranking import leaderboard_order, top_n_per_group
from ladderlens.operators.subsets import held_subsets, leave_one_out
from ladderlens.operators.support import count_players, find_supported_subsets
from ladderlens.operators.totals import find_supported_decks, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import DECK_SIZE, SEASON, Settings
from ladderlens.storage.scratch import stage

_SEGMENTS_SQL = """
    explode(map('game', coalesce(game, 'unknown'), 'mode', coalesce(mode, 'unknown'), 'league', string(league)))
    AS (dimension, segment)
"""


def best_decks_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank full decks separately for each game, mode and league."""
    return rank_by_segment(Dataset(spark, data_dir).eligible_sides(), SEASON)


def rank_by_segment(sides: DataFrame, settings: Settings, top_n: int = 20) -> DataFrame:
    """Return the top decks per segment, among those that meet the support thresholds within that segment."""
    segment_keys = ["dimension", "segment"]
    decks = find_supported_decks(
        sides.selectExpr("deck_id", "utag", "win", _SEGMENTS_SQL),
        settings,
        segment_keys,
    )
    top_decks = top_n_per_group(
        decks, segment_keys, leaderboard_order("deck_id"), top_n
    )
    return top_decks.select(*segment_keys, "rank", "deck_id", "count", "win", "players")


def best_subsets_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank decks and card subsets for every week and every month."""
    return rank_by_period(Dataset(spark, data_dir).eligible_sides(), SEASON)


def rank_by_period(sides: DataFrame, settings: Settings, top_n: int = 100) -> DataFrame:
    """Return the top subsets per UTC period and size. Exact player counts are computed only for these subsets."""
    period_keys = ["grain", "period_start"]
    periods = explode(
        create_map(lit("week"), utc_week("ts"), lit("month"), utc_month("ts"))
    ).alias(*period_keys)
    plays = stage(
        aggregate_sides(
            sides.select("deck_id", "utag", "win", periods),
            [*period_keys, "deck_id", "utag"],
        )
    )
    supported = find_supported_subsets(
        plays, replace(settings, player_cap=None), period_keys
    )
    top_subsets = stage(
        top_n_per_group(supported, [*period_keys, "k"], leaderboard_order("id"), top_n)
    )
    with_player_counts = top_subsets.join(
        count_players(plays, top_subsets, settings.sizes, supported, period_keys),
        [*period_keys, "id"],
    )
    return with_player_counts.select(
        *period_keys, "k", "rank", "id", "count", "win", "players"
    )


def confident_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank subsets by the lower confidence bound of their win ratio, to penalize small samples."""
    return rank_by_confidence(
        find_supported_subsets(Dataset(spark, data_dir).plays(), SEASON)
    )


def rank_by_confidence(subsets: DataFrame, top_n: int = 1000) -> DataFrame:
    """Return the top subsets per size by Wilson lower bound, with their leaderboard rank as ``plain_rank``."""
    valid_subsets = subsets.filter("win BETWEEN 0 AND count").select(
        "k", "id", "count", "win"
    )
    lower, upper = wilson_interval("win", "count")
    ranked = (
        prepare_ordered_scan(valid_subsets, ["k"], leaderboard_order("id"))
        .scan(plain_rank=running_row_number())
        .rows
    )
    with_bounds = ranked.withColumns({"lower": lower, "upper": upper})
    top_subsets = top_n_per_group(
        with_bounds, ["k"], [desc("lower"), desc("count"), "id"], top_n
    )
    return top_subsets.selectExpr(
        "k",
        "rank",
        "id",
        "count",
        "win",
        "lower",
        "upper",
        "int(plain_rank) AS plain_rank",
    )


def closed_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closed frequent card sets, so that a deck is not listed again for each of its subsets."""
    return find_closed_itemsets(Dataset(spark, data_dir).plays(), SEASON)


def find_closed_itemsets(plays: DataFrame, settings: Settings) -> DataFrame:
    """Return the supported itemsets of any size that have no superset with the same count.

    If all sides containing an itemset share another card, adding that card gives a superset with the same
    sides, which is also supported. It is therefore enough to compare each supported itemset with its
    subsets that are one card smaller.
    """
    all_sizes_settings = replace(
        settings, sizes=tuple(range(1, DECK_SIZE + 1)), player_cap=None
    )
    itemsets = stage(
        find_supported_subsets(plays, all_sizes_settings, expand=held_subsets)
    )
    superset_counts = leave_one_out(itemsets.filter("k > 1"), "id").selectExpr(
        "rest AS id", "count"
    )
    return itemsets.join(superset_counts, ["id", "count"], "anti").select(
        "k", "id", "count", "win", "decks"
    )
