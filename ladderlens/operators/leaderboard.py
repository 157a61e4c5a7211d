"""Aggregate sides into statistics and rankings for decks and card subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from ladderlens.functions.rates import truncated_percent
from ladderlens.operators.breakdowns import with_breakdowns
from ladderlens.operators.dedup import clean_sightings
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ranking import leaderboard_order, top_n_per_group
from ladderlens.operators.sides import to_eligible_sides
from ladderlens.operators.support import count_players, find_supported_subsets
from ladderlens.operators.totals import SUBSET_MEASURES, aggregate_sides
from ladderlens.settings import DECK_SIZE, Settings
from ladderlens.storage.scratch import stage

METRIC_COLUMNS = (
    "count",
    "winrate",
    "nbplayers",
    "win",
    "strength",
    "league",
    "ctrophy",
)


def build_leaderboard(battles: DataFrame, settings: Settings) -> DataFrame:
    """Clean a table of sightings and rank its decks and card subsets by win rate; see `rank_battles`."""
    return rank_battles(clean_sightings(battles, settings), settings)


def rank_battles(clean_battles: DataFrame, settings: Settings) -> DataFrame:
    """Rank the decks and card subsets of the battles marked ``eligible``.

    Returns the columns of `compute_subset_statistics` with a ``rank`` from 1 to ``top_n`` per size ``k``.
    """
    plays = _stage_plays(to_eligible_sides(clean_battles, settings))
    supported = find_supported_subsets(plays.drop("won"), settings)
    top_subsets = _with_exact_player_counts(
        top_n_per_size(supported, settings), supported, plays, settings
    )
    # At most top_n rows, which bounds the broadcast size.
    top_deck_ids = (
        _filter_full_decks(supported)
        .orderBy(*leaderboard_order("deck_id"))
        .limit(settings.top_n)
        .select("deck_id")
    )
    ranked = with_breakdowns(
        with_rates(top_subsets), plays.join(broadcast(top_deck_ids), "deck_id", "semi")
    )
    return ranked.select("k", "rank", "id", "evos", "towers", *METRIC_COLUMNS)


def compute_subset_statistics(sides: DataFrame, settings: Settings) -> DataFrame:
    """Compute statistics for every deck and card subset that meets the minimum support.

    ``count`` is its appearances, ``win`` its wins and ``winrate`` the truncated win percentage;
    ``nbplayers`` is its distinct player count, up to the cap; ``strength`` is the mean advantage of its sides;
    ``league`` and ``ctrophy`` are their highest league and season trophies; and ``evos`` and ``towers``
    are the breakdowns of a full deck.
    """
    plays = _stage_plays(sides)
    supported = find_supported_subsets(plays.drop("won"), settings)
    stats = with_rates(_with_exact_player_counts(supported, supported, plays, settings))
    supported_plays = join_lookup(
        plays, _filter_full_decks(supported).select("deck_id"), ["deck_id"], "semi"
    )
    return with_breakdowns(stats, supported_plays).select(
        "k", "id", "evos", "towers", *METRIC_COLUMNS
    )


def rank_subsets(plays: DataFrame, settings: Settings) -> DataFrame:
    """Build the leaderboard without breakdowns from staged totals per deck and player."""
    supported = find_supported_subsets(plays, settings)
    top_subsets = _with_exact_player_counts(
        top_n_per_size(supported, settings), supported, plays, settings
    )
    return with_rates(top_subsets).select("k", "rank", "id", *METRIC_COLUMNS)


def top_n_per_size(subsets: DataFrame, settings: Settings) -> DataFrame:
    """Return the first ``top_n`` subsets of each size in leaderboard order, with their ``rank``."""
    return top_n_per_group(subsets, ["k"], leaderboard_order("id"), settings.top_n)


def with_rates(subsets: DataFrame) -> DataFrame:
    """Derive the reported ``winrate`` and ``strength`` from subset totals."""
    return subsets.withColumns(
        {
            "winrate": truncated_percent("win", "count"),
            "strength": expr("advantage_sum / count"),
        }
    )


def _stage_plays(sides: DataFrame) -> DataFrame:
    return stage(
        aggregate_sides(
            sides, ["deck_id", "utag", "evo", "tower"], [*SUBSET_MEASURES, "won"]
        )
    )


def _filter_full_decks(subsets: DataFrame) -> DataFrame:
    return subsets.filter(f"k = {DECK_SIZE}").withColumnRenamed("id", "deck_id")


def _with_exact_player_counts(
    subsets: DataFrame, supported: DataFrame, plays: DataFrame, settings: Settings
) -> DataFrame:
    """Compute exact distinct player counts if no cap is set. This is expensive, so it only covers reported subsets."""
    if settings.player_cap is not None:
        return subsets
    subsets = stage(subsets.drop("nbplayers"))
    player_counts = count_players(plays, subsets, settings.sizes, supported)
    return subsets.join(player_counts.withColumnRenamed("players", "nbplayers"), "id")
