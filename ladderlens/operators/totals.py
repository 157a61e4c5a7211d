"""Per-deck totals. The measures can be re-aggregated, so jobs aggregate by deck before exploding into subsets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from ladderlens.functions.columns import aliased_exprs
from ladderlens.settings import Settings
from ladderlens.storage.scratch import stage_with_metrics

# Measure name -> (aggregate expression over sides, function that merges partial aggregates).
_MEASURES = {
    "count": ("count(*)", "sum"),
    "win": ("sum(win)", "sum"),
    "won": ("count_if(win > 0)", "sum"),
    "advantage_sum": ("sum(advantage)", "sum"),
    "league": ("max(league)", "max"),
    "ctrophy": ("max(ctrophies)", "max"),
}
SUBSET_MEASURES = ("count", "win", "advantage_sum", "league", "ctrophy")


def aggregate_sides(
    sides: DataFrame, keys: Sequence[str], measures: Sequence[str] = ("count", "win")
) -> DataFrame:
    """Group sides by ``keys`` and compute the requested measures.

    ``count`` is the row count, ``win`` the sum of win values, ``won`` the number of rows with a positive
    win, ``advantage_sum`` the sum of advantages, and ``league`` and ``ctrophy`` are maximums.
    """
    return sides.groupBy(*keys).agg(
        *aliased_exprs(**{name: _MEASURES[name][0] for name in measures})
    )


def roll_up(totals: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    """Re-aggregate the output of `aggregate_sides` by ``keys``, merging whichever measures are present."""
    measures = [
        name for name in totals.columns if name in _MEASURES and name not in keys
    ]
    return totals.groupBy(*keys).agg(
        *aliased_exprs(**{name: f"{_MEASURES[name][1]}({name})" for name in measures}),
        *extra_aggs,
    )


def deck_totals(sides: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each deck's ``count``, ``win`` and exact distinct ``players``, grouped by ``by``.

    Pre-aggregating by (deck, player) avoids skew by distributing a popular deck across all tasks.
    """
    return aggregate_plays_by_deck(aggregate_sides(sides, [*by, "deck_id", "utag"]), by)


def aggregate_plays_by_deck(plays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `deck_totals` from ``plays``, which must have exactly one row per ``by`` group, deck and player."""
    return roll_up(plays, [*by, "deck_id"], *aliased_exprs(players="count(*)"))


def stage_totals(totals: DataFrame) -> tuple[DataFrame, int]:
    """Stage the output of `aggregate_sides` and return it with the total number of sides."""
    staged, metrics = stage_with_metrics(totals, sides="coalesce(sum(count), 0)")
    return staged, metrics["sides"]


def is_supported_sql(settings: Settings, players_col: str = "players") -> str:
    """Build a SQL predicate for the minimum appearance and player counts required for ranking."""
    return (
        f"(count >= {settings.min_count} AND {players_col} >= {settings.min_players})"
    )


def find_supported_decks(
    sides: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `deck_totals` rows that meet the support thresholds."""
    return deck_totals(sides, by).filter(is_supported_sql(settings))
