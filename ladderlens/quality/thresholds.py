"""Analyze the trade-off between sample size and match fairness in the eligibility thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count_if,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.eligibility import (
    both_active,
    both_reached_league,
    has_complete_decks,
    is_balanced,
    strength_gap,
)
from ladderlens.operators.ordered import prepare_ordered_scan, running_sum
from ladderlens.operators.ranking import leaderboard_sort_key
from ladderlens.operators.sides import to_sides
from ladderlens.operators.totals import (
    is_supported_sql,
    aggregate_plays_by_deck,
    roll_up,
    stage_totals,
    aggregate_sides,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.sources.tables import create_literal_df

# Deck strength is the mean of eight integer card levels, so it is a multiple of 1/8.
_STRENGTH_STEP = 0.125


def strength_gap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stronger side's win ratio by strength gap."""
    return favourite_wins_by_gap(Dataset(spark, data_dir).clean_battles(), SEASON)


def favourite_wins_by_gap(battles: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the favourite's results by strength gap, over battles that pass all other eligibility filters.

    The favourite is the stronger side, or side 0 at equal strength. ``covered_share`` is the cumulative
    fraction of these battles that a threshold at this gap would retain.
    """
    eligible = battles.filter(
        has_complete_decks()
        & both_active()
        & both_reached_league(settings.min_best_league)
    )
    gap = strength_gap()
    binned = eligible.filter(gap < float("inf")).withColumn(
        "gap", gap - gap % _STRENGTH_STEP
    )
    favourites = to_sides(binned, settings).filter(
        "advantage > 0 OR (advantage = 0 AND side = 0)"
    )
    gap_totals, total_count = stage_totals(aggregate_sides(favourites, ["gap"]))
    cumulative = prepare_ordered_scan(gap_totals, [], ["gap"]).scan(
        covered=running_sum("count")
    )
    return cumulative.rows.selectExpr(
        "gap",
        "count AS battles",
        "win AS favourite_wins",
        "win / count AS win_ratio",
        f"try_divide(covered, {total_count}) AS covered_share",
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size and top-ranked deck for each point in a grid of thresholds."""
    return sweep_thresholds(
        Dataset(spark, data_dir).clean_battles(),
        SEASON,
        (0.25, 0.5, 0.75, 1.5),
        (0, 6, 8),
    )


def sweep_thresholds(
    battles: DataFrame,
    settings: Settings,
    max_gaps: Sequence[float],
    min_leagues: Sequence[int],
) -> DataFrame:
    """Return one row per threshold pair, computed in a single pass over the battles.

    Sides are pre-aggregated by the strictest thresholds they satisfy, so only the aggregates are
    exploded across the looser thresholds.
    """
    grid_keys = ["max_gap", "min_league"]
    binned = battles.filter(has_complete_decks() & both_active()).withColumns(
        {
            "tightest_gap": coalesce(
                *(when(is_balanced(gap), gap) for gap in sorted(max_gaps))
            ),
            "tightest_league": coalesce(
                *(
                    when(both_reached_league(league), league)
                    for league in sorted(min_leagues, reverse=True)
                )
            ),
        }
    )
    plays = (
        aggregate_sides(
            to_sides(binned, settings),
            ["tightest_gap", "tightest_league", "deck_id", "utag"],
        )
        .withColumn("max_gap", explode(lit([float(gap) for gap in max_gaps])))
        .withColumn("min_league", explode(lit(list(min_leagues))))
        .filter("tightest_gap <= max_gap AND tightest_league >= min_league")
    )
    is_supported = expr(is_supported_sql(settings))
    grid_stats = (
        aggregate_plays_by_deck(
            roll_up(plays, [*grid_keys, "deck_id", "utag"]), grid_keys
        )
        .groupBy(*grid_keys)
        .agg(
            *aliased_exprs(battles="sum(count) div 2", decks="count(*)"),
            count_if(is_supported).alias("supported"),
            min_by(
                struct("deck_id", "count", "win"),
                when(is_supported, leaderboard_sort_key("deck_id")),
            ).alias("best"),
        )
    )
    grid = create_literal_df(
        battles.sparkSession,
        product(max_gaps, min_leagues),
        "max_gap double, min_league int",
    )
    return (
        grid.join(grid_stats, grid_keys, "left")
        .fillna(0)
        .selectExpr(
            "*",
            "best.deck_id AS best_deck",
            "best.count AS best_count",
            "best.win AS best_win",
        )
        .drop("best")
    )
