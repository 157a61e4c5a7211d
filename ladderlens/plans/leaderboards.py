"""Queries that build variants of the deck and card subset leaderboard."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from ladderlens.jobs.publish import publish_leaderboard
from ladderlens.operators.leaderboard import (
    build_leaderboard,
    rank_subsets,
    compute_subset_statistics,
)
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.ranking import leaderboard_order, top_n_per_group
from ladderlens.operators.totals import SUBSET_MEASURES
from ladderlens.plans.dataset import Dataset
from ladderlens.plans.subsets import min_support
from ladderlens.settings import SEASON, Settings
from ladderlens.sources.report import (
    serialize_breakdowns,
    entry_json,
    load_report,
    save_report,
)
from ladderlens.storage.scratch import new_scratch_path

# Relaxed thresholds for the first weeks of a season, when sample sizes are still small.
EARLY_SEASON = Settings(
    as_of=datetime(2024, 10, 23, tzinfo=UTC),
    weeks=4,
    near_gap_seconds=15,
    max_strength_gap=1.0,
    min_best_league=5,
    winner_is_index=True,
    sizes=(5, 8),
    min_count=20,
    min_players=5,
    player_cap=None,
    top_n=500,
)


def subset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute full statistics for every deck and card subset that meets the support thresholds."""
    return serialize_breakdowns(
        compute_subset_statistics(Dataset(spark, data_dir).eligible_sides(), SEASON)
    )


def stats_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each supported subset's statistics as a JSON report entry."""
    stats = compute_subset_statistics(Dataset(spark, data_dir).eligible_sides(), SEASON)
    return stats.select("k", "id", entry_json().alias("entry"))


def order_by_winrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all supported subsets globally, across sizes."""
    subsets = min_support(spark, data_dir).drop("nbplayers")
    return (
        prepare_ordered_scan(subsets, [], leaderboard_order("id"))
        .scan(place=running_row_number())
        .rows
    )


def top_per_size(
    spark: SparkSession, data_dir: str, top_n: int = SEASON.top_n
) -> DataFrame:
    """Return the top ``top_n`` supported subsets of each size (100,000 by default)."""
    return top_n_per_group(
        min_support(spark, data_dir).drop("nbplayers"),
        ["k"],
        leaderboard_order("id"),
        top_n,
    )


def best_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank decks and card subsets by win rate and write the leaderboard as a table."""
    battles_path = Dataset(spark, data_dir).path("battles")
    return serialize_breakdowns(
        publish_leaderboard(
            spark, battles_path, new_scratch_path(spark, "leaderboard"), SEASON
        )
    )


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the leaderboard of the battles table as a single JSON report and read its entries back."""
    path = f"{new_scratch_path(spark, 'report')}.json"
    save_report(
        build_leaderboard(Dataset(spark, data_dir).table("battles"), SEASON),
        path,
        SEASON.sizes,
    )
    return serialize_breakdowns(load_report(spark, path, SEASON.sizes))


def best_small_subsets(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (1, 2, 3, 5)
) -> DataFrame:
    """Build the leaderboard for the subset sizes excluded from the default run: 1, 2, 3 and 5 cards."""
    return rank_subsets(
        Dataset(spark, data_dir).plays(SUBSET_MEASURES), replace(SEASON, sizes=sizes)
    )


def best_decks_tuned(
    spark: SparkSession, data_dir: str, settings: Settings = EARLY_SEASON
) -> DataFrame:
    """Build the leaderboard with custom settings: by default relaxed thresholds, no player cap, winner as index."""
    return serialize_breakdowns(
        build_leaderboard(Dataset(spark, data_dir).table("battles"), settings)
    )
