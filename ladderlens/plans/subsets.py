"""Queries for inspecting each step from sides to card subset statistics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, posexplode

from ladderlens.functions.codes import codes_of, pack_codes, set_id
from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.rates import truncated_percent
from ladderlens.operators.breakdowns import aggregate_loadout_codes, with_breakdowns
from ladderlens.operators.subsets import subsets_by_position
from ladderlens.operators.support import aggregate_all_subsets, find_supported_subsets
from ladderlens.operators.totals import roll_up, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import DECK_SIZE, SEASON
from ladderlens.sources.report import serialize_breakdowns
from ladderlens.sources.tables import overwrite_table
from ladderlens.storage.scratch import new_scratch_path, stage


def split_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each side's deck into card codes, with their original zero-based slots."""
    sides = Dataset(spark, data_dir).sides()
    return sides.select(
        "rec_id", "side", posexplode(codes_of("deck")).alias("slot", "code")
    )


def canonical_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw deck string, of any length, with its order-independent id and side count."""
    raw_deck_counts = aggregate_sides(
        Dataset(spark, data_dir).sides().filter("deck IS NOT NULL"), ["deck"], ["count"]
    )
    return raw_deck_counts.select(
        "deck", pack_codes(codes_of("deck")).alias("id"), "count"
    )


def expand_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode every played deck into its 107 position combinations, each with the deck's totals."""
    decks = aggregate_sides(Dataset(spark, data_dir).eligible_sides(), ["deck_id"])
    return subsets_by_position(decks, "deck_id", SEASON.sizes).select(
        "deck_id", "k", "id", "count", "win"
    )


def deck_subset_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of the decks containing each subset, for tracing leaderboard entries back to decks.

    ``ways`` exceeds 1 only for decks with duplicate cards, so only their subsets need to be aggregated.
    """
    decks = stage(
        aggregate_sides(
            Dataset(spark, data_dir).eligible_sides(), ["deck_id"], ["count"]
        )
    )
    has_duplicate_cards = set_id("deck_id") != col("deck_id")
    unique_subsets = subsets_by_position(
        decks.filter(~has_duplicate_cards), "deck_id", SEASON.sizes
    )
    merged_subsets = (
        subsets_by_position(
            decks.filter(has_duplicate_cards),
            "deck_id",
            SEASON.sizes,
            together=["deck_id"],
        )
        .groupBy("deck_id", "k", "id")
        .agg(*aliased_exprs(ways="int(count(*))", appearances="sum(count)"))
    )
    return merged_subsets.unionByName(
        unique_subsets.selectExpr(
            "deck_id", "k", "id", "1 AS ways", "count AS appearances"
        )
    )


def full_deck_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appearances per subset and loadout. Evolutions and tower are retained only for full decks."""
    loadouts = _aggregate_loadouts(Dataset(spark, data_dir)).drop("won")
    subsets = subsets_by_position(loadouts, "deck_id", SEASON.sizes).withColumns(
        {
            col_name: expr(f"if(k = {DECK_SIZE}, coalesce({col_name}, ''), '')")
            for col_name in ("evo", "tower")
        }
    )
    return roll_up(subsets, ["k", "id", "evo", "tower"])


def subset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appearances and wins per subset."""
    return _aggregate_subsets(Dataset(spark, data_dir), ["count", "win"])


def subset_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subset's mean strength advantage over all appearances, regardless of outcome."""
    totals = _aggregate_subsets(Dataset(spark, data_dir), ["count", "advantage_sum"])
    return totals.selectExpr("k", "id", "advantage_sum / count AS strength")


def subset_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum league and season trophy count per subset."""
    return _aggregate_subsets(Dataset(spark, data_dir), ["league", "ctrophy"])


def winrate_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subset's win percentage, truncated to one decimal as on the leaderboard."""
    return subset_counts(spark, data_dir).withColumn(
        "winrate", truncated_percent("win", "count")
    )


def subset_counts_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every subset, unfiltered, with its exact player count and any support threshold it fails."""
    totals = aggregate_all_subsets(
        Dataset(spark, data_dir).plays(["count", "win", "advantage_sum"]), SEASON.sizes
    )
    support_sql = f"""
        CASE WHEN count >= {SEASON.min_count} THEN if(players >= {SEASON.min_players}, 'ok', 'few_players')
             ELSE if(players >= {SEASON.min_players}, 'few_appearances', 'few_both') END AS support
    """
    return totals.selectExpr(
        "k", "id", "count", "win", "players", "advantage_sum", support_sql
    )


def subset_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct players per subset, up to the player cap."""
    no_thresholds = replace(SEASON, min_count=1, min_players=1)
    return find_supported_subsets(
        Dataset(spark, data_dir).plays(["count"]), no_thresholds
    ).select("k", "id", "nbplayers")


def min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subsets that meet the minimum appearance and player counts for ranking."""
    return find_supported_subsets(Dataset(spark, data_dir).plays(), SEASON).select(
        "k", "id", "count", "win", "nbplayers"
    )


def split_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the supported subsets partitioned by size, so each size can be read independently."""
    return overwrite_table(
        min_support(spark, data_dir),
        new_scratch_path(spark, "subsets"),
        partition_by="k",
    )


def evo_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses and wins per full deck and evolution."""
    return (
        winrate_rounded(spark, data_dir).filter("part = 'evo'").drop("part", "winrate")
    )


def tower_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count uses and wins per full deck and tower."""
    return (
        winrate_rounded(spark, data_dir)
        .filter("part = 'tower'")
        .drop("part", "winrate")
    )


def winrate_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each full deck's win percentage per evolution and per tower, rounded half up to one decimal."""
    return aggregate_loadout_codes(_aggregate_loadouts(Dataset(spark, data_dir)))


def breakdown_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every played deck's evolution and tower breakdowns, serialized in the report format."""
    loadouts = stage(_aggregate_loadouts(Dataset(spark, data_dir)))
    return serialize_breakdowns(
        with_breakdowns(loadouts.selectExpr("deck_id AS id").distinct(), loadouts)
    )


def _aggregate_subsets(dataset: Dataset, measures: Sequence[str]) -> DataFrame:
    decks = aggregate_sides(dataset.eligible_sides(), ["deck_id"], measures)
    return roll_up(
        subsets_by_position(decks, "deck_id", dataset.settings.sizes), ["k", "id"]
    )


def _aggregate_loadouts(dataset: Dataset) -> DataFrame:
    return aggregate_sides(
        dataset.eligible_sides(), ["deck_id", "evo", "tower"], ["count", "won"]
    )
