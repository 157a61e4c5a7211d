"""Skyline (Pareto frontier) of decks and subsets over win ratio, usage and cost, without pairwise comparisons.

Among points of equal cost, a point is dominated if another has at least its ratio and at least its count, which a
running maximum detects. That leaves a small local skyline per cost. Two different costs share their high bits down to
one where the lower cost has a 0 and the higher a 1. Applying the same running maximum once per bit and prefix above it
therefore compares every cheaper point with every more expensive one (the divide-and-conquer approach of Kung, Luccio
and Preparata, 1975). No step collects the skyline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, struct

from ladderlens.functions.codes import codes_of
from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import preceding_max, prepare_ordered_scan
from ladderlens.operators.ranking import leaderboard_order
from ladderlens.operators.support import find_supported_subsets
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON
from ladderlens.storage.scratch import stage, stage_with_metrics

_POINT_COLUMNS = ["k", "cost", "count", "win"]


def unbeaten_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Pareto-optimal decks and card subsets of each size by win ratio, usage and cost."""
    dataset = Dataset(spark, data_dir)
    skyline = compute_skyline(
        with_costs(
            find_supported_subsets(dataset.plays(), SEASON), dataset.table("cards")
        )
    )
    return skyline.selectExpr(
        "k", "id", "count", "win", "win / count AS win_ratio", "cost"
    )


def with_costs(subsets: DataFrame, cards: DataFrame) -> DataFrame:
    """Add each subset's total card ``cost``, dropping subsets with a card that has no cost in the catalog."""
    subset_cards = subsets.select(
        "k", "id", "count", "win", explode(codes_of("id")).alias("code")
    )
    costs_by_subset = join_lookup(
        subset_cards, cards.select("code", "cost"), ["code"]
    ).groupBy("k", "id", "count", "win")
    return (
        costs_by_subset.agg(*aliased_exprs(cost="sum(cost)", known="count(cost)"))
        .filter("known = k")
        .drop("known")
    )


def compute_skyline(candidates: DataFrame) -> DataFrame:
    """Return the rows that are not dominated by any row with the same ``k``.

    A row dominates another if its exact ``win / count`` and its ``count`` are at least as high and its ``cost`` is at
    least as low, unless all three are equal. Tied rows are therefore kept or dropped together.
    """
    candidates = stage(candidates)
    points = candidates.groupBy("k", "cost", "count").agg(
        *aliased_exprs(win="max(win)")
    )
    local_skylines, metrics = stage_with_metrics(
        _with_dominance_flag(points, ["k", "cost"], col("count"))
        .filter("NOT is_beaten")
        .select(*_POINT_COLUMNS),
        least="nvl(min(cost), 0)",
        spread="nvl(max(cost) - min(cost), 0)",
    )
    cost_offset_expr = f"cost - {metrics['least']}L"
    highest_bit = max(metrics["spread"].bit_length() - 1, 0)
    points_by_bit = local_skylines.selectExpr(
        "*", f"explode(sequence(0, {highest_bit})) AS bit"
    ).selectExpr(
        "*",
        f"shiftright({cost_offset_expr}, bit + 1) AS prefix",
        f"getbit({cost_offset_expr}, bit) = 1 AS is_dear",
    )
    flagged = _with_dominance_flag(
        points_by_bit, ["k", "bit", "prefix"], expr("if(is_dear, NULL, count)")
    )
    point_key = struct(*_POINT_COLUMNS).alias("point")
    skyline_points = local_skylines.join(
        flagged.filter("is_dear AND is_beaten"), _POINT_COLUMNS, "anti"
    ).select(point_key)
    return join_lookup(
        candidates.select("*", point_key), skyline_points, ["point"], "semi"
    ).drop("point")


def _with_dominance_flag(
    points: DataFrame, keys: Sequence[str], comparison_count: Column
) -> DataFrame:
    """Add ``is_beaten``: whether a higher-ranked point in the group has ``comparison_count`` >= this row's ``count``."""
    scanned = prepare_ordered_scan(points, keys, leaderboard_order("cost")).scan(
        most=preceding_max(comparison_count)
    )
    return scanned.rows.withColumn("is_beaten", expr("nvl(most >= count, false)"))
