"""Backtest the leaderboard to measure its out-of-sample performance.

With thousands of subsets, the top win rates are inflated by selection bias. Ranking on earlier battles
and evaluating on later ones estimates the win rate a player following the leaderboard can expect.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.leaderboard import top_n_per_size
from ladderlens.operators.subsets import subsets_by_position
from ladderlens.operators.support import find_supported_subsets
from ladderlens.operators.totals import roll_up, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import LAST_TWO_WEEKS_START, SEASON, Settings
from ladderlens.storage.scratch import stage


def leaderboard_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard from the season's first seven weeks and evaluate it on the last two."""
    return backtest(
        Dataset(spark, data_dir).eligible_sides(), SEASON, LAST_TWO_WEEKS_START
    )


def backtest(sides: DataFrame, settings: Settings, ranked_at: datetime) -> DataFrame:
    """Compare win ratios before and after ``ranked_at``, per size and rank bucket (1-10, 11-100 and so on)."""
    flagged_sides = sides.withColumn("later", col("ts") >= lit(ranked_at))
    plays = stage(aggregate_sides(flagged_sides, ["later", "deck_id", "utag"]))
    ranked = top_n_per_size(
        find_supported_subsets(plays.filter("NOT later"), settings), settings
    )
    entries = stage(
        ranked.selectExpr("*", "int(pow(10, length(string(rank - 1)))) AS up_to_rank")
    )

    bucket_key = ["k", "up_to_rank"]
    holdout_subsets = subsets_by_position(
        roll_up(plays.filter("later"), ["deck_id"]), "deck_id", settings.sizes
    )
    holdout_totals = roll_up(
        join_lookup(holdout_subsets, entries.select("id", "up_to_rank"), ["id"]),
        bucket_key,
    )
    return (
        entries.groupBy(*bucket_key)
        .agg(
            *aliased_exprs(
                entries="count(*)",
                count_before="sum(count)",
                ratio_before="sum(win) / sum(count)",
            )
        )
        .join(
            holdout_totals.selectExpr(
                *bucket_key, "count AS count_after", "win / count AS ratio_after"
            ),
            bucket_key,
            "left",
        )
        .fillna(0, ["count_after"])
    )
