"""Clan analytics: membership history and war standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import (
    prepare_ordered_scan,
    running_row_number,
    previous_value,
    running_sum,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.storage.scratch import stage


def clan_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's clan membership history with validity intervals (SCD Type 2)."""
    return build_membership_intervals(Dataset(spark, data_dir).sides())


def build_membership_intervals(sides: DataFrame) -> DataFrame:
    """Return one row per run of a player's consecutive sides with the same clan tag; a null tag means no clan.

    An interval is valid until the next one starts, so each player's latest interval has a null ``valid_to``.
    """
    order_by = ["ts", "rec_id", "side"]
    memberships = sides.selectExpr("utag", *order_by, "nullif(ctag, '') AS ctag")
    numbered = (
        prepare_ordered_scan(memberships, ["utag"], order_by)
        .scan(place=running_row_number(), ctag_before=previous_value("ctag"))
        .scan(spell=running_sum(expr("int(place = 1 OR NOT ctag <=> ctag_before)")))
    )
    intervals = stage(
        numbered.rows.groupBy("utag", "spell", "ctag").agg(
            *aliased_exprs(valid_from="min(ts)", sides="count(*)")
        )
    )
    interval_ends = intervals.filter("spell > 1").selectExpr(
        "utag", "spell - 1 AS spell", "valid_from AS valid_to"
    )
    return intervals.join(interval_ends, ["utag", "spell"], "left").selectExpr(
        "utag", "int(spell) AS spell", "ctag", "valid_from", "valid_to", "sides"
    )


def clan_war_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clans within each war period by their members' total points, excluding training battles."""
    return rank_clans(Dataset(spark, data_dir).sides())


def rank_clans(sides: DataFrame) -> DataFrame:
    """Return one row per period and clan, with its ``top_player``. Clans with equal scores share a rank."""
    member_totals = (
        sides.filter(
            "warclan.period IS NOT NULL AND ctag <> '' AND get(warclan.training, side) IS NOT TRUE"
        )
        .groupBy(*aliased_exprs(period="warclan.period"), "ctag", "utag")
        .agg(
            *aliased_exprs(points="sum(score)", count="count(*)", member_win="sum(win)")
        )
    )
    clan_totals = stage(
        member_totals.groupBy("period", "ctag").agg(
            *aliased_exprs(
                score="sum(points)",
                sides="sum(count)",
                win="sum(member_win)",
                players="count(*)",
                top_player="min(struct(-points, utag)).utag",
            )
        )
    )
    score_ranks = (
        prepare_ordered_scan(
            clan_totals.groupBy("period", "score").count(), ["period"], [desc("score")]
        )
        .scan(through=running_sum("count"))
        .rows.selectExpr("period", "score", "int(through - count + 1) AS rank")
    )
    ranked = join_lookup(clan_totals, score_ranks, ["period", "score"])
    return ranked.select(
        "period", "ctag", "rank", "score", "sides", "win", "players", "top_player"
    )
