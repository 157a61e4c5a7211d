"""Player activity over time. These queries use all sides, including those ineligible for deck statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, expr, size, when

from ladderlens.functions.codes import distinct_codes
from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import utc_week
from ladderlens.operators.ordered import (
    prepare_ordered_scan,
    forward_fill,
    previous_value,
    running_sum,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.storage.scratch import stage

# The rounds of a duel share a timestamp, so the round number breaks ties.
_PLAY_ORDER = ("ts", "round", "rec_id", "side")


def player_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each player's record, opponents, most played deck and trophy change."""
    return summarize_players(Dataset(spark, data_dir).sides())


def summarize_players(sides: DataFrame) -> DataFrame:
    """Return one summary row per player. First and last sides are found by aggregation to avoid a sort."""
    snapshot_expr = "struct(ts, rec_id, side, trophies) AS moment"
    sides = stage(sides.selectExpr("utag", "opponent", "deck_id", "win", snapshot_expr))
    player_stats = (
        sides.groupBy("utag", "deck_id")
        .agg(
            *aliased_exprs(
                count="count(*)",
                deck_win="sum(win)",
                first="min(moment)",
                last="max(moment)",
            )
        )
        .groupBy("utag")
        .agg(
            *aliased_exprs(
                sides="sum(count)",
                win="sum(deck_win)",
                decks="count(deck_id)",
                main_deck="min(if(deck_id IS NULL, NULL, struct(-count, deck_id))).deck_id",
                first_ts="min(first).ts",
                last_ts="max(last).ts",
                trophy_change="bigint(max(last).trophies) - min(first).trophies",
            )
        )
    )
    opponent_counts = sides.groupBy("utag").agg(
        *aliased_exprs(opponents="count(DISTINCT opponent)")
    )
    return player_stats.join(opponent_counts, "utag").select(
        "utag",
        "sides",
        "win",
        "opponents",
        "decks",
        "main_deck",
        "first_ts",
        "last_ts",
        "trophy_change",
    )


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's longest winning and losing streaks, and their current streak."""
    return compute_streaks(Dataset(spark, data_dir).sides())


def compute_streaks(sides: DataFrame) -> DataFrame:
    """Return one row of streak statistics per player. ``current_streak`` is negative for a losing streak.

    This is a gaps-and-islands problem: the running loss count is constant within a winning streak, and
    vice versa, so the running counts serve as streak ids.
    """
    outcomes = sides.selectExpr("utag", *_PLAY_ORDER, "win > 0 AS won")
    running_counts = prepare_ordered_scan(outcomes, ["utag"], _PLAY_ORDER).scan(
        wins=running_sum(expr("int(won)")), losses=running_sum(expr("int(NOT won)"))
    )
    streaks = running_counts.rows.groupBy(
        "utag", "won", *aliased_exprs(streak="if(won, losses, wins)")
    ).agg(
        *aliased_exprs(
            length="count(*)", start="min(ts)", last_place="max(wins + losses)"
        )
    )
    return streaks.groupBy("utag").agg(
        *aliased_exprs(
            sides="sum(length)",
            longest_win="max(if(won, length, 0))",
            longest_loss="max(if(won, 0, length))",
            longest_win_start="min(if(won, struct(-length, start), NULL)).start",
            current_streak="max_by(if(won, length, -length), last_place)",
        )
    )


def deck_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many cards players change after wins and after losses, and the next battle's outcome."""
    return count_transitions(Dataset(spark, data_dir).sides())


def count_transitions(sides: DataFrame) -> DataFrame:
    """Compare each complete deck with the player's previous one, regardless of the time between them."""
    plays = sides.filter("deck_id IS NOT NULL").select(
        "utag", *_PLAY_ORDER, "deck_id", "win"
    )
    with_previous = prepare_ordered_scan(plays, ["utag"], _PLAY_ORDER).scan(
        old_deck=previous_value("deck_id"), old_win=previous_value("win")
    )
    new_card_count = size(
        array_except(distinct_codes("deck_id"), distinct_codes("old_deck"))
    )
    return (
        with_previous.rows.filter("old_deck IS NOT NULL")
        .withColumn(
            "cards_changed",
            when(expr("deck_id = old_deck"), 0).otherwise(new_card_count),
        )
        .groupBy(*aliased_exprs(after_win="old_win > 0"), "cards_changed")
        .agg(
            *aliased_exprs(
                transitions="count(*)",
                players="count(DISTINCT utag)",
                next_wins="sum(win)",
            )
        )
        .selectExpr(
            "*", "transitions / sum(transitions) OVER (PARTITION BY after_win) AS share"
        )
    )


def duel_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rounds of each duel into a series and determine its winner."""
    return sessionize_duels(Dataset(spark, data_dir).sides())


def sessionize_duels(sides: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Split each player pair's rounds into series at gaps over ``gap_seconds``. Duplicate rounds count once."""
    pair_keys = ["tag_low", "tag_high"]
    battles = sides.filter("round >= 1 AND utag < opponent").select(
        *pair_keys, "ts", "rec_id", "round", "win"
    )
    within_gap_expr = f"unix_seconds(ts) - unix_seconds(ts_before) <= {gap_seconds}"
    sessionized = (
        prepare_ordered_scan(battles, pair_keys, ["ts", "rec_id"])
        .scan(ts_before=previous_value("ts"))
        .scan(started_at=forward_fill(expr(f"if({within_gap_expr}, NULL, ts)")))
    )
    winner_expr = "CASE WHEN wins_low > wins_high THEN tag_low WHEN wins_high > wins_low THEN tag_high END"
    return (
        sessionized.rows.groupBy(*pair_keys, "started_at", "round")
        .agg(*aliased_exprs(win="min_by(win, struct(ts, rec_id))"))
        .groupBy(*pair_keys, "started_at")
        .agg(
            *aliased_exprs(
                rounds="count(*)", wins_low="sum(win)", wins_high="sum(1 - win)"
            )
        )
        .selectExpr("*", f"{winner_expr} AS winner_tag")
    )


def weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of players first seen in the same week."""
    return compute_cohort_retention(Dataset(spark, data_dir).sides())


def compute_cohort_retention(sides: DataFrame) -> DataFrame:
    """Return one row per cohort and active week. Both windows have at most one row per week in each partition."""
    return (
        sides.select("utag", utc_week("ts").alias("week"))
        .distinct()
        .selectExpr("week", "min(week) OVER (PARTITION BY utag) AS cohort")
        .groupBy(
            "cohort", *aliased_exprs(weeks_later="int(datediff(week, cohort) div 7)")
        )
        .agg(*aliased_exprs(active="count(*)"))
        .selectExpr(
            "*", "min_by(active, weeks_later) OVER (PARTITION BY cohort) AS cohort_size"
        )
        .selectExpr("*", "active / cohort_size AS retention")
    )
