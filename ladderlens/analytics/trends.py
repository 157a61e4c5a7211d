"""Deck usage trends by week, league and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, unix_date

from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import utc_week
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import (
    prepare_ordered_scan,
    forward_fill,
    running_row_number,
)
from ladderlens.operators.ranking import top_n_per_group
from ladderlens.operators.totals import (
    is_supported_sql,
    aggregate_plays_by_deck,
    roll_up,
    aggregate_sides,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.storage.scratch import stage

_DAYS_PER_WEEK = 7


def weekly_deck_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each supported deck's popularity and win ratio week over week."""
    return compute_weekly_trends(Dataset(spark, data_dir).eligible_sides(), SEASON)


def compute_weekly_trends(sides: DataFrame, settings: Settings) -> DataFrame:
    """Return each deck's weekly share and rank, the previous week's values, and its rolling four-week win ratio."""
    plays = stage(
        aggregate_sides(
            sides.withColumn("week", utc_week("ts")), ["week", "deck_id", "utag"]
        )
    )
    supported_decks = aggregate_plays_by_deck(
        roll_up(plays, ["deck_id", "utag"])
    ).filter(is_supported_sql(settings))
    weekly_decks = join_lookup(
        roll_up(plays, ["week", "deck_id"]),
        supported_decks.select("deck_id"),
        ["deck_id"],
        "semi",
    )
    ranked = (
        prepare_ordered_scan(weekly_decks, ["week"], [desc("count"), "deck_id"])
        .scan(rank=running_row_number())
        .rows
    )
    week_totals = roll_up(plays, ["week"]).selectExpr("week", "count AS week_sides")

    # A deck has one row per week, so these window partitions are small.
    deck_window = Window.partitionBy("deck_id").orderBy(unix_date("week"))
    previous_week_window = deck_window.rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    four_week_window = deck_window.rangeBetween(-3 * _DAYS_PER_WEEK, Window.currentRow)
    return (
        join_lookup(ranked, week_totals, ["week"])
        .selectExpr(
            "week",
            "deck_id",
            "count",
            "win",
            "count / week_sides AS share",
            "int(rank) AS rank",
        )
        .withColumns(
            {
                "previous_share": F.max("share").over(previous_week_window),
                "previous_rank": F.max("rank").over(previous_week_window),
                "ratio_4w": F.sum("win").over(four_week_window)
                / F.sum("count").over(four_week_window),
            }
        )
    )


def meta_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of deck usage by week and league, with subtotals."""
    return compute_diversity_metrics(Dataset(spark, data_dir).eligible_sides())


def compute_diversity_metrics(sides: DataFrame) -> DataFrame:
    """Compute the top deck's share, the exponential of the entropy, and the number of decks covering half the sides.

    Decks with equal counts are interchangeable, so each group is first reduced to a histogram of decks per
    count. A group with n sides has at most sqrt(2n) histogram rows, which is small enough for a window.
    """
    group_keys = ["week", "league"]
    labelled = sides.withColumns(
        {"week": utc_week("ts").cast("string"), "league": col("league").cast("string")}
    )
    with_subtotals = (
        aggregate_sides(labelled, [*group_keys, "deck_id"], ["count"])
        .withColumn("week", expr("explode(array(week, 'all'))"))
        .withColumn("league", expr("explode(array(league, 'all'))"))
    )
    histogram = (
        roll_up(with_subtotals, [*group_keys, "deck_id"])
        .groupBy(*group_keys, "count")
        .agg(*aliased_exprs(tier_decks="count(*)"))
    )
    tier_sides = expr("count * tier_decks")
    group_window = Window.partitionBy(*group_keys)
    return (
        histogram.withColumns(
            {
                "total": F.sum(tier_sides).over(group_window),
                "above": F.sum(tier_sides).over(group_window.orderBy(desc("count")))
                - tier_sides,
            }
        )
        .selectExpr("*", "greatest((total + 1) div 2 - above, 0) AS missing")
        .groupBy(*group_keys)
        .agg(
            *aliased_exprs(
                sides="max(total)",
                decks="sum(tier_decks)",
                top_share="max(count / total)",
                effective_decks="exp(-sum(tier_decks * count / total * ln(count / total)))",
                decks_for_half="sum(least(tier_decks, (missing + count - 1) div count))",
            )
        )
    )


def regional_deck_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most played decks per region, using each player's region as of the battle time."""
    dataset = Dataset(spark, data_dir)
    return rank_by_region(dataset.eligible_sides(), dataset.table("player_profiles"))


def rank_by_region(sides: DataFrame, profiles: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's most played decks, with their ``share`` of the region's sides."""
    decks = stage(aggregate_sides(_with_region(sides, profiles), ["region", "deck_id"]))
    top_decks = top_n_per_group(decks, ["region"], [desc("count"), "deck_id"], top_n)
    region_totals = roll_up(decks, ["region"]).selectExpr(
        "region", "count AS region_sides"
    )
    return top_decks.join(region_totals, "region").selectExpr(
        "region", "rank", "deck_id", "count", "win", "count / region_sides AS share"
    )


def _with_region(sides: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add ``region`` with an as-of join: union sides and profile fetches, then forward-fill the region per player."""
    profile_events = profiles.filter("utag IS NOT NULL").selectExpr(
        "utag",
        "fetched_at AS ts",
        "false AS is_side",
        "fetch_id AS id",
        "coalesce(region, 'unknown') AS fetched",
    )
    side_events = sides.selectExpr(
        "utag", "ts", "true AS is_side", "rec_id AS id", "deck_id", "win"
    )
    timeline = side_events.unionByName(
        profile_events.distinct(), allowMissingColumns=True
    )
    filled = prepare_ordered_scan(timeline, ["utag"], ["ts", "is_side", "id"]).scan(
        region=forward_fill("fetched")
    )
    return filled.rows.filter("is_side").fillna("unknown", ["region"])
