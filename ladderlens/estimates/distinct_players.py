"""Approximate distinct player counts using HyperLogLog sketches, which are mergeable unlike exact counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from ladderlens.functions.codes import distinct_codes
from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import utc_day
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.subsets import subsets_by_position
from ladderlens.operators.totals import roll_up, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.session import get_parallelism
from ladderlens.settings import SEASON, Settings
from ladderlens.sources.tables import overwrite_table
from ladderlens.storage.scratch import new_scratch_path, stage

# 2**13 registers give a 1.2% standard error in at most 8 kB, and are nearly exact at low cardinality.
_HLL_SKETCH_SQL = "hll_sketch_agg(xxhash64(utag), 13)"


def approx_subset_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an approximate, uncapped distinct player count for each frequent subset."""
    return estimate_subset_players(Dataset(spark, data_dir).eligible_sides(), SEASON)


def estimate_subset_players(sides: DataFrame, settings: Settings) -> DataFrame:
    """Build one player sketch per deck, then merge the sketches for frequent subsets only."""
    deck_sketches = stage(
        sides.groupBy("deck_id").agg(
            *aliased_exprs(count="count(*)", sketch=_HLL_SKETCH_SQL)
        )
    )
    subsets = subsets_by_position(deck_sketches, "deck_id", settings.sizes)
    frequent_subsets = stage(
        roll_up(subsets, ["id"], *aliased_exprs(decks="count(*)")).filter(
            f"count >= {settings.min_count}"
        )
    )
    frequent_sketches = join_lookup(
        subsets,
        frequent_subsets.select("id"),
        ["id"],
        "semi",
        frequent_subsets.selectExpr("id", "decks AS count"),
    )
    estimate_exprs = aliased_exprs(
        approx_players="hll_sketch_estimate(hll_union_agg(sketch))"
    )
    return roll_up(frequent_sketches, ["k", "id"], *estimate_exprs)


def rolling_card_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players per card over rolling 1, 7 and 28-day windows from persisted daily sketches."""
    sketches = build_daily_card_sketches(Dataset(spark, data_dir).eligible_sides())
    return estimate_rolling_players(
        overwrite_table(sketches, new_scratch_path(spark, "card-days"))
    )


def build_daily_card_sketches(sides: DataFrame) -> DataFrame:
    """Return the side ``count`` and a player ``sketch`` for each card ``code`` and UTC ``day``."""
    plays = aggregate_sides(
        sides.withColumn("day", utc_day("ts")), ["day", "deck_id", "utag"], ["count"]
    )
    return roll_up(
        plays.withColumn("code", explode(distinct_codes("deck_id"))),
        ["code", "day"],
        *aliased_exprs(sketch=_HLL_SKETCH_SQL),
    )


def estimate_rolling_players(
    daily_sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Merge the sketches from `build_daily_card_sketches` over trailing windows of calendar days.

    Each card has one sketch per day, so the windows stay small regardless of the size of the log.
    """
    estimate_exprs = {
        f"players_{days}d": "hll_sketch_estimate(hll_union_agg(sketch) OVER "
        f"(PARTITION BY code ORDER BY unix_date(day) RANGE {days - 1} PRECEDING))"
        for days in window_days
    }
    sketches_by_card = daily_sketches.repartition(
        get_parallelism(daily_sketches.sparkSession), "code"
    )
    return sketches_by_card.select(
        "code", "day", "count", *aliased_exprs(**estimate_exprs)
    )
