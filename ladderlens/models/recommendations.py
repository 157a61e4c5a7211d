"""Deck recommendations by collaborative filtering, using implicit-feedback alternating least squares (ALS).

Every deck a player has used counts as an interaction, even if it is too rare to be recommended. The model learns
a latent factor vector for each player and each deck, and their dot product is the preference score. It never
builds pairs of decks, so training is linear in the input size regardless of how many decks a player has.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from ladderlens.functions.columns import aliased_exprs
from ladderlens.models.offers import find_top_offers
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.totals import aggregate_plays_by_deck, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import LAST_TWO_WEEKS_START, SEASON
from ladderlens.storage.scratch import stage, stage_with_metrics

_RANK = 16
# Most players have used only a few decks, so weaker regularization would overfit.
_REG_PARAM = 1.0
_MIN_BLOCKS = 4
_PLAYS_PER_BLOCK = 1_000_000


def deck_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unplayed decks to each player, based on what similar players use."""
    return recommend_decks(
        Dataset(spark, data_dir).eligible_sides(),
        LAST_TWO_WEEKS_START,
        SEASON.min_players,
    )


def recommend_decks(
    sides: DataFrame, train_until: datetime, min_players: int, top_n: int = 5
) -> DataFrame:
    """Return ``top_n`` unplayed decks per player, among those with at least ``min_players`` before ``train_until``.

    The ranking is exact over all such decks, and ties go to the deck with the most players. A player only
    gets fewer than ``top_n`` recommendations if they have already played nearly every candidate.
    """
    plays = stage(
        aggregate_sides(
            sides.filter(col("ts") < lit(train_until)), ["deck_id", "utag"], ["count"]
        )
    )
    decks = stage(
        prepare_ordered_scan(
            aggregate_plays_by_deck(plays), [], [desc("players"), "deck_id"]
        )
        .scan(place=running_row_number())
        .rows
    )
    players = (
        prepare_ordered_scan(plays.select("utag").distinct(), [], ["utag"])
        .scan(player=running_row_number())
        .rows
    )
    indexed_plays = join_lookup(plays, players.select("utag", "player"), ["utag"])
    indexed_plays = join_lookup(
        indexed_plays, decks.select("deck_id", "place"), ["deck_id"]
    )
    interactions, metrics = stage_with_metrics(
        indexed_plays.select("utag", "player", "place"), plays="count(*)"
    )
    if not metrics["plays"]:
        return plays.selectExpr("utag", "0 AS rank", "deck_id", "0D AS score").limit(0)

    model = _fit_als(interactions, metrics["plays"])
    player_factors = model.userFactors.selectExpr("id AS player", "features AS taste")
    deck_factors = model.itemFactors.selectExpr("id AS place", "features AS traits")
    player_profiles = (
        interactions.groupBy("utag", "player")
        .agg(*aliased_exprs(tried="collect_list(place)"))
        .join(player_factors, "player")
    )
    return find_top_offers(
        player_profiles,
        decks.filter(f"players >= {min_players}").join(deck_factors, "place"),
        top_n,
    )


def _fit_als(interactions: DataFrame, num_interactions: int) -> ALSModel:
    """Fit ALS. The block count affects random initialization, so it depends on the data size, not the session."""
    als = ALS(
        rank=_RANK,
        regParam=_REG_PARAM,
        implicitPrefs=True,
        userCol="player",
        itemCol="place",
        seed=0,
    )
    return als.setNumBlocks(max(_MIN_BLOCKS, num_interactions // _PLAYS_PER_BLOCK)).fit(
        interactions.withColumn("rating", lit(1.0))
    )
