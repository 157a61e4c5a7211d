"""Deck families and player rings, computed as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from ladderlens.functions.codes import set_id
from ladderlens.functions.columns import aliased_exprs
from ladderlens.graphs.components import connected_components
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.subsets import leave_one_out
from ladderlens.operators.totals import aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.storage.scratch import stage


def deck_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all played decks into families connected by single-card swaps."""
    return find_families(Dataset(spark, data_dir).eligible_sides())


def find_families(sides: DataFrame) -> DataFrame:
    """Assign each deck of eight distinct cards to a family, identified by its most played deck.

    Decks that share the same seven cards (at most one deck per card in the game) are linked to the group's
    minimum deck id. This gives the same components as linking every pair.
    """
    decks = stage(aggregate_sides(sides, ["deck_id"])).filter(
        set_id("deck_id") == col("deck_id")
    )
    edges = leave_one_out(decks, "deck_id").selectExpr(
        "deck_id", "min(deck_id) OVER (PARTITION BY rest) AS lowest"
    )
    components = connected_components(edges, "deck_id", "lowest").withColumnRenamed(
        "node", "deck_id"
    )
    members = decks.join(components, "deck_id", "left").withColumn(
        "component", coalesce("component", "deck_id")
    )
    family_stats = members.groupBy("component").agg(
        *aliased_exprs(
            family_id="min(struct(-count, deck_id)).deck_id",
            family_decks="count(*)",
            family_count="sum(count)",
            family_win="sum(win)",
        )
    )
    return join_lookup(members, family_stats, ["component"]).drop("component", "win")


def rematch_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of players with frequent rematches, whose arranged games could distort win rates."""
    return find_player_rings(Dataset(spark, data_dir).clean_battles())


def find_player_rings(battles: DataFrame, min_meetings: int = 4) -> DataFrame:
    """Assign a ring to each player with at least ``min_meetings`` non-practice battles against the same opponent."""
    edges = stage(
        battles.filter("tag_low < tag_high AND NOT game <=> 'practice'")
        .groupBy("tag_low", "tag_high")
        .count()
        .filter(f"count >= {min_meetings}")
    )
    rings = connected_components(edges, "tag_low", "tag_high").toDF("utag", "ring_id")
    # Attribute each edge's battles to only one endpoint to avoid double counting in the ring total.
    members = (
        edges.selectExpr("stack(2, tag_low, count, tag_high, 0L) AS (utag, credited)")
        .groupBy("utag")
        .agg(*aliased_exprs(partners="count(*)", battles="sum(credited)"))
        .join(rings, "utag")
    )
    ring_stats = members.groupBy("ring_id").agg(
        *aliased_exprs(ring_size="count(*)", ring_battles="sum(battles)")
    )
    return join_lookup(members, ring_stats, ["ring_id"]).select(
        "utag", "partners", "ring_id", "ring_size", "ring_battles"
    )
