"""Player ratings and deck scores that weight each win by opponent strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ladderlens.functions.columns import aliased_exprs
from ladderlens.graphs.propagation import Graph, PropagationStep
from ladderlens.plans.dataset import Dataset
from ladderlens.storage.scratch import stage

# The last term accounts for the two games against the virtual player.
_RATING_UPDATE = PropagationStep(
    message="weight / (source_value + target_value)",
    value="(wins + 1) / (received + 2 / (value + 1))",
)


def player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every player from wins and losses, adjusting for opponent strength."""
    return fit_bradley_terry_ratings(Dataset(spark, data_dir).sides())


def fit_bradley_terry_ratings(sides: DataFrame, updates: int = 20) -> DataFrame:
    """Fit Bradley-Terry ratings using the simultaneous MM updates of Hunter (2004), initialised to 1.

    As regularisation, every player gets one win and one loss against a virtual player rated 1, which keeps
    ratings positive and finite.
    """
    edges = stage(
        sides.filter("utag <> opponent")
        .groupBy(*aliased_exprs(source="utag", target="opponent"))
        .agg(*aliased_exprs(weight="count(*)", won="count_if(win > 0)"))
    )
    player_aggs = aliased_exprs(degree="count(*)", games="sum(weight)", wins="sum(won)")
    players = edges.groupBy(*aliased_exprs(name="source")).agg(*player_aggs)
    graph = Graph(edges, players, both_ends=True)
    ratings = graph.with_names(
        graph.advance(graph.start("1D"), _RATING_UPDATE, updates)
    )
    return ratings.selectExpr("name AS utag", "games", "wins", "value AS rating")


def deck_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score decks by their wins, giving more weight to wins over strong decks."""
    return compute_deck_pagerank(Dataset(spark, data_dir).eligible_sides())


def compute_deck_pagerank(
    sides: DataFrame, damping: float = 0.85, tolerance: float = 1e-7
) -> DataFrame:
    """Compute PageRank over edges from the losing deck to the winning deck. Scores sum to 1.

    Dangling nodes (unbeaten decks) teleport uniformly, like the damping term, so the scores are proportional
    to the solution of ``x = 1 + damping * inflow(x)``. This avoids a global sum on each iteration.
    """
    edges = stage(
        sides.filter("win > 0 AND deck_id <> opposing_deck_id")
        .groupBy(*aliased_exprs(source="opposing_deck_id", target="deck_id"))
        .agg(*aliased_exprs(weight="count(*)"))
    )
    decks = (
        edges.selectExpr(
            "stack(2, source, 0L, weight, target, weight, 0L) AS (name, won, lost)"
        )
        .groupBy("name")
        .agg(*aliased_exprs(degree="count(*)", wins="sum(won)", losses="sum(lost)"))
    )
    pagerank_step = PropagationStep(
        message="source_value * weight / source_losses",
        value=f"1 + {damping}D * received",
    )
    raw_scores = Graph(edges, decks).converge("wins + 1D", pagerank_step, tolerance)
    (total,) = raw_scores.agg(F.sum("value")).first()
    return raw_scores.select(
        col("name").alias("deck_id"),
        "wins",
        "losses",
        (col("value") / total).alias("score"),
    )
