"""Cluster decks into archetypes: groups of decks built around the same cards."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_list, desc, lit

from ladderlens.functions.codes import distinct_codes, pack_codes
from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ranking import top_n_per_group
from ladderlens.operators.totals import roll_up, stage_totals, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import DECK_SIZE
from ladderlens.storage.scratch import stage

# Card codes are feature-hashed to a fixed dimension, so unknown codes cannot increase the size of the centroids.
_DIMENSIONS = 2**13


def deck_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all played decks into archetypes, and label each archetype with its most common cards."""
    return cluster_decks(Dataset(spark, data_dir).eligible_sides())


def cluster_decks(sides: DataFrame, num_clusters: int = 16, seed: int = 0) -> DataFrame:
    """Run k-means on decks encoded as binary vectors, weighting each deck by its number of sides.

    ``signature`` holds the eight most common cards of the deck's ``archetype``, and ``distance`` is the
    deck's squared distance from that archetype's weighted centroid.
    """
    totals, total_sides = stage_totals(aggregate_sides(sides, ["deck_id"], ["count"]))
    decks = totals.withColumn("codes", distinct_codes("deck_id"))
    if not total_sides:
        return _with_cluster_stats(decks.withColumn("archetype", lit(0)))
    vectors = HashingTF(
        numFeatures=_DIMENSIONS, binary=True, inputCol="codes", outputCol="features"
    ).transform(decks)
    model = KMeans(
        k=num_clusters,
        weightCol="count",
        predictionCol="archetype",
        maxIter=200,
        seed=seed,
    ).fit(vectors)
    return _with_cluster_stats(stage(model.transform(vectors).drop("features")))


def _with_cluster_stats(decks: DataFrame) -> DataFrame:
    """Compute the exact centroids of the final clusters, and add each deck's ``signature`` and ``distance``."""
    deck_cards = decks.selectExpr(
        "deck_id", "count", "archetype", "explode(codes) AS code"
    )
    # The broadcast tables are small: one row per cluster.
    weights = broadcast(
        roll_up(decks, ["archetype"]).withColumnRenamed("count", "weight")
    )
    shares = roll_up(deck_cards, ["archetype", "code"]).join(weights, "archetype")
    shares = stage(
        shares.selectExpr(
            "archetype", "code", "count AS holders", "count / weight AS share"
        )
    )
    top_cards = top_n_per_group(
        shares, ["archetype"], [desc("holders"), "code"], DECK_SIZE
    )
    signatures = top_cards.groupBy("archetype").agg(
        pack_codes(collect_list("code")).alias("signature")
    )
    centroids = (
        shares.groupBy("archetype")
        .agg(*aliased_exprs(norm="sum(share * share)"))
        .join(signatures, "archetype")
    )
    return (
        join_lookup(deck_cards, shares, ["archetype", "code"])
        .groupBy("deck_id", "count", "archetype")
        .agg(*aliased_exprs(apart="sum(1 - 2 * share)"))
        .join(broadcast(centroids), "archetype")
        .selectExpr(
            "deck_id",
            "count",
            "archetype",
            "signature",
            "greatest(norm + apart, 0D) AS distance",
        )
    )
