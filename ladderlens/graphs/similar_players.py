"""Find players with similar deck sets using MinHash LSH, avoiding an all-pairs comparison.

Each band computes several MinHash values over a player's full deck set. Two players share a band's bucket
if their first two hashes match. At a Jaccard similarity of 0.3, this happens in at least one band 99.8% of
the time, regardless of set size. Within a bucket, players are sorted by the remaining hashes and then by set
size, so the most similar are adjacent. Only adjacent players become candidate pairs, so even a bucket with a
third of all players yields one candidate per member. Exact similarity is then computed for each candidate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from ladderlens.functions.columns import with_pushdown_barrier, aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import prepare_ordered_scan, previous_value
from ladderlens.operators.ranking import first_per_group
from ladderlens.plans.dataset import Dataset
from ladderlens.session import get_parallelism
from ladderlens.storage.scratch import stage

_BANDS = 64
_BUCKET_HASHES = ("hash0", "hash1")
_ORDER_HASHES = ("hash2", "hash3", "hash4", "hash5")
_DECKS_PER_TASK = 10_000


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each player to another player with a similar set of played decks."""
    return find_similar_players(Dataset(spark, data_dir).eligible_sides())


def find_similar_players(
    sides: DataFrame,
    min_decks: int = 5,
    min_similarity: float = 0.2,
    piece_size: int = _DECKS_PER_TASK,
) -> DataFrame:
    """Return each player's approximate nearest ``neighbour`` and the Jaccard ``similarity`` of their deck sets.

    Sets with more than ``piece_size`` decks are split across several tasks. This does not affect the result.
    """
    distinct_decks = stage(sides.select("utag", "deck_id").distinct())
    deck_counts = (
        distinct_decks.groupBy("utag")
        .agg(*aliased_exprs(size="count(*)"))
        .filter(f"size >= {min_decks}")
    )
    player_decks = stage(join_lookup(distinct_decks, deck_counts, ["utag"]))
    # Jaccard similarity is bounded above by the ratio of the smaller set size to the larger.
    candidates = (
        _generate_candidate_pairs(player_decks, piece_size)
        .filter(expr("size / partner_size") >= min_similarity)
        .drop("size")
    )
    is_similar = expr("shared / (size + partner_size - shared)") >= min_similarity
    similar_pairs = (
        _count_shared_decks(player_decks, candidates, piece_size)
        .filter(is_similar | (col("partner_size") > piece_size))
        .groupBy("utag", "partner")
        .agg(
            *aliased_exprs(
                similarity="sum(shared) / (max(size + partner_size) - sum(shared))"
            )
        )
        .filter(col("similarity") >= min_similarity)
        .selectExpr(
            "stack(2, utag, partner, partner, utag) AS (utag, neighbour)", "similarity"
        )
    )
    return first_per_group(similar_pairs, ["utag"], [desc("similarity"), "neighbour"])


def _count_shared_decks(
    player_decks: DataFrame, candidates: DataFrame, piece_size: int
) -> DataFrame:
    """Count the ``shared`` decks of each distinct candidate pair, with one row per chunk of the partner's deck set.

    The smaller set is shuffled to the larger as a single array. Very large sets are hash-partitioned into a
    power-of-two number of chunks, so each chunk of the larger set maps to exactly one chunk of the smaller.
    """
    num_chunks, num_partner_chunks = (
        f"shiftleft(1, int(ceil(log2(ceil({size_col} / {piece_size})))))"
        for size_col in ("size", "partner_size")
    )
    by_chunk = player_decks.groupBy(
        "utag", "size", *aliased_exprs(piece=f"pmod(hash(deck_id), {num_chunks})")
    )
    deck_chunks = stage(by_chunk.agg(*aliased_exprs(decks="collect_list(deck_id)")))
    # Each player appears in at most two candidate pairs per band, so there are no hot keys.
    candidate_chunks = (
        candidates.repartition("utag")
        .distinct()
        .join(deck_chunks.hint("merge"), "utag")
    )
    partner_chunks = deck_chunks.selectExpr(
        "utag AS partner", "piece", "decks AS partner_decks"
    )
    return (
        candidate_chunks.withColumn(
            "piece",
            expr(f"explode(sequence(piece, {num_partner_chunks} - 1, {num_chunks}))"),
        )
        .join(partner_chunks.hint("merge"), ["partner", "piece"])
        .withColumn(
            "shared",
            with_pushdown_barrier(expr("size(array_intersect(partner_decks, decks))")),
        )
        .select("utag", "size", "partner", "partner_size", "shared")
    )


def _generate_candidate_pairs(player_decks: DataFrame, piece_size: int) -> DataFrame:
    """Pair adjacent players in each LSH bucket as ``utag`` (the smaller deck set) and ``partner`` (the larger)."""
    minhash_exprs = {
        name: f"min(xxhash64('{name}', band, deck_id))"
        for name in (*_BUCKET_HASHES, *_ORDER_HASHES)
    }
    bucket_expr = f"xxhash64({', '.join(_BUCKET_HASHES)}) AS bucket"
    # Repartition by player before exploding by band, except for very large deck sets.
    is_large = col("size") > piece_size
    colocated_decks = player_decks.filter(~is_large).repartition(
        get_parallelism(player_decks.sparkSession), "utag"
    )
    regular_hashes, large_hashes = (
        df.selectExpr("*", f"explode(sequence(1, {_BANDS})) AS band")
        .groupBy("size", "utag", "band")
        .agg(*aliased_exprs(**minhash_exprs))
        for df in (colocated_decks, player_decks.filter(is_large))
    )
    signatures = regular_hashes.union(large_hashes).selectExpr(
        bucket_expr, *_ORDER_HASHES, "struct(size, utag) AS player"
    )
    adjacent_pairs = (
        prepare_ordered_scan(signatures, ["bucket"], [*_ORDER_HASHES, "player"])
        .scan(before=previous_value("player"))
        .rows
    )
    return (
        adjacent_pairs.filter("before IS NOT NULL")
        .selectExpr(
            "least(player, before) AS smaller", "greatest(player, before) AS larger"
        )
        .selectExpr(
            "smaller.*", "larger.utag AS partner", "larger.size AS partner_size"
        )
    )
