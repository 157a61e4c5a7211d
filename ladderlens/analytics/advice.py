"""Deck recommendations: score a user's deck, complete a partial deck, or suggest a supported alternative.

Each query compares card sets against all supported decks. To avoid a cross join, both inputs are
exploded into the subsets they could share, which serve as the key of an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, desc, explode, lit

from ladderlens.functions.codes import code_count, distinct_codes, pack_codes, set_id
from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ranking import (
    first_per_group,
    leaderboard_sort_key,
    leaderboard_order,
    top_n_per_group,
)
from ladderlens.operators.subsets import held_subsets, subsets_by_position
from ladderlens.operators.support import find_supported_subsets
from ladderlens.operators.totals import (
    deck_totals,
    is_supported_sql,
    roll_up,
    find_supported_decks,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import DECK_SIZE, SEASON, Settings
from ladderlens.storage.scratch import stage


def normalize_requests(
    requests: DataFrame, min_cards: int, max_cards: int
) -> DataFrame:
    """Return deduplicated requests with ``min_cards`` to ``max_cards`` distinct cards, with their set id as ``cards``."""
    normalized = requests.select("request_id", set_id("picks").alias("cards"))
    return normalized.filter(
        code_count("cards").between(min_cards, max_cards)
    ).distinct()


def score_requested_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested deck using the statistics of the supported subsets it contains."""
    dataset = Dataset(spark, data_dir)
    return score_requests(
        dataset.table("deck_requests"),
        find_supported_subsets(dataset.plays(), SEASON),
        SEASON.sizes,
    )


def score_requests(
    requests: DataFrame, subsets: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Return the number of ``matched`` subsets, their totals and the best subset per request and subset size.

    Popular decks are requested repeatedly, so each distinct card set is scored only once.
    """
    valid_requests = stage(normalize_requests(requests, min(sizes), DECK_SIZE))
    request_subsets = subsets_by_position(
        valid_requests.select("cards").distinct(), "cards", sizes
    )
    subset_stats = subsets.select(
        "id", "count", "win", leaderboard_sort_key("id").alias("standing")
    )
    scores = roll_up(
        join_lookup(request_subsets, subset_stats, ["id"]),
        ["cards", "k"],
        *aliased_exprs(matched="int(count(*))", best_id="min(standing).id"),
    )
    request_sizes = valid_requests.withColumn("k", explode(lit(list(sizes)))).filter(
        col("k") <= code_count("cards")
    )
    return (
        join_lookup(request_sizes, scores, ["cards", "k"], "left")
        .fillna(0, ["matched", "count", "win"])
        .selectExpr(
            "request_id",
            "k",
            "matched",
            "count",
            "win",
            "try_divide(win, count) AS win_ratio",
            "best_id",
        )
    )


def complete_partial_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested partial deck, return the best supported decks that contain its cards."""
    dataset = Dataset(spark, data_dir)
    return suggest_completions(
        dataset.table("deck_requests"),
        find_supported_decks(dataset.eligible_sides(), SEASON),
    )


def suggest_completions(
    requests: DataFrame, decks: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top ``decks`` per request with the cards ``to_add``. Decks are ranked once per card set."""
    deck_subsets = held_subsets(
        decks.select("deck_id", "count", "win"), "deck_id", range(1, DECK_SIZE)
    )
    top_decks = top_n_per_group(
        deck_subsets, ["id"], leaderboard_order("deck_id"), top_n
    ).withColumnRenamed("id", "cards")
    missing_cards = pack_codes(
        array_except(distinct_codes("deck_id"), distinct_codes("cards"))
    )
    suggestions = join_lookup(
        normalize_requests(requests, 1, DECK_SIZE - 1), top_decks.drop("k"), ["cards"]
    )
    return suggestions.select(
        "request_id", "rank", "deck_id", missing_cards.alias("to_add"), "count", "win"
    )


def nearest_proven_deck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each deck below the support thresholds to the most similar supported deck."""
    return match_nearest_supported_decks(
        Dataset(spark, data_dir).eligible_sides(), SEASON
    )


def match_nearest_supported_decks(
    sides: DataFrame, settings: Settings, min_shared: int = 4
) -> DataFrame:
    """Match each unsupported deck to the supported deck sharing the most cards, breaking ties in leaderboard order.

    Each subset of a supported deck is mapped to the best-ranked deck containing it. An unsupported deck is then
    matched on its largest subset in that mapping. Two different decks share at most seven cards.
    """
    sizes = range(min_shared, DECK_SIZE)
    decks = stage(deck_totals(sides))
    supported = decks.filter(is_supported_sql(settings)).select(
        "deck_id",
        leaderboard_sort_key("deck_id").alias("standing"),
        *aliased_exprs(nearest_ratio="win / count"),
    )
    best_by_subset = first_per_group(
        held_subsets(supported, "deck_id", sizes), ["id"], ["standing"]
    ).drop("deck_id", "k")
    unsupported = decks.filter(f"NOT {is_supported_sql(settings)}").selectExpr(
        "deck_id", "count AS sides"
    )
    overlaps = join_lookup(
        held_subsets(unsupported.select("deck_id"), "deck_id", sizes),
        best_by_subset,
        ["id"],
    )
    nearest = first_per_group(overlaps, ["deck_id"], [desc("k"), "standing"])
    return unsupported.join(nearest, "deck_id", "left").selectExpr(
        "deck_id",
        "sides",
        "standing.deck_id AS nearest",
        "k AS shared",
        "nearest_ratio",
    )
