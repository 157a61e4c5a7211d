"""Rank all supported subsets without a top-N limit, and map decks to their ranked subsets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.ranking import leaderboard_order
from ladderlens.operators.subsets import subsets_by_position
from ladderlens.operators.support import find_supported_subsets
from ladderlens.settings import Settings
from ladderlens.storage.scratch import stage


def rank_all_subsets(plays: DataFrame, settings: Settings) -> DataFrame:
    """Rank the output of `find_supported_subsets` within each size and stage it. Ignores ``top_n``."""
    subsets = find_supported_subsets(plays, settings).select(
        "k", "id", "count", "win", "decks"
    )
    return stage(
        prepare_ordered_scan(subsets, ["k"], leaderboard_order("id"))
        .scan(rank=running_row_number())
        .rows
    )


def explode_ranked_subsets(
    decks: DataFrame, ranked_subsets: DataFrame, settings: Settings
) -> DataFrame:
    """Explode each deck into one row per occurrence of a ranked subset, adding its ``k`` and ``rank``."""
    exploded = subsets_by_position(
        decks, "deck_id", settings.sizes, together=["deck_id"]
    )
    key_counts = ranked_subsets.selectExpr("id", "decks AS count")
    return join_lookup(
        exploded, ranked_subsets.select("id", "rank"), ["id"], counts=key_counts
    ).drop("id")
