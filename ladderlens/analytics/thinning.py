"""Prune redundant leaderboard entries, so that the subsets of one strong deck do not fill the top ranks.

Selection is greedy: in rank order, a subset is selected if most of its sides are not covered by a previously selected
subset. Few decisions depend on each other, so they can be made in parallel. A subset that is the highest-ranked
remaining candidate on most of its sides is always selected, and one with at least half of its sides already covered is
dropped. Each iteration resolves all such subsets at once and leaves a small fraction of the rows for the next. Sides
with the same deck are always covered together, so the input is aggregated by deck.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import (
    prepare_ordered_scan,
    running_row_number,
    running_sum,
)
from ladderlens.operators.ranking import first_per_group
from ladderlens.operators.standings import explode_ranked_subsets, rank_all_subsets
from ladderlens.operators.totals import roll_up, stage_totals
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.storage.scratch import stage

_SUBSET_KEYS = ["k", "rank"]
_DECK_KEYS = ["k", "deck_id"]


def leaderboard_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune the leaderboard to entries whose battles are mostly not covered by a higher-ranked entry."""
    return prune_redundant_subsets(Dataset(spark, data_dir).plays(), SEASON)


def prune_redundant_subsets(plays: DataFrame, settings: Settings) -> DataFrame:
    """Return the non-redundant supported subsets of each size, given staged totals per deck and player.

    ``rank`` is the 1-based rank after pruning and ``plain_rank`` the rank before it. ``sides`` counts each side that
    contains the subset once, and ``new_sides`` counts those not covered by a higher-ranked entry. ``covered_share``
    is the cumulative share of all sides covered by the entries up to and including this one.
    """
    ranked = rank_all_subsets(plays, settings)
    decks, total_sides = stage_totals(roll_up(plays, ["deck_id"]))
    selected = select_greedily(
        explode_ranked_subsets(
            decks.selectExpr("deck_id", "count AS sides"), ranked, settings
        ).distinct()
    )
    entries = ranked.join(selected, _SUBSET_KEYS).withColumnRenamed(
        "rank", "plain_rank"
    )
    reranked = prepare_ordered_scan(entries, ["k"], ["plain_rank"]).scan(
        rank=running_row_number(), covered=running_sum("new_sides")
    )
    return reranked.rows.selectExpr(
        *(
            "k",
            "int(rank) AS rank",
            "id",
            "int(plain_rank) AS plain_rank",
            "count",
            "win",
            "sides",
            "new_sides",
        ),
        f"covered / {total_sides} AS covered_share",
    )


def select_greedily(deck_subsets: DataFrame) -> DataFrame:
    """Return ``sides`` and ``new_sides`` for the selected subsets, given the ``sides`` of each (deck, subset) pair.

    The number of iterations equals the longest dependency chain between subsets, typically three.
    """
    deck_subsets = unresolved = stage(deck_subsets)
    totals = stage(
        deck_subsets.groupBy(*_SUBSET_KEYS).agg(
            *aliased_exprs(sides="sum(sides)", count="count(*)")
        )
    )

    def find_majority_subsets(df: DataFrame) -> DataFrame:
        coverage = (
            df.groupBy(*_SUBSET_KEYS)
            .agg(*aliased_exprs(new_sides="sum(sides)"))
            .join(totals, _SUBSET_KEYS)
        )
        return coverage.filter("2 * new_sides > sides").select(
            *_SUBSET_KEYS, "sides", "new_sides"
        )

    def join_subsets(df: DataFrame, subsets: DataFrame, how: str) -> DataFrame:
        return join_lookup(
            df,
            subsets.selectExpr(*_SUBSET_KEYS, "true AS is_listed"),
            _SUBSET_KEYS,
            how,
            totals,
        )

    selections = []
    while not selections or not unresolved.isEmpty():
        selections.append(
            stage(
                find_majority_subsets(first_per_group(unresolved, _DECK_KEYS, ["rank"]))
            )
        )
        # A deck has at most 70 subsets of one size, which bounds the window partition size.
        selected_count = count("is_listed").over(
            Window.partitionBy(*_DECK_KEYS).orderBy("rank")
        )
        flagged = join_subsets(unresolved, selections[-1], "left").withColumn(
            "claims", selected_count
        )
        uncovered = stage(flagged.filter("claims = 0").select(*deck_subsets.columns))
        unresolved = stage(
            join_subsets(uncovered, find_majority_subsets(uncovered), "semi")
        )
    return find_majority_subsets(
        first_per_group(
            join_subsets(deck_subsets, reduce(DataFrame.union, selections), "semi"),
            _DECK_KEYS,
            ["rank"],
        )
    )
