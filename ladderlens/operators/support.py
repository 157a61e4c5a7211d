"""Find the card subsets that meet the minimum support thresholds for appearances and players.

Appearance counts are additive from decks to subsets, but distinct player counts are not, and computing
them for every subset would shuffle one row per (subset, player). Each subset instead tracks two
fixed-size bounds:

* ``player_bits`` is a 64-bit bitmap of hashed player tags, whose bit count is a lower bound;
* ``most_players`` is the sum of the per-deck player row counts, which is an upper bound.

The bounds almost always determine the capped count. The few ambiguous subsets are counted exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.subsets import subsets_by_position
from ladderlens.operators.totals import is_supported_sql, roll_up
from ladderlens.settings import Settings
from ladderlens.storage.scratch import stage, stage_with_metrics

Expansion = Callable[[DataFrame, str, Iterable[int]], DataFrame]

PLAYER_BIT = "shiftleft(1L, pmod(hash(utag), 64))"


def find_supported_subsets(
    plays: DataFrame,
    settings: Settings,
    by: Sequence[str] = (),
    expand: Expansion = subsets_by_position,
) -> DataFrame:
    """Return the totals of every subset that meets the support thresholds, grouped by ``by``.

    Args:
        plays: Staged totals (see `aggregate_sides`) keyed by at least ``by``, ``deck_id`` and ``utag``.
        settings: Provides the subset sizes, support thresholds and player cap.
        by: Non-null grouping columns. Each group is counted separately.
        expand: Function that explodes decks into subsets.

    Returns:
        The ``by`` columns, ``k``, ``id``, the measures of ``plays``, the number of exploded ``decks``
        and ``nbplayers``, capped at the player cap, or at ``min_players`` if no cap is set.
    """
    cap = settings.player_cap or settings.min_players
    decks = roll_up(
        plays,
        [*by, "deck_id"],
        *aliased_exprs(most_players="count(*)", player_bits=f"bit_or({PLAYER_BIT})"),
    )
    totals = roll_up(
        expand(decks, "deck_id", settings.sizes),
        [*by, "k", "id"],
        *aliased_exprs(
            decks="count(*)",
            most_players="sum(most_players)",
            player_bits="bit_or(player_bits)",
        ),
    )
    candidates, metrics = stage_with_metrics(
        totals.filter(is_supported_sql(settings, "most_players"))
        .withColumn("nbplayers", expr(f"least(most_players, {cap})"))
        .withColumn("in_doubt", expr("bit_count(player_bits) < nbplayers"))
        .drop("most_players", "player_bits"),
        doubtful_sizes="collect_set(if(in_doubt, k, NULL))",
    )
    confirmed = candidates.filter("NOT in_doubt").drop("in_doubt")
    if not metrics["doubtful_sizes"]:
        return confirmed

    ambiguous = candidates.filter("in_doubt").drop("in_doubt", "nbplayers")
    # Skip decks whose lower bound already reaches the cap, since none of their subsets can be ambiguous.
    decks_below_cap = decks.filter(f"bit_count(player_bits) < {cap}").select(
        *by, "deck_id"
    )
    exact_counts = count_players(
        plays, ambiguous, metrics["doubtful_sizes"], candidates, by, decks_below_cap
    )
    resolved = stage(
        ambiguous.join(exact_counts, [*by, "id"]).filter(is_supported_sql(settings))
    )
    return confirmed.unionByName(
        resolved.withColumn("nbplayers", expr(f"least(players, {cap})")).drop("players")
    )


def count_players(
    plays: DataFrame,
    subsets: DataFrame,
    sizes: Iterable[int],
    frequent_subsets: DataFrame,
    by: Sequence[str] = (),
    decks: DataFrame | None = None,
) -> DataFrame:
    """Compute the exact distinct ``players`` count for the given subsets only.

    ``frequent_subsets`` provides the ``decks`` count of every frequent subset, used to detect skewed
    join keys in the exploded rows. Pass ``decks`` to restrict the search when the decks that can
    contain the subsets are known.
    """
    deck_key = [*by, "deck_id"]
    subset_key = [*by, "id"]
    if decks is None:
        decks = plays.select(*deck_key).distinct()
    exploded = subsets_by_position(decks, "deck_id", sizes)
    key_counts = frequent_subsets.selectExpr(*subset_key, "decks AS count")
    deck_subsets = join_lookup(
        exploded, subsets.select(*subset_key), subset_key, "semi", key_counts
    )
    # A deck has at most 255 subsets, so the collected sets are bounded.
    ids_per_deck = deck_subsets.groupBy(*deck_key).agg(collect_set("id").alias("ids"))
    return (
        join_lookup(plays.select(*deck_key, "utag"), ids_per_deck, deck_key)
        .selectExpr(*by, "explode(ids) AS id", "utag")
        .groupBy(*subset_key)
        .agg(*aliased_exprs(players="count(DISTINCT utag)"))
    )


def aggregate_all_subsets(
    plays: DataFrame, sizes: Iterable[int], busy_decks: int = 1000
) -> DataFrame:
    """Compute every subset's totals and exact ``players`` count from staged totals per deck and player.

    Decks are partitioned by player before being exploded, so the (subset, player) rows are aggregated
    without a shuffle. To avoid skew, players with more than ``busy_decks`` decks are distributed across
    partitions instead.
    """
    skewed_players = (
        plays.groupBy("utag")
        .count()
        .filter(f"count > {busy_decks}")
        .selectExpr("utag", "true AS busy")
    )
    flagged_plays = join_lookup(plays, skewed_players, ["utag"], "left")
    exploded_dfs = (
        subsets_by_position(
            flagged_plays.filter("busy IS NULL"), "deck_id", sizes, together=["utag"]
        ),
        subsets_by_position(flagged_plays.filter("busy"), "deck_id", sizes),
    )
    regular_totals, skewed_totals = (
        roll_up(subsets, ["k", "id", "utag"]) for subsets in exploded_dfs
    )
    return roll_up(
        regular_totals.union(skewed_totals),
        ["k", "id"],
        *aliased_exprs(players="count(*)"),
    )
