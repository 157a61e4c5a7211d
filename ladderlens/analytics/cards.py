"""Card-level analytics: usage, synergies, counters, evolutions and balance changes.

All metrics use the distinct card codes in a side's deck, so a duplicate card counts once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    col,
    date_add,
    date_sub,
    explode,
    sequence,
)

from ladderlens.functions.codes import CODE_WIDTH, distinct_codes, holds
from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
    utc_day,
)
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.subsets import held_subsets, leave_one_out
from ladderlens.operators.totals import roll_up, stage_totals, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON
from ladderlens.storage.scratch import stage


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's usage and win ratio, joined with its catalog entry."""
    dataset = Dataset(spark, data_dir)
    return aggregate_card_usage(dataset.eligible_sides(), dataset.table("cards"))


def aggregate_card_usage(sides: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per played code, even if missing from the catalog, and per unplayed catalog card."""
    plays, total_sides = stage_totals(aggregate_sides(sides, ["deck_id", "utag"]))
    per_player = roll_up(
        plays.withColumn("code", explode(distinct_codes("deck_id"))), ["code", "utag"]
    )
    return (
        cards.join(
            roll_up(per_player, ["code"], *aliased_exprs(players="count(*)")),
            "code",
            "full",
        )
        .filter("count IS NOT NULL OR kind <> 'tower'")
        .fillna(0, ["count", "win", "players"])
        .drop("kind", "can_evolve")
        .selectExpr(
            "*",
            f"count / {max(total_sides, 1)} AS usage",
            "try_divide(win, count) AS win_ratio",
        )
    )


def card_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card pair's co-occurrence and win ratio with those of its individual cards."""
    return compute_pair_lift(
        Dataset(spark, data_dir).eligible_sides(), SEASON.min_count
    )


def compute_pair_lift(sides: DataFrame, min_count: int) -> DataFrame:
    """Compute each frequent pair's ``lift`` and the win ratios of its cards played together and separately."""
    itemsets, total_sides = find_frequent_itemsets(sides, (1, 2), min_count)
    pairs = itemsets.filter("k = 2").selectExpr(
        f"left(id, {CODE_WIDTH}) AS card_a",
        f"right(id, {CODE_WIDTH}) AS card_b",
        "count",
        "win",
    )
    for suffix in "ab":
        card_totals = itemsets.filter("k = 1").selectExpr(
            f"id AS card_{suffix}", f"count AS count_{suffix}", f"win AS win_{suffix}"
        )
        pairs = pairs.join(card_totals, f"card_{suffix}")
    return pairs.selectExpr(
        "card_a",
        "card_b",
        "count",
        "win",
        f"double(count) * {total_sides} / (double(count_a) * count_b) AS lift",
        "win / count AS ratio_together",
        *(
            f"try_divide(win_{suffix} - win, count_{suffix} - count) AS ratio_{suffix}_only"
            for suffix in "ab"
        ),
    )


def card_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form: decks containing card set X usually also contain card Y."""
    return mine_association_rules(
        Dataset(spark, data_dir).eligible_sides(), SEASON.min_count
    )


def mine_association_rules(
    sides: DataFrame,
    min_count: int,
    min_confidence: float = 0.5,
    max_antecedent: int = 3,
) -> DataFrame:
    """Split each frequent itemset into every ``antecedent`` and single-card ``consequent``, then filter by confidence."""
    itemsets, total_sides = find_frequent_itemsets(
        sides, range(1, max_antecedent + 2), min_count
    )
    return (
        leave_one_out(itemsets.filter("k > 1"), "id")
        .join(
            itemsets.filter(f"k <= {max_antecedent}").selectExpr(
                "id AS rest", "count AS antecedent_count"
            ),
            "rest",
        )
        .join(
            itemsets.filter("k = 1").selectExpr("id AS card", "count AS card_count"),
            "card",
        )
        .selectExpr(
            "rest AS antecedent",
            "card AS consequent",
            "count",
            "antecedent_count",
            "count / antecedent_count AS confidence",
            f"count / antecedent_count * {total_sides} / card_count AS lift",
        )
        .filter(col("confidence") >= min_confidence)
    )


def find_frequent_itemsets(
    sides: DataFrame, sizes: Iterable[int], min_count: int
) -> tuple[DataFrame, int]:
    """Return staged totals for the card sets found in at least ``min_count`` sides, and the total side count."""
    decks, total_sides = stage_totals(aggregate_sides(sides, ["deck_id"]))
    itemsets = roll_up(held_subsets(decks, "deck_id", sizes), ["k", "id"])
    return stage(itemsets.filter(f"count >= {min_count}")), total_sides


def card_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's results against each opposing card."""
    return build_card_matchup_matrix(Dataset(spark, data_dir).eligible_sides())


def build_card_matchup_matrix(sides: DataFrame) -> DataFrame:
    """Aggregate totals by ``card`` and ``against``.

    The two decks are exploded one at a time, with an aggregation in between, to avoid a fan-out of
    64 rows per side.
    """
    exploded_sides = sides.withColumn(
        "against", explode(distinct_codes("opposing_deck_id"))
    )
    deck_vs_card = aggregate_sides(
        exploded_sides, ["deck_id", "against"], ["count", "win", "advantage_sum"]
    )
    matrix = roll_up(
        deck_vs_card.withColumn("card", explode(distinct_codes("deck_id"))),
        ["card", "against"],
    )
    return matrix.selectExpr(
        "card", "against", "count", "win", "win / count AS win_ratio", "advantage_sum"
    )


def evolution_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift from evolving a card by comparing the same deck with and without the evolution."""
    return compute_evolution_uplift(Dataset(spark, data_dir).eligible_sides())


def compute_evolution_uplift(sides: DataFrame) -> DataFrame:
    """Compute each card's evolved and unevolved win ratios as weighted averages over decks played both ways.

    A deck with ``e`` evolved and ``p`` plain (unevolved) sides has the Mantel-Haenszel weight ``e * p / (e + p)``.
    """
    strata = (
        aggregate_sides(sides, ["deck_id", "evo"])
        .withColumn("code", explode(distinct_codes("deck_id")))
        .withColumn("evolved", array_contains(distinct_codes("evo"), col("code")))
        .groupBy("deck_id", "code")
        .agg(
            *aliased_exprs(
                e="sum(if(evolved, count, 0))",
                e_win="sum(if(evolved, win, 0))",
                p="sum(if(evolved, 0, count))",
                p_win="sum(if(evolved, 0, win))",
            )
        )
    )
    return (
        strata.filter("e > 0 AND p > 0")
        .selectExpr("*", "double(e) * p / (e + p) AS weight")
        .groupBy("code")
        .agg(
            *aliased_exprs(
                decks="count(*)",
                evolved_sides="sum(e)",
                plain_sides="sum(p)",
                evolved_ratio="sum(weight * e_win / e) / sum(weight)",
                plain_ratio="sum(weight * p_win / p) / sum(weight)",
            )
        )
    )


def balance_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a card's usage and win ratio in the week before and the week after each balance change."""
    dataset = Dataset(spark, data_dir)
    return compute_balance_change_impact(
        dataset.eligible_sides(), dataset.table("balance_changes")
    )


def compute_balance_change_impact(
    sides: DataFrame, changes: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return one row per change, with ``count``, ``usage`` and ``ratio`` for the periods before and after it.

    Each change is exploded into the calendar days its window overlaps. This turns the range join into an
    equi-join whose output is partially aggregated before the shuffle.
    """
    effective_day = utc_day("effective_at")
    change_days = changes.select("change_id", "code", "effective_at").withColumn(
        "day",
        explode(
            sequence(
                date_sub(effective_day, window_days),
                date_add(effective_day, window_days),
            )
        ),
    )
    window_micros = window_days * SECONDS_PER_DAY * MICROS_PER_SECOND
    period_stats = (
        join_lookup(
            sides.select(utc_day("ts").alias("day"), "ts", "deck_id", "win"),
            change_days,
            ["day"],
        )
        .filter(
            micros_between("effective_at", "ts").between(
                -window_micros, window_micros - 1
            )
        )
        .withColumn("held", holds("deck_id", "code"))
        .groupBy(
            "change_id",
            *aliased_exprs(period="if(ts < effective_at, 'before', 'after')"),
        )
        .agg(
            *aliased_exprs(
                count="count_if(held)",
                usage="count_if(held) / count(*)",
                ratio="avg(if(held, win, NULL))",
            )
        )
    )
    pivot_exprs = {
        f"{metric}_{period}": f"max(if(period = '{period}', {metric}, NULL))"
        for metric in ("count", "usage", "ratio")
        for period in ("before", "after")
    }
    return (
        changes.select("change_id", "code", "kind")
        .join(
            period_stats.groupBy("change_id").agg(*aliased_exprs(**pivot_exprs)),
            "change_id",
            "left",
        )
        .fillna(0, ["count_before", "count_after"])
    )
