"""Trace deck adoption cascades, in which players adopt a deck that recently beat them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
)
from ladderlens.operators.joins import broadcast_if_small, join_lookup
from ladderlens.plans.dataset import Dataset
from ladderlens.storage.scratch import stage, stage_with_metrics

_ADOPTION_KEYS = ["utag", "deck_id"]


def deck_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each player's first use of each deck back to the player it spread from."""
    return trace_adoptions(Dataset(spark, data_dir).sides())


def trace_adoptions(sides: DataFrame, within_days: int = 7) -> DataFrame:
    """Return one row per player and deck with the time of first use (``first_ts``), excluding practice games.

    ``source`` is the last opponent to beat the player with that deck in the preceding ``within_days`` days.
    ``origin`` is the root of the source chain, ``depth`` hops away. ``cascade_size`` counts the players whose
    use of the deck traces back to that origin, including the origin itself.
    """
    sides = stage(
        sides.filter("NOT game <=> 'practice'").select(
            *_ADOPTION_KEYS, "ts", "rec_id", "win", "opponent", "opposing_deck_id"
        )
    )
    first_uses = stage(
        sides.filter("deck_id IS NOT NULL")
        .groupBy(*_ADOPTION_KEYS)
        .agg(*aliased_exprs(first_ts="min(ts)"))
    )
    losses = sides.filter("win <= 0").selectExpr(
        "utag", "opposing_deck_id AS deck_id", "ts", "rec_id", "opponent"
    )
    sources = (
        join_lookup(losses, first_uses, _ADOPTION_KEYS)
        .filter(
            micros_between("ts", "first_ts").between(
                1, within_days * SECONDS_PER_DAY * MICROS_PER_SECOND
            )
        )
        .groupBy(*_ADOPTION_KEYS)
        .agg(*aliased_exprs(source="max_by(opponent, struct(ts, rec_id))"))
    )
    adopters = _resolve_origins(sources)
    adoptions = first_uses.join(
        broadcast_if_small(adopters), _ADOPTION_KEYS, "left"
    ).selectExpr(
        *_ADOPTION_KEYS,
        "first_ts",
        "source",
        "nvl(origin, utag) AS origin",
        "nvl(depth, 0) AS depth",
    )
    cascade_keys = ["deck_id", "origin"]
    with_counts = join_lookup(
        adoptions, adopters.groupBy(*cascade_keys).count(), cascade_keys, "left"
    )
    return with_counts.selectExpr(
        *adoptions.columns, "nvl(count, 0) + 1 AS cascade_size"
    )


def _resolve_origins(sources: DataFrame) -> DataFrame:
    """Find the root of each source chain by pointer jumping, which halves the chain length on every iteration."""
    chains = stage(sources.selectExpr("*", "source AS origin", "1 AS depth"))
    while True:
        next_hops = chains.selectExpr(
            "utag AS origin", "deck_id", "origin AS further", "depth AS steps"
        )
        chains, metrics = stage_with_metrics(
            join_lookup(chains, next_hops, ["origin", "deck_id"], "left").selectExpr(
                *sources.columns,
                "nvl(further, origin) AS origin",
                "depth + nvl(steps, 0) AS depth",
                "steps",
            ),
            moved="count(steps)",
        )
        chains = chains.drop("steps")
        if not metrics["moved"]:
            return chains
