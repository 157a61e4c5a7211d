"""Find the Nash equilibrium of deck choice: a mix of supported decks that no supported deck beats on average.

The solver uses optimistic gradient ascent (Popov, 1980). Each deck has a non-negative weight, which is updated
by its payoff against all weighted decks. The game is symmetric, so the weights need no normalization, and each
iteration is a single message-passing step over the matchup graph. Only the weights are shuffled; the matchups
stay in place. As long as the weights stay bounded, their average over the iterations converges to an equilibrium.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ladderlens.functions.columns import aliased_exprs
from ladderlens.graphs.propagation import Graph, PropagationStep
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.totals import (
    stage_totals,
    find_supported_decks,
    aggregate_sides,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.storage.scratch import stage

# The step size starts large to eliminate weak decks quickly, and decays whenever the weights grow too much.
_INITIAL_STEP_SIZE = 0.5
_STEP_DECAY_FACTOR = 0.7
_MAX_GROWTH = 2
# After this many steps without a decay, few decks remain active. The step size then grows until the next decay.
_PATIENCE = 60
_STEP_GROWTH_FACTOR = 1.25
# Later steps count more in the average. ``value`` is the deck's weight, and ``received`` its weighted payoff.
_STATE_UPDATES = {
    "steps": "steps + 1",
    "last_lead": "received",
    "summed": "summed + pow(steps + 1, 2) * value",
    "summed_lead": "summed_lead + pow(steps + 1, 2) * received",
}


def meta_equilibrium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supported deck's share of the equilibrium mix alongside its observed play share."""
    return find_equilibrium(Dataset(spark, data_dir).eligible_sides(), SEASON)


def find_equilibrium(
    sides: DataFrame, settings: Settings, tolerance: float = 9.9e-4
) -> DataFrame:
    """Return each supported deck's ``played_share``, ``mix_share`` and expected ``ratio_against_mix``.

    Head-to-head win ratios are Laplace-smoothed: (wins + 1) / (battles + 2). No deck's ratio against the
    mix exceeds 0.5 by more than ``tolerance``.
    """
    matchups = stage(
        sides.selectExpr("deck_id", "opposing_deck_id AS against", "utag", "win")
    )
    decks, total_sides = stage_totals(
        find_supported_decks(matchups, settings).select("deck_id", "count")
    )
    payoffs = aggregate_sides(
        matchups.filter("deck_id <> against"), ["deck_id", "against"]
    )
    for join_key in ("deck_id", "against"):
        payoffs = join_lookup(
            payoffs, decks.select("deck_id").toDF(join_key), [join_key], "semi"
        )
    payoffs = payoffs.selectExpr(
        "deck_id", "against", "(win + 1) / (count + 2) - 0.5D AS lead"
    )
    return decks.join(solve_game(decks, payoffs, tolerance), "deck_id").selectExpr(
        "deck_id",
        "count",
        f"count / {total_sides} AS played_share",
        "mix_share",
        "0.5D + lead AS ratio_against_mix",
    )


def solve_game(decks: DataFrame, payoffs: DataFrame, tolerance: float) -> DataFrame:
    """Return each deck's ``mix_share`` and its payoff against that mix, ``lead``, which is at most ``tolerance``.

    ``payoffs`` holds the ``lead`` of each ``deck_id`` ``against`` another, in both directions. Missing pairs are 0.
    """
    self_loops = decks.selectExpr("deck_id", "deck_id", "0D")
    edges = stage(
        payoffs.selectExpr(
            "against AS source", "deck_id AS target", "lead AS weight"
        ).union(self_loops)
    )
    # Decks with many lopsided matchups get a smaller effective step size.
    vertex_aggs = aliased_exprs(
        degree="count(*)", swing="0.01 + sqrt(sum(weight * weight))"
    )
    graph = Graph(edges, edges.groupBy(*aliased_exprs(name="target")).agg(*vertex_aggs))

    def reset_accumulators(state: DataFrame) -> DataFrame:
        return state.withColumns(dict.fromkeys(_STATE_UPDATES, lit(0.0)))

    state, step_size, has_step_grown, is_growth_disabled = (
        reset_accumulators(graph.start("1D")),
        _INITIAL_STEP_SIZE,
        False,
        False,
    )
    initial_energy = energy = state.select(F.sum("swing")).first()[0]
    while True:
        update_sql = f"greatest(0D, value + {step_size}D / swing * (2 * received - if(steps = 0, received, last_lead)))"
        state, prev_energy = (
            graph.advance(
                state,
                PropagationStep("weight * source_value", update_sql, _STATE_UPDATES),
            ),
            energy,
        )
        energy, steps, total_weight, max_payoff = state.selectExpr(
            "sum(swing * value * value)",
            "max(steps)",
            "nvl(sum(summed), 1)",
            "nvl(max(summed_lead), 0)",
        ).first()
        if max_payoff <= tolerance * total_weight:
            output_exprs = (
                "name AS deck_id",
                f"summed / {total_weight}D AS mix_share",
                f"summed_lead / {total_weight}D AS lead",
            )
            return graph.with_names(state).selectExpr(*output_exprs)
        if energy > _MAX_GROWTH * initial_energy:
            state = reset_accumulators(
                state.withColumn(
                    "value", col("value") * (initial_energy / energy) ** 0.5
                )
            )
            step_size = step_size * _STEP_DECAY_FACTOR
            is_growth_disabled = has_step_grown
        elif steps > _PATIENCE and energy <= prev_energy and not is_growth_disabled:
            step_size = step_size * _STEP_GROWTH_FACTOR
            has_step_grown = True
