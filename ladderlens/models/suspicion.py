"""Anomaly detection for bots and deliberate losses, so that they can be excluded from the leaderboard.

There are no labels, so each account gets an outlier score based on five signals.
Each signal is converted to a robust z-score, and only deviations in the suspicious direction count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_seconds, when

from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.rates import finite_or_null
from ladderlens.functions.times import SECONDS_PER_DAY
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.leaderboard import rank_subsets
from ladderlens.operators.ordered import prepare_ordered_scan, previous_value
from ladderlens.operators.totals import SUBSET_MEASURES, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.storage.scratch import stage, stage_with_metrics

# Maps each signal to the minimum scale of its z-score. Without this floor, a signal that is 0 for most
# accounts would make any other value look extreme.
_SIGNALS = {
    "steady_share": 0.05,
    "idle_share": 0.05,
    "mean_elixir": 0.5,
    "top_opponent_share": 0.05,
    "thrown_share": 0.05,
}
# Pseudo-count added to the denominator of each share, so that a short history cannot look extreme by chance.
_PRIOR_SIDES = 10
_IQR_PER_STDDEV = 1.349


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts for bot-like play or deliberate losses."""
    return score_accounts(Dataset(spark, data_dir).sides())


def best_decks_fair_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the leaderboard, excluding battles that involve a flagged account."""
    return rank_fair_play(Dataset(spark, data_dir).sides(), SEASON)


def rank_fair_play(sides: DataFrame, settings: Settings) -> DataFrame:
    """Apply `rank_subsets` to the eligible battles between accounts that `score_accounts` does not flag."""
    scoring_cols = ("game", "ts", "rec_id", "side", "touch", "elixir", "round")
    ranking_cols = ("eligible", "deck_id", "advantage", "league", "ctrophies")
    sides = stage(sides.select("utag", "opponent", "win", *scoring_cols, *ranking_cols))
    fair_sides = exclude_account_battles(
        sides.filter("eligible").drop(*scoring_cols),
        score_accounts(sides).filter("flagged"),
    )
    return rank_subsets(
        stage(aggregate_sides(fair_sides, ["deck_id", "utag"], SUBSET_MEASURES)),
        settings,
    )


def exclude_account_battles(sides: DataFrame, accounts: DataFrame) -> DataFrame:
    """Drop both sides of the accounts' battles, since a deliberate loss also inflates the winning deck's win rate."""
    tags = stage(accounts.select("utag"))
    for join_key in ("utag", "opponent"):
        sides = join_lookup(sides, tags.toDF(join_key), [join_key], "anti")
    return sides


def score_accounts(sides: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return one row per account, with an outlier score and five signals from `compute_account_signals`.

    ``score`` is the L2 norm of the signals' positive z-scores, ``main_signal`` names the largest one, and an
    account is ``flagged`` if its score is at least ``threshold``. Signals are smoothed with a pseudo-count, so
    accounts with a short history need stronger evidence to be flagged.
    """
    accounts, quartiles = stage_with_metrics(
        compute_account_signals(sides).select("utag", "sides", *_SIGNALS),
        **{
            name: f"approx_percentile(if(sides > 0, {name}, NULL), array(0.25, 0.5, 0.75))"
            for name in _SIGNALS
        },
    )
    z_scores = {}
    for name, min_scale in _SIGNALS.items():
        q1, median, q3 = quartiles[name] or [0.0] * 3
        scale = max((q3 - q1) / _IQR_PER_STDDEV, min_scale)
        z_scores[name] = f"greatest(({name} - {median}D) / {scale}D, 0)"
    z_scores["mean_elixir"] += f" * sides / (sides + {_PRIOR_SIDES})"
    score_expr = f"sqrt({' + '.join(f'pow({z}, 2)' for z in z_scores.values())})"
    signal_structs = ", ".join(
        f"named_struct('z', {z}, 'name', '{name}')" for name, z in z_scores.items()
    )
    return accounts.selectExpr("*", f"{score_expr} AS score").selectExpr(
        "*",
        f"if(score > 0, greatest({signal_structs}).name, NULL) AS main_signal",
        f"score >= {threshold} AS flagged",
    )


def compute_account_signals(sides: DataFrame) -> DataFrame:
    """Compute behavioral signals per account from non-practice ``sides``. All are 0 if the account has none.

    * ``steady_share``: share of battles with nearly the same interval as the previous one, suggesting a timer;
    * ``idle_share``: share of battles in which the player was inactive;
    * ``mean_elixir`` and ``elixir_spread``: the mean and standard deviation of wasted elixir;
    * ``same_elixir_share``: share of battles with nearly the same wasted elixir as the previous one;
    * ``top_opponent_share``: share of rematches against the most frequent opponent;
    * ``thrown_share``: the highest net losses to a single opponent, excluding the first, as a share of battles;
    * ``net_loss_share``: net losses to all opponents, as a share of battles;
    * ``daily_rhythm``: 0 for play spread evenly over the day, and near 1 for play at one time of day.
    """
    order_by = ["second", "rec_id", "side"]
    activity = sides.withColumns(
        {
            "second": unix_seconds("ts"),
            "elixir": finite_or_null("elixir"),
            "practice": expr("game <=> 'practice'"),
        }
    ).select(
        "utag", "practice", *order_by, "opponent", "win", "touch", "elixir", "round"
    )
    lagged = (
        prepare_ordered_scan(activity, ["utag", "practice"], order_by)
        .scan(
            second_before=previous_value("second"),
            elixir_before=previous_value("elixir"),
        )
        .scan(pause_before=previous_value(expr("second - second_before")))
    )
    angle = f"2 * pi() * second / {SECONDS_PER_DAY}"
    opponent_totals = lagged.rows.groupBy("utag", "practice", "opponent").agg(
        *aliased_exprs(
            count="count(*)",
            # Count a multi-round duel once, by its first round.
            meetings="count_if(round <= 1)",
            net_losses="count_if(round <= 1 AND win <= 0) - count_if(round <= 1 AND win > 0)",
            steady="count_if(pause_before > 0 AND abs(second - second_before - pause_before) <= 2 + pause_before / 50)",
            idle="count_if(touch <> 1)",
            wasted="sum(elixir)",
            wasted_squares="sum(elixir * elixir)",
            measured="count(elixir)",
            same_elixir="count_if(abs(elixir - elixir_before) <= 0.2)",
            east=f"sum(cos({angle}))",
            north=f"sum(sin({angle}))",
        )
    )
    smoothed_count = f"(sum(count) + {_PRIOR_SIDES})"
    mean_elixir = "try_divide(sum(wasted), sum(measured))"
    signals = {
        "sides": "sum(count)",
        "steady_share": f"sum(steady) / {smoothed_count}",
        "idle_share": f"sum(idle) / {smoothed_count}",
        "mean_elixir": mean_elixir,
        "elixir_spread": f"sqrt(try_divide(sum(wasted_squares), sum(measured)) - pow({mean_elixir}, 2))",
        "same_elixir_share": f"sum(same_elixir) / {smoothed_count}",
        "top_opponent_share": f"greatest(max(meetings) - 1, 0) / {smoothed_count}",
        "thrown_share": f"greatest(max(net_losses) - 1, 0) / {smoothed_count}",
        "net_loss_share": f"sum(net_losses) / {smoothed_count}",
        "daily_rhythm": "hypot(sum(east), sum(north)) / sum(count)",
    }
    non_practice_aggs = (
        F.max(when(~col("practice"), finite_or_null(name))).alias(name)
        for name in signals
    )
    return (
        opponent_totals.groupBy("utag", "practice")
        .agg(*aliased_exprs(**signals))
        .groupBy("utag")
        .agg(*non_practice_aggs)
        .fillna(0)
    )
