"""Predict player churn from battle activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, lit

from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
)
from ladderlens.operators.totals import aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import LAST_TWO_WEEKS_START
from ladderlens.storage.scratch import stage, stage_with_metrics

# Inactivity is a stronger churn signal for players who used to play regularly. None of these features
# drifts as the history grows, so a model trained at one cutoff generalizes to the next.
_FEATURES = (
    "ln(idle_days)",
    "least(idle_days, 14)",
    "ln(habit)",
    "ln(1 + (idle_days - 1) * habit)",
    "ln(1 + days_of_last_week)",
    "ln(1 + days_of_last_month)",
)


def player_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which players will not battle in the season's last two weeks."""
    return predict_churn(Dataset(spark, data_dir).sides(), LAST_TWO_WEEKS_START)


def predict_churn(
    sides: DataFrame, cutoff: datetime, horizon_days: int = 14
) -> DataFrame:
    """For each player seen before ``cutoff``, predict the ``probability`` of no battle in the next ``horizon_days``.

    The model is trained on features as of one horizon earlier, whose labels are known by the
    cutoff. ``churned``, the ground truth, is only passed through for evaluation.
    """
    day = floor(
        micros_between(lit(cutoff), "ts") / (SECONDS_PER_DAY * MICROS_PER_SECOND)
    )
    activity = stage(
        aggregate_sides(sides.withColumn("day", day), ["utag", "day"], ["count"])
    )
    training, metrics = stage_with_metrics(
        _build_player_features(activity, -horizon_days, horizon_days).selectExpr(
            "features", "int(churned) AS label"
        ),
        players="count(*)",
        churned="count_if(label = 1)",
    )
    players = _build_player_features(activity, 0, horizon_days)
    if 0 < metrics["churned"] < metrics["players"]:
        players = LogisticRegression(regParam=0.01).fit(training).transform(players)
        probability = vector_to_array(col("probability"))[1]
    else:
        # The training data has fewer than two classes, so fall back to a heuristic based on days of inactivity.
        probability = expr(f"idle_days / (idle_days + {horizon_days})")
    return players.select("utag", "sides", "churned", probability.alias("probability"))


def _build_player_features(
    activity: DataFrame, as_of_day: int, horizon_days: int
) -> DataFrame:
    """Build each player's features as of the start of ``as_of_day``, and the churn label for the following horizon."""
    return (
        activity.selectExpr("utag", "count", f"{as_of_day} - day AS age")
        .groupBy("utag")
        .agg(
            *aliased_exprs(
                sides="sum(if(age > 0, count, 0))",
                churned=f"NOT bool_or(age <= 0 AND age > -{horizon_days})",
                idle_days="min(if(age > 0, age, NULL))",
                habit="count_if(age > 0) / (max(age) - min(if(age > 0, age, NULL)) + 7)",
                days_of_last_week="count_if(age BETWEEN 1 AND 7)",
                days_of_last_month="count_if(age BETWEEN 1 AND 28)",
            )
        )
        .filter("sides > 0")
        .withColumn("features", array_to_vector(expr(f"array({', '.join(_FEATURES)})")))
    )
