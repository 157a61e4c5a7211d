"""Logistic regression models of battle outcomes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, tanh, transform

from ladderlens.functions.codes import codes_of
from ladderlens.functions.columns import aliased_exprs
from ladderlens.models.logistic import fit_logistic_regression, log_odds
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import LAST_TWO_WEEKS_START, SEASON, Settings
from ladderlens.storage.scratch import stage

# Pre-battle differences, side 0 minus side 1, scaled so that regularization affects them about as much as a card.
# Those not bounded by the eligibility rules go through tanh, so that a corrupt value cannot distort the fit.
_DIFFERENCE_FEATURES = {
    "strength_lead": "4 * (strength0 - strength1)",
    "trophy_lead": "4 * tanh((double(trophies0) - trophies1) / 2000)",
    "league_lead": "4 * tanh((double(league0) - league1) / 8)",
    "best_league_lead": "4 * tanh((double(bestleague0) - bestleague1) / 8)",
}
_MIN_PROBABILITY = 1e-6


def card_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each card's effect on the odds of winning, controlling for the other cards and strength."""
    return estimate_card_effects(Dataset(spark, data_dir).clean_battles(), SEASON)


def estimate_card_effects(
    battles: DataFrame, settings: Settings, l2_penalty: float = 5.0
) -> DataFrame:
    """Estimate the ``odds_ratio`` of each card code and of one level of ``advantage`` from eligible battles.

    The weights minimize the total logistic loss plus ``l2_penalty`` times the sum of squared weights.
    The ``battles`` column counts the battles in which the feature differs between the two sides.
    """
    examples = battles.filter("eligible").select(
        _label(settings),
        codes_of("deck0").alias("own"),
        codes_of("deck1").alias("opposing"),
        *aliased_exprs(advantage="strength0 - strength1"),
    )
    weights = fit_logistic_regression(examples, ["advantage"], l2_penalty)
    return weights.selectExpr("feature", "uses AS battles", "exp(weight) AS odds_ratio")


def win_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a win prediction model on pre-battle features and score the last two weeks."""
    return predict_winners(
        Dataset(spark, data_dir).clean_battles(), SEASON, LAST_TWO_WEEKS_START
    )


def predict_winners(
    battles: DataFrame,
    settings: Settings,
    train_until: datetime,
    l2_penalty: float = 20.0,
) -> DataFrame:
    """Predict the ``probability`` that side 0 wins each eligible battle at or after ``train_until``.

    The features are both sides' cards, evolutions and tower, and the differences in strength, trophies and
    league. For the scored battles, ``label`` (the true outcome) is only passed through for evaluation.
    """
    examples = stage(
        battles.filter("eligible").select(
            "rec_id",
            _label(settings),
            (col("ts") < lit(train_until)).alias("is_training"),
            _loadout_tokens(0).alias("own"),
            _loadout_tokens(1).alias("opposing"),
            *aliased_exprs(**_DIFFERENCE_FEATURES),
        )
    )
    weights = fit_logistic_regression(
        examples.filter("is_training"), list(_DIFFERENCE_FEATURES), l2_penalty
    )
    scored = log_odds(
        examples.filter("NOT is_training"),
        ["rec_id", "label"],
        list(_DIFFERENCE_FEATURES),
        weights,
    )
    probability = 0.5 + (0.5 - _MIN_PROBABILITY) * tanh(col("log_odds") / 2)
    return scored.select("rec_id", "label", probability.alias("probability"))


def _label(settings: Settings) -> Column:
    return expr(
        f"int({'1 - winner' if settings.winner_is_index else 'winner'} > 0) AS label"
    )


def _loadout_tokens(side: int) -> Column:
    """Return a side's cards, evolutions and tower as a single array of feature tokens."""

    def prefixed_tokens(field: str) -> Column:
        return transform(
            codes_of(f"{field}{side}"), lambda code: concat(lit(f"{field} "), code)
        )

    return concat(
        codes_of(f"deck{side}"), prefixed_tokens("evo"), prefixed_tokens("tower")
    )
