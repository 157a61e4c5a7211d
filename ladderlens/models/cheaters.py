"""Train a cheater classifier on moderator verdicts, so that unreviewed accounts can be queued for moderation."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    get,
    lit,
    lower,
)

from ladderlens.functions.columns import aliased_exprs
from ladderlens.models.suspicion import compute_account_signals
from ladderlens.operators.dedup import clean_sightings
from ladderlens.operators.sides import to_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import LAST_TWO_WEEKS_START, SEASON
from ladderlens.storage.scratch import stage_with_metrics

_CLASS_LABELS = ("fair", "bot", "thrower")


def cheater_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict whether each moderated account is a bot or a thrower, training on verdicts before the last two weeks."""
    dataset = Dataset(spark, data_dir)
    sides = to_sides(
        clean_sightings(dataset.table("moderated_battles"), SEASON), SEASON
    )
    return predict_cheaters(
        sides, dataset.table("account_reviews"), LAST_TWO_WEEKS_START
    )


def predict_cheaters(
    sides: DataFrame, reviews: DataFrame, train_until: datetime
) -> DataFrame:
    """Return each account's ``sides``, ``bot_probability``, ``thrower_probability`` and their sum, ``probability``.

    A random forest is trained on the `compute_account_signals` features of accounts with a conclusive verdict
    before ``train_until``. The latest such verdict is the label, ``known_verdict``. The latest verdict from
    ``train_until`` on, ``later_verdict``, is only passed through for evaluation. The probabilities are null
    if the training data has fewer than two classes.
    """
    valid_reviews = reviews.withColumn("verdict", lower("verdict")).filter(
        col("verdict").isin(*_CLASS_LABELS)
    )
    latest_sql = "max_by(verdict, if({}, struct(reviewed_at, review_id), NULL))"
    verdicts = (
        valid_reviews.withColumn("is_known", col("reviewed_at") < lit(train_until))
        .groupBy("utag")
        .agg(
            *aliased_exprs(
                known_verdict=latest_sql.format("is_known"),
                later_verdict=latest_sql.format("NOT is_known"),
            )
        )
    )
    signals = compute_account_signals(sides)
    signals_with_verdicts = signals.join(verdicts, "utag", "left")
    accounts, metrics = stage_with_metrics(
        signals_with_verdicts, kinds="count(DISTINCT known_verdict)"
    )
    class_probs = lit(None).cast("array<double>")
    if metrics["kinds"] > 1:
        features = array_to_vector(
            array(*(col(name).cast("double") for name in signals.drop("utag").columns))
        )
        accounts = accounts.withColumn("features", features)
        label = array_position(lit(list(_CLASS_LABELS)), col("known_verdict")) - 1
        training = accounts.filter("known_verdict IS NOT NULL").select(
            "features", label.alias("label")
        )
        model = RandomForestClassifier(
            numTrees=200, maxDepth=8, minInstancesPerNode=2, seed=0
        ).fit(training)
        accounts, class_probs = model.transform(accounts), vector_to_array(
            col("probability")
        )
    bot_prob, thrower_prob = (
        get(array_append(class_probs, 0.0), _CLASS_LABELS.index(name))
        for name in ("bot", "thrower")
    )
    return accounts.select(
        *("utag", "sides", "known_verdict", "later_verdict"),
        bot_prob.alias("bot_probability"),
        thrower_prob.alias("thrower_probability"),
        (bot_prob + thrower_prob).alias("probability"),
    )
