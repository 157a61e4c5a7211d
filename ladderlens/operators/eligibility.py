"""Eligibility rules for deck statistics. A battle is ineligible if either player fails a check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ladderlens.functions.codes import DECK_LENGTH
from ladderlens.settings import Settings


def has_complete_decks() -> Column:
    """Check that both decks contain exactly eight card codes."""
    return expr(f"length(deck0) <=> {DECK_LENGTH} AND length(deck1) <=> {DECK_LENGTH}")


def strength_gap() -> Column:
    """Return the absolute difference between the players' mean card levels."""
    return expr("abs(strength0 - strength1)")


def is_balanced(max_gap: float | Column) -> Column:
    """Check that the strengths differ by at most ``max_gap``. A NaN gap fails the check."""
    return strength_gap() <= max_gap


def both_active() -> Column:
    """Check that both players were active during the battle."""
    return expr("touch0 = 1 AND touch1 = 1")


def both_reached_league(min_league: int | Column) -> Column:
    """Check that both players' best league is at least ``min_league``."""
    return expr("least(bestleague0, bestleague1)") >= min_league


def with_eligibility(battles: DataFrame, settings: Settings) -> DataFrame:
    """Add a non-null ``eligible`` flag that is true if a flattened battle passes all four checks."""
    is_comparable = is_balanced(settings.max_strength_gap) & both_reached_league(
        settings.min_best_league
    )
    return battles.withColumn(
        "eligible", has_complete_decks() & both_active() & is_comparable
    )
