"""Unpivot battles into sides: one row per player per battle."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ladderlens.functions.codes import canonical_deck_id
from ladderlens.settings import Settings
from ladderlens.sources.schemas import PLAYER_FIELDS


def to_sides(battles: DataFrame, settings: Settings) -> DataFrame:
    """Explode each flattened battle into two rows: ``side`` 0 for the first player and 1 for the second.

    Each row has the battle's columns, the player's fields without their 0/1 suffix, and:

    * ``opponent``: the other player's tag;
    * ``deck_id`` and ``opposing_deck_id``: the sorted decks, null if incomplete;
    * ``win``: the winner flag from this side's perspective, not validated;
    * ``advantage``: the player's strength minus the opponent's.
    """
    fields = [
        name
        for name in PLAYER_FIELDS
        if name != "utag" and f"{name}0" in battles.columns
    ]
    winner_flag_side = 1 if settings.winner_is_index else 0
    return (
        battles.selectExpr("*", "explode(array(0, 1)) AS side")
        .selectExpr(
            "*",
            *(f"if(side = 0, {name}0, {name}1) AS {name}" for name in fields),
            # Recover the tags from the deduplication key, so that cleaning does not shuffle two copies of them.
            "if(side = low_side, tag_low, tag_high) AS utag",
            "if(side = low_side, tag_high, tag_low) AS opponent",
            "if(side = 0, deck1, deck0) AS opposing_deck",
            f"if(side = {winner_flag_side}, winner, 1 - winner) AS win",
            "if(side = 0, strength0 - strength1, strength1 - strength0) AS advantage",
        )
        .withColumns(
            {
                "deck_id": canonical_deck_id("deck"),
                "opposing_deck_id": canonical_deck_id("opposing_deck"),
            }
        )
        .drop(*(f"{name}{side}" for name in PLAYER_FIELDS for side in (0, 1)))
    )


def to_eligible_sides(battles: DataFrame, settings: Settings) -> DataFrame:
    """Return the sides of the battles marked ``eligible``."""
    return to_sides(battles.filter("eligible"), settings)
