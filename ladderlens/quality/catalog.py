"""Validate played decks against the card catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from ladderlens.functions.codes import DECK_LENGTH, codes_of, pack_codes
from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.plans.dataset import Dataset

# Problem type -> SQL for a side's candidate codes. Each is reported unless the catalog marks it as valid.
_CANDIDATE_CODES_BY_PROBLEM = {
    "deck_length": f"if(length(deck) = {DECK_LENGTH}, array(), array(''))",
    "unknown_card": "cards",
    "repeated_card": "filter(cards, (code, earlier) -> array_position(cards, code) <= earlier)",
    "evo_not_in_deck": "filter(evo, code -> NOT array_contains(cards, code))",
    "cannot_evolve": "evo",
    "unknown_tower": "tower",
}
_VALID_CODE_CONDITIONS = {
    "unknown_card": "kind <> 'tower'",
    "cannot_evolve": "can_evolve",
    "unknown_tower": "kind = 'tower'",
}


def deck_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each side's deck, evolutions and tower against the card catalog."""
    dataset = Dataset(spark, data_dir)
    return validate_against_catalog(dataset.sides(), dataset.table("cards"))


def validate_against_catalog(sides: DataFrame, cards: DataFrame) -> DataFrame:
    """Return one row per side and ``problem``, with the invalid ``codes``. Valid sides produce no rows."""
    candidate_codes = (
        sides.withColumns(
            {name: codes_of(name) for name in ("evo", "tower")}
            | {"cards": codes_of("deck")}
        )
        .select("rec_id", "side", *aliased_exprs(**_CANDIDATE_CODES_BY_PROBLEM))
        .unpivot(
            ["rec_id", "side"], list(_CANDIDATE_CODES_BY_PROBLEM), "problem", "codes"
        )
        # With a plain explode, Spark would infer a filter that evaluates every array a second time.
        .selectExpr("rec_id", "side", "problem", "explode_outer(codes) AS code")
        .filter("code IS NOT NULL")
    )
    valid_codes = (
        cards.select("code", *aliased_exprs(**_VALID_CODE_CONDITIONS))
        .unpivot("code", None, "problem", "cleared")
        .filter("cleared")
    )
    return (
        join_lookup(candidate_codes, valid_codes, ["problem", "code"], "anti")
        .groupBy("rec_id", "side", "problem")
        .agg(pack_codes(collect_set("code")).alias("codes"))
    )
