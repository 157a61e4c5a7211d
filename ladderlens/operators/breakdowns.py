"""Play counts and win rates of each full deck, broken down by evolution and tower."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from ladderlens.functions.codes import distinct_codes
from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.rates import rounded_percent
from ladderlens.operators.totals import roll_up

_EMPTY_BREAKDOWN_SQL = (
    "cast(array() AS array<struct<code: string, count: bigint, winrate: double>>)"
)


def aggregate_loadout_codes(plays: DataFrame) -> DataFrame:
    """Aggregate ``count``, ``won`` and ``winrate`` by deck, ``part`` (evo or tower) and ``code``.

    ``plays`` holds totals keyed by at least ``deck_id``, ``evo`` and ``tower``. A code counts once per
    side, even if the side lists it more than once.
    """
    unpivoted = plays.selectExpr(
        "deck_id",
        "count",
        "won",
        "stack(2, 'evo', evo, 'tower', tower) AS (part, packed)",
    )
    exploded = unpivoted.filter("packed <> ''").withColumn(
        "code", explode(distinct_codes("packed"))
    )
    return roll_up(exploded, ["deck_id", "part", "code"]).withColumn(
        "winrate", rounded_percent("won", "count")
    )


def with_breakdowns(subsets: DataFrame, plays: DataFrame) -> DataFrame:
    """Add ``evos`` and ``towers``, joined on ``id``: arrays of (code, count, winrate) structs sorted by code.

    Subsets smaller than a full deck get empty arrays.
    """
    return with_breakdowns_from_totals(subsets, aggregate_loadout_codes(plays))


def with_breakdowns_from_totals(
    subsets: DataFrame, code_totals: DataFrame
) -> DataFrame:
    """Add the same columns as `with_breakdowns`, using the precomputed output of `aggregate_loadout_codes`."""
    agg_template = (
        "sort_array(collect_list(if(part = '{}', struct(code, count, winrate), NULL)))"
    )
    breakdowns = code_totals.groupBy(*aliased_exprs(id="deck_id")).agg(
        *aliased_exprs(
            evos=agg_template.format("evo"), towers=agg_template.format("tower")
        )
    )
    return subsets.join(breakdowns, "id", "left").withColumns(
        {
            name: expr(f"coalesce({name}, {_EMPTY_BREAKDOWN_SQL})")
            for name in ("evos", "towers")
        }
    )
