"""Flatten and filter sightings, the raw match records before deduplication."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ladderlens.functions.columns import with_pushdown_barrier
from ladderlens.functions.times import parse_utc_timestamp
from ladderlens.sources.schemas import PLAYER_FIELDS, WARCLAN_FIELDS

# Deduplication key for exact duplicates, independent of which player reported the match.
MATCH_KEY = ("date", "round", "tag_low", "tag_high")
# Deduplication key for near duplicates, whose timestamps differ. Elixir values are ordered by player tag.
FINGERPRINT = ("round", "tag_low", "tag_high", "elixir_low", "elixir_high")

IS_VALID = "ts IS NOT NULL AND utag0 IS NOT NULL AND utag1 IS NOT NULL"


def flatten_sightings(battles: DataFrame) -> DataFrame:
    """Add the timestamp ``ts``, the deduplication key columns, and the first two players' fields.

    Player fields are suffixed with 0 or 1, as in ``utag0``, and numeric nulls are filled with 0.
    Flattening lets Catalyst prune unused columns from the scan and from every shuffle.
    """
    player_columns = [
        f"{_coalesce_zero_sql(f'get(players, {side}).{name}', dtype)} AS {name}{side}"
        for side in (0, 1)
        for name, dtype in PLAYER_FIELDS.items()
    ]
    return (
        battles.fillna(0, ["round", "winner"])
        .selectExpr("*", *player_columns)
        .withColumn("ts", with_pushdown_barrier(parse_utc_timestamp("date")))
        .selectExpr(
            "*",
            "least(utag0, utag1) AS tag_low",
            "greatest(utag0, utag1) AS tag_high",
            "if(utag0 < utag1, 0, 1) AS low_side",
            "if(utag0 < utag1, elixir0, elixir1) AS elixir_low",
            "if(utag0 < utag1, elixir1, elixir0) AS elixir_high",
        )
    )


def filter_valid_sightings(battles: DataFrame) -> DataFrame:
    """Flatten the battles and keep rows with a valid timestamp and two non-null player tags."""
    return flatten_sightings(battles).filter(IS_VALID)


def filter_played_after(sightings: DataFrame, cutoff: datetime) -> DataFrame:
    """Keep the sightings of battles played strictly after ``cutoff``."""
    return sightings.filter(is_dated_on_or_after(cutoff) & (col("ts") > lit(cutoff)))


def is_dated_on_or_after(cutoff: datetime) -> Column:
    """Build a predicate on the ``date`` string that matches every valid date at or after ``cutoff``.

    Valid dates sort lexicographically at second precision. Unlike a filter on ``ts``, this predicate
    is pushed down to the scan, which can then skip the row groups of older battles.
    """
    return col("date") >= cutoff.astimezone(UTC).replace(tzinfo=None).isoformat(
        timespec="seconds"
    )


def fill_null_numbers(battles: DataFrame) -> DataFrame:
    """Fill numeric nulls in nested battle records with 0. A null player or ``warclan`` stays null."""
    return battles.fillna(0, ["round", "winner"]).withColumns(
        {
            "players": F.expr(
                f"transform(players, player -> {_fill_struct_nulls_sql('player', PLAYER_FIELDS)})"
            ),
            "warclan": F.expr(_fill_struct_nulls_sql("warclan", WARCLAN_FIELDS)),
        }
    )


def _fill_struct_nulls_sql(struct: str, fields: Mapping[str, str]) -> str:
    values = ", ".join(
        f"'{name}', {_coalesce_zero_sql(f'{struct}.{name}', dtype)}"
        for name, dtype in fields.items()
    )
    return f"if({struct} IS NULL, NULL, named_struct({values}))"


def _coalesce_zero_sql(expr: str, dtype: str) -> str:
    return f"coalesce({expr}, 0)" if dtype in ("int", "double") else expr
