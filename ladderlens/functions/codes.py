"""Helpers for packed strings of two-character card codes, such as ``091b2e`` for 09, 1b and 2e."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    expr,
    length,
    lit,
    regexp_extract_all,
    sort_array,
)

from ladderlens.functions.columns import ColumnOrName
from ladderlens.settings import DECK_SIZE

CODE_WIDTH = 2
DECK_LENGTH = DECK_SIZE * CODE_WIDTH


def codes_of(packed: ColumnOrName) -> Column:
    """Split a packed string into codes, in order. An odd trailing character is dropped; null gives an empty array."""
    return regexp_extract_all(
        coalesce(packed, lit("")), lit("(?s)" + "." * CODE_WIDTH), 0
    )


def distinct_codes(packed: ColumnOrName) -> Column:
    """Return the distinct codes as a sorted array."""
    return sort_array(array_distinct(codes_of(packed)))


def pack_codes(codes: ColumnOrName) -> Column:
    """Sort and concatenate an array of codes into an order-independent id."""
    return array_join(sort_array(codes), "")


def set_id(packed: ColumnOrName) -> Column:
    """Return a canonical id for the set of codes, ignoring order and duplicates."""
    return array_join(distinct_codes(packed), "")


def code_count(packed: ColumnOrName) -> Column:
    """Return the number of codes in a packed string."""
    return (length(packed) / CODE_WIDTH).cast("int")


def slots_sql(packed_col: str) -> list[str]:
    """Return a SQL expression for the code in each deck slot. Slots past the end of the string are empty."""
    return [
        f"substr({packed_col}, {slot * CODE_WIDTH + 1}, {CODE_WIDTH})"
        for slot in range(DECK_SIZE)
    ]


def holds(deck_id: str, code: str) -> Column:
    """Check whether any slot of the deck contains the code."""
    return expr(f"{code} IN ({', '.join(slots_sql(deck_id))})")


def canonical_deck_id(deck_col: str) -> Column:
    """Return a complete deck's codes sorted and packed, keeping duplicates, or null for any other deck length.

    Uses fixed-offset substrings to avoid a regex, since this runs for every battle.
    """
    cards_sql = f"array({', '.join(slots_sql(deck_col))})"
    return expr(
        f"if(length({deck_col}) = {DECK_LENGTH}, array_join(sort_array({cards_sql}), ''), NULL)"
    )
