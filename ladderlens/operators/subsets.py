"""Explode decks into their card subsets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from ladderlens.functions.codes import CODE_WIDTH, set_id, slots_sql
from ladderlens.session import get_parallelism
from ladderlens.settings import DECK_SIZE


def subsets_by_position(
    rows: DataFrame, packed: str, sizes: Iterable[int], together: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per combination of ``k`` positions in ``packed``, adding ``k`` and ``id``.

    ``packed`` contains up to eight sorted codes, so every id is also sorted. A duplicate card produces
    duplicate ids. Combinations are encoded as bitmasks over the positions, which keeps the expansion
    within whole-stage codegen.

    The output has about 100x the input rows, so aggregate by deck first. The input is repartitioned
    to a fixed partition count, because sizing by input bytes would give too few tasks; ``together``
    lists the partitioning columns. Decks are split into codes before that shuffle, otherwise the
    generated code would repeat the split for every mask.
    """
    sizes = set(sizes)
    masks = ", ".join(
        str(mask) for mask in range(1, 1 << DECK_SIZE) if mask.bit_count() in sizes
    )
    slot_exprs = [
        f"{code} AS _slot{slot}" for slot, code in enumerate(slots_sql(packed))
    ]
    masked_slots_sql = ", ".join(
        f"if((_mask & {1 << slot}) > 0, _slot{slot}, '')" for slot in range(DECK_SIZE)
    )
    return (
        rows.selectExpr(
            "*",
            *slot_exprs,
            f"shiftleft(1, int(length({packed}) div {CODE_WIDTH})) AS _masks",
        )
        .repartition(get_parallelism(rows.sparkSession), *together)
        .selectExpr("*", f"explode(array({masks})) AS _mask")
        .filter("_mask < _masks")
        .selectExpr(
            *rows.columns, "bit_count(_mask) AS k", f"concat({masked_slots_sql}) AS id"
        )
    )


def held_subsets(rows: DataFrame, packed: str, sizes: Iterable[int]) -> DataFrame:
    """Like `subsets_by_position`, but deduplicate the codes first so each subset appears once per row."""
    return subsets_by_position(
        rows.withColumn("_held", set_id(packed)), "_held", sizes
    ).drop("_held")


def leave_one_out(rows: DataFrame, packed: str) -> DataFrame:
    """Explode the non-empty ``packed`` into one row per code, adding it as ``card`` and the others as ``rest``."""
    return (
        rows.selectExpr(
            "*", f"explode(sequence(1, length({packed}), {CODE_WIDTH})) AS _start"
        )
        .selectExpr(
            "*",
            f"substr({packed}, _start, {CODE_WIDTH}) AS card",
            f"overlay({packed} PLACING '' FROM _start FOR {CODE_WIDTH}) AS rest",
        )
        .drop("_start")
    )
