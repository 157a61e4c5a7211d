"""Branch-and-bound search for the best lineups of three supported decks with no cards in common.

Decks are ranked and split into blocks. A *cell* is a triple of blocks, and the summed scores of those blocks' top
decks are an upper bound on any lineup in it. Tasks search the cells in batches, highest bound first, until no
remaining cell can improve the current top N. The result is exact, but only a few deck triples are evaluated.

A *staple* is a card found in more than a third of the decks in some block. Cells dominated by a staple would have
high bounds but no valid lineups, so decks are grouped by staple, each group is split into its own blocks, and no
cell uses the same staple group twice.
"""

from __future__ import annotations

import heapq
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    desc,
    lit,
    row_number,
    when,
)

from ladderlens.functions.codes import distinct_codes
from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.totals import find_supported_decks
from ladderlens.plans.dataset import Dataset
from ladderlens.session import register_pickle_by_value, get_parallelism
from ladderlens.settings import DECK_SIZE, SEASON
from ladderlens.sources.tables import create_literal_df
from ladderlens.storage.scratch import stage, stage_with_metrics

register_pickle_by_value(__name__)

# (staple group, block index within the group). Group 0 contains the decks without a staple.
Block = tuple[int, int]
Cell = tuple[Block, Block, Block]

_LINEUP_SCHEMA = (
    "deck_a string, deck_b string, deck_c string, points bigint, count bigint"
)
_WAVE_GROWTH = 8
_MAX_CELLS_PER_WAVE = 32_768
_MAX_STAPLES = 12


def duel_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best lineups of three supported decks with no cards in common, one deck per duel round."""
    return find_top_lineups(
        find_supported_decks(Dataset(spark, data_dir).eligible_sides(), SEASON)
    )


def find_top_lineups(
    decks: DataFrame, top_n: int = 1000, block_size: int = 256
) -> DataFrame:
    """Rank lineups by total ``points`` (each deck's wins per thousand, truncated), then by ``count`` and deck ids."""
    spark = decks.sparkSession
    scored = decks.select(
        "deck_id",
        "count",
        *aliased_exprs(points="1000 * win div count"),
        distinct_codes("deck_id").alias("codes"),
    )
    score_order = [desc("points"), desc("count")]
    ranked = prepare_ordered_scan(
        scored.filter(f"size(codes) = {DECK_SIZE}"), [], [*score_order, "deck_id"]
    ).scan(rank=running_row_number())
    grouped = prepare_ordered_scan(
        _with_staple_index(stage(ranked.rows), block_size), ["staple"], ["rank"]
    ).scan(place=running_row_number())
    deck_blocks = stage(
        grouped.rows.selectExpr("*", f"(place - 1) div {block_size} AS block")
    )
    cell_queue = _CellQueue(deck_blocks.filter(f"(place - 1) % {block_size} = 0"))
    lineup_order = [*score_order, "deck_a", "deck_b", "deck_c"]
    top_lineups = create_literal_df(spark, [], _LINEUP_SCHEMA)
    min_score = (-np.inf, 0)
    batch_size = 1
    while batch := cell_queue.take(batch_size, min_score):
        cell_blocks = [
            (cell_id, role, *block)
            for cell_id, cell in enumerate(batch)
            for role, block in enumerate(cell)
        ]
        cell_blocks = create_literal_df(
            spark, cell_blocks, "cell int, role int, staple int, block bigint"
        )
        cell_decks = deck_blocks.join(broadcast(cell_blocks), ["staple", "block"])
        candidates = _search_cells(cell_decks, top_n, min_score[0])
        top_lineups, metrics = stage_with_metrics(
            top_lineups.union(candidates).orderBy(*lineup_order).limit(top_n),
            found="count(*)",
            last="min(struct(points, count))",
        )
        if metrics["found"] == top_n:
            min_score = tuple(metrics["last"])
        batch_size = min(batch_size * _WAVE_GROWTH, _MAX_CELLS_PER_WAVE)
    return top_lineups.select(
        row_number().over(Window.orderBy(*lineup_order)).alias("rank"), "*"
    )


def _with_staple_index(ranked: DataFrame, block_size: int) -> DataFrame:
    """Add the index of each deck's first ``staple``, or 0 if it has none. Staples of higher-ranked blocks come first."""
    block_cards = ranked.selectExpr(
        f"(rank - 1) div {block_size} AS block", "explode(codes) AS code"
    )
    frequent_cards = (
        block_cards.groupBy("block", "code").count().filter(f"3 * count > {block_size}")
    )
    staples = (
        frequent_cards.groupBy("code")
        .agg(*aliased_exprs(first="min(struct(block, -count))"))
        .orderBy("first", "code")
    )
    conditions = [
        array_contains("codes", row.code) for row in staples.take(_MAX_STAPLES)
    ]
    return ranked.withColumn(
        "staple",
        coalesce(
            *(when(condition, i) for i, condition in enumerate(conditions, 1)), lit(0)
        ),
    )


class _CellQueue:
    """Priority queue of sorted block triples, highest upper bound first. Each block's top deck is fetched lazily."""

    def __init__(self, block_leaders: DataFrame) -> None:
        self._leaders, self._fetched = block_leaders, 0
        self._standings: dict[Block, tuple[int, int]] = {}
        self._queue: list[tuple[tuple[int, int], Cell]] = []
        self._fetch(1)
        for cell in combinations_with_replacement(sorted(self._standings), 3):
            if all(
                staple == 0 or cell.count((staple, block)) == 1
                for staple, block in cell
            ):
                self._push(cell)

    def take(self, max_cells: int, min_score: tuple[float, int]) -> list[Cell]:
        """Pop up to ``max_cells`` cells whose upper bound on (points, count) is at least ``min_score``."""
        self._fetch(
            max((block for _, cell in self._queue for _, block in cell), default=0)
            + max_cells
            + 1
        )
        batch = []
        while (
            self._queue
            and len(batch) < max_cells
            and self._queue[0][0] <= (-min_score[0], -min_score[1])
        ):
            _, cell = heapq.heappop(self._queue)
            batch.append(cell)
            # Block indices are incremented from last to first, so each cell has one predecessor and is enqueued once.
            for role, (staple, block) in enumerate(cell):
                self._push((*cell[:role], (staple, block + 1), *cell[role + 1 :]))
                if block:
                    break
        return batch

    def _push(self, cell: Cell) -> None:
        if list(cell) == sorted(cell) and all(
            block in self._standings for block in cell
        ):
            priority = tuple(
                -sum(self._standings[block][i] for block in cell) for i in (0, 1)
            )
            heapq.heappush(self._queue, (priority, cell))

    def _fetch(self, num_blocks: int) -> None:
        new_leaders = self._leaders.filter(
            f"block >= {self._fetched} AND block < {num_blocks}"
        )
        self._standings |= {
            row[:2]: row[2:]
            for row in new_leaders.select(
                "staple", "block", "points", "count"
            ).collect()
        }
        self._fetched = max(self._fetched, num_blocks)


def _search_cells(cell_decks: DataFrame, top_n: int, min_points: float) -> DataFrame:
    def search(decks: pa.Table) -> pa.Table:
        return _search_cell(top_n, min_points, decks)

    by_cell = cell_decks.repartition(
        get_parallelism(cell_decks.sparkSession), "cell"
    ).groupBy("cell")
    return by_cell.applyInArrow(search, _LINEUP_SCHEMA)


def _search_cell(top_n: int, min_points: float, decks: pa.Table) -> pa.Table:
    """Return a cell's top lineups, choosing one deck per ``role`` in ascending (``staple``, ``place``) order."""
    decks = decks.sort_by("deck_id")
    role, staple, points, count = (
        decks[name].to_numpy() for name in ("role", "staple", "points", "count")
    )
    sort_key = (staple.astype(np.int64) << 48) + decks["place"].to_numpy()
    codes = pc.list_flatten(decks["codes"]).combine_chunks().dictionary_encode()
    incidence = np.zeros((len(decks), len(codes.dictionary)), np.float32)
    incidence[np.repeat(np.arange(len(decks)), DECK_SIZE), codes.indices.to_numpy()] = 1
    is_valid_pair = (incidence @ incidence.T == 0) & (sort_key[:, None] < sort_key)
    best = np.empty((0, 3), np.intp)
    for first in sorted(np.flatnonzero(role == 0), key=sort_key.item):
        second_decks, third_decks = (
            np.flatnonzero(is_valid_pair[first] & (role == role_id))
            for role_id in (1, 2)
        )
        meets_threshold = (
            points[first] + points[second_decks, None] + points[third_decks]
            >= min_points
        )
        second_idx, third_idx = np.nonzero(
            is_valid_pair[np.ix_(second_decks, third_decks)] & meets_threshold
        )
        lineups = np.column_stack(
            [
                np.full(len(second_idx), first),
                second_decks[second_idx],
                third_decks[third_idx],
            ]
        )
        best = np.concatenate([best, np.sort(lineups, axis=1)])
        best = best[
            np.lexsort(
                [*best.T[::-1], -count[best].sum(axis=1), -points[best].sum(axis=1)]
            )[:top_n]
        ]
        if len(best) == top_n:
            min_points = points[best[-1]].sum()
    id_columns = {
        f"deck_{suffix}": decks["deck_id"].take(best[:, slot])
        for slot, suffix in enumerate("abc")
    }
    return pa.table(
        {
            **id_columns,
            "points": points[best].sum(axis=1),
            "count": count[best].sum(axis=1),
        }
    )
