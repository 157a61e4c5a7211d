"""Confidence intervals for leaderboard ranks, using a Poisson bootstrap clustered by player.

A player's battles are not independent, so each resample assigns weights per player. Weights are derived from
a hash of the player's tag, so they are generated where needed and never shuffled.

Subsets are split into blocks in id order, so each deck's subsets span few blocks. A deck's weighted player sums are
computed once per block and added to all of its subsets in that block. The sums are then shuffled twice as arrays:
by subset size and resample to rank across blocks, and back by block to compute the percentiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.standings import explode_ranked_subsets, rank_all_subsets
from ladderlens.plans.dataset import Dataset
from ladderlens.session import register_pickle_by_value, get_parallelism
from ladderlens.settings import SEASON, Settings
from ladderlens.storage.scratch import stage

register_pickle_by_value(__name__)

_SUBSETS_PER_BLOCK = 4096
_APPEARANCES_PER_SALT = 20_000_000
_ROWS_PER_CHUNK = 1024
_SUMS_SCHEMA = "k int, resample int, block bigint, first int, sums binary"
_BOUNDS_SCHEMA = (
    "place bigint, ratio_low double, ratio_high double, rank_low int, rank_high int"
)
# SplitMix64 constants: the increment, and the finalizer's (shift, multiplier) pairs.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def rank_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 90% bootstrap confidence intervals for each subset's win ratio and rank."""
    return bootstrap_ranks(Dataset(spark, data_dir).plays(), SEASON)


def bootstrap_ranks(
    plays: DataFrame,
    settings: Settings,
    resamples: int = 299,
    tail: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Return each supported subset's ``rank``, with bootstrap bounds for its win ratio and rank.

    ``plays`` holds staged totals per deck and player. ``tail`` is the fraction of resamples beyond each bound. Within
    a resample, a subset with zero weight has ratio 0, ties share the minimum rank, and the support threshold is
    not reapplied. The result depends on ``seed``, but not on row order or partitioning.
    Ranking one resample takes about 60 bytes of memory per supported subset of a given size.
    """
    tail_count = round(tail * (resamples + 1))
    if not 1 <= tail_count <= resamples / 2:
        raise ValueError(
            "tail must be below a half, and hold at least one of the resamples"
        )
    width = _SUBSETS_PER_BLOCK
    ranked = _assign_blocks(rank_all_subsets(plays, settings), width)
    sums = _build_block_memberships(plays, ranked, settings, seed, width).mapInArrow(
        partial(_compute_weighted_sums, resamples, width), _SUMS_SCHEMA
    )
    ranked_resamples = sums.groupBy("k", "resample").applyInArrow(
        _rank_resample, f"{_SUMS_SCHEMA}, ranks binary"
    )
    bounds = ranked_resamples.groupBy("block", "k").applyInArrow(
        lambda block_resamples: _compute_percentile_bounds(
            tail_count, width, block_resamples
        ),
        _BOUNDS_SCHEMA,
    )
    return ranked.join(bounds.hint("merge"), "place").selectExpr(
        "k",
        "id",
        "int(rank) AS rank",
        "count",
        "win",
        "ratio_low",
        "ratio_high",
        "rank_low",
        "rank_high",
    )


def poisson_weights(players: np.ndarray, resamples: int) -> np.ndarray:
    """Generate an independent Poisson(1) weight per player hash and resample, each from 16 random bits."""
    bits = players.view(np.uint64)[:, None] + _GOLDEN_GAMMA * np.arange(
        -(-resamples // 4), dtype=np.uint64
    )
    for shift, multiplier in _SPLITMIX_STEPS:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    cdf_thresholds = np.round(
        2**16 * np.cumsum([math.exp(-1) / math.factorial(value) for value in range(10)])
    )
    inverse_cdf = np.repeat(
        np.arange(10, dtype=np.uint8), np.diff(cdf_thresholds, prepend=0).astype(int)
    )
    return inverse_cdf.take(bits.view(np.uint16))[:, :resamples]


def _assign_blocks(ranked: DataFrame, width: int) -> DataFrame:
    """Stage the subsets with a ``block`` and a zero-based index ``place``, contiguous by size within each block."""
    numbered = (
        prepare_ordered_scan(ranked, [], ["id"]).scan(nth=running_row_number()).rows
    )
    place_expr = f"block * {width} + row_number() OVER (PARTITION BY block ORDER BY k, id) - 1 AS place"
    return stage(
        numbered.selectExpr(
            *ranked.columns, f"(nth - 1) div {width} AS block"
        ).selectExpr("*", place_expr)
    )


def _build_block_memberships(
    plays: DataFrame, ranked: DataFrame, settings: Settings, seed: int, width: int
) -> DataFrame:
    """Pair each chunk of a deck's ``players`` with its ``subsets`` in a block, encoded as ``k * width + slot``.

    Blocks are salted in proportion to their subset appearances. A block's rows are contiguous within each partition.
    """
    deck_counts = stage(plays.groupBy("deck_id").count())
    hot_decks = deck_counts.selectExpr(
        "deck_id", f"count div {_ROWS_PER_CHUNK} + 1 AS pieces"
    ).filter("pieces > 1")
    player_chunks = (
        join_lookup(plays, hot_decks, ["deck_id"], "left", deck_counts)
        .withColumn("player", expr(f"xxhash64({seed}, utag)"))
        .groupBy("deck_id", *aliased_exprs(piece="pmod(player, nvl(pieces, 1))"))
        .agg(*aliased_exprs(players="collect_list(struct(player, count, win))"))
    )
    # A deck has at most 255 subsets, which bounds the size of the collected lists.
    subset_lists = (
        explode_ranked_subsets(
            deck_counts.select("deck_id"),
            ranked.withColumn("rank", col("place")),
            settings,
        )
        .groupBy("deck_id", *aliased_exprs(block=f"rank div {width}"))
        .agg(*aliased_exprs(subsets=f"collect_list(int(k * {width} + rank % {width}))"))
    )
    block_counts = ranked.groupBy("block").agg(*aliased_exprs(count="sum(count)"))
    salt_counts = block_counts.selectExpr(
        "block", f"count div {_APPEARANCES_PER_SALT} + 1 AS salts"
    )
    return (
        join_lookup(
            join_lookup(player_chunks, subset_lists, ["deck_id"], counts=deck_counts),
            salt_counts,
            ["block"],
            counts=block_counts,
        )
        .selectExpr(
            "block",
            "pmod(xxhash64(deck_id, piece), salts) AS salt",
            "players",
            "subsets",
        )
        .repartition(get_parallelism(plays.sparkSession), "block", "salt")
        .sortWithinPartitions("block")
        .drop("salt")
    )


def _compute_weighted_sums(
    resamples: int, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield weighted subset counts and wins per block, size and resample, as arrays starting at slot ``first``."""
    for block, chunks in groupby(_iter_block_chunks(batches), itemgetter(0)):
        sums = np.zeros((width, 2, resamples))
        sizes = np.zeros(width, int)
        for _, chunk in chunks:
            deck_sums = _compute_deck_sums(chunk["players"], resamples)
            k, slots = np.divmod(chunk["subsets"].flatten().to_numpy(), width)
            sizes[slots] = k
            deck_indices = np.repeat(
                np.arange(len(chunk)), chunk["subsets"].value_lengths()
            )[np.argsort(slots)]
            unique_slots, decks_per_slot = np.unique(slots, return_counts=True)
            for list_indices, item_indices in _group_by_length(decks_per_slot):
                sums[unique_slots[list_indices]] += deck_sums[
                    deck_indices[item_indices]
                ].sum(axis=1)
        for k in np.unique(sizes[sizes > 0]):
            first_slot, last_slot = np.flatnonzero(sizes == k)[[0, -1]]
            sums_by_resample = _downcast_ints(sums[first_slot : last_slot + 1]).T
            yield pa.record_batch(
                {
                    "k": np.full(resamples, k, np.int32),
                    "resample": np.arange(resamples, dtype=np.int32),
                    "block": np.full(resamples, block),
                    "first": np.full(resamples, first_slot, np.int32),
                    "sums": list(map(_serialize_ints, sums_by_resample)),
                }
            )


def _iter_block_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield single-block chunks with few enough players and subsets for all their resamples to fit in memory."""
    for batch in batches:
        blocks = batch["block"].to_numpy()
        player_counts, subset_counts = (
            batch[name].value_lengths().to_numpy() for name in ("players", "subsets")
        )
        split_points = (
            np.flatnonzero(
                np.diff(blocks)
                | np.diff(
                    np.cumsum(player_counts + subset_counts) // (4 * _ROWS_PER_CHUNK)
                )
            )
            + 1
        )
        for start, end in pairwise([0, *split_points, len(batch)]):
            yield blocks[start], batch[start:end]


def _compute_deck_sums(players: pa.ListArray, resamples: int) -> np.ndarray:
    """Compute the weighted count and win sums for each player list and resample."""
    player_hashes, counts, wins = (
        column.to_numpy() for column in players.flatten().flatten()
    )
    totals = np.array([counts, wins], float)
    weights = poisson_weights(player_hashes, resamples)
    sums = np.empty((len(players), 2, resamples))
    for list_indices, item_indices in _group_by_length(
        players.value_lengths().to_numpy()
    ):
        sums[list_indices] = np.ascontiguousarray(
            totals[:, item_indices].swapaxes(0, 1)
        ) @ weights[item_indices].astype(float)
    return sums


def _group_by_length(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each distinct length, yield the list indices and a matrix of their items' indices in the flattened array."""
    offsets = np.cumsum(lengths) - lengths
    for length in np.unique(lengths):
        list_indices = np.flatnonzero(lengths == length)
        yield list_indices, offsets[list_indices, None] + np.arange(length)


def _rank_resample(parts: pa.Table) -> pa.Table:
    """Merge each block's partial ``sums`` for one size and resample, and add ``ranks`` computed across all blocks."""
    rows, ratios = [], []
    for _, block_rows in groupby(
        sorted(parts.to_pylist(), key=itemgetter("block", "first")), itemgetter("block")
    ):
        row, *other_rows = block_rows
        if other_rows:
            partial_sums = [
                (part["first"] - row["first"], _deserialize_ints(part["sums"], 2))
                for part in (row, *other_rows)
            ]
            sums = np.zeros(
                (2, max(offset + part.shape[1] for offset, part in partial_sums)),
                np.int64,
            )
            for offset, part in partial_sums:
                sums[:, offset : offset + part.shape[1]] += part
            row["sums"] = _serialize_ints(_downcast_ints(sums))
        rows.append(row)
        ratios.append(_compute_win_ratios(row["sums"]))
    _, inverse_indices, tie_counts = np.unique(
        np.concatenate(ratios), return_inverse=True, return_counts=True
    )
    ranks = _downcast_ints(len(inverse_indices) - np.cumsum(tie_counts) + 1)[
        inverse_indices
    ]
    serialized_ranks = list(
        map(_serialize_ints, np.split(ranks, np.cumsum(list(map(len, ratios)))[:-1]))
    )
    return pa.Table.from_pylist(rows, parts.schema).append_column(
        "ranks", pa.array(serialized_ranks)
    )


def _compute_percentile_bounds(
    tail_count: int, width: int, block_resamples: pa.Table
) -> pa.Table:
    """Return the ``tail_count``-th lowest and highest ratio and rank for each subset of one size in one block."""
    ratios = np.column_stack(
        [_compute_win_ratios(sums) for sums in block_resamples["sums"].to_pylist()]
    )
    ranks = np.column_stack(
        [
            _deserialize_ints(ranks, 1)[0].astype(np.int32)
            for ranks in block_resamples["ranks"].to_pylist()
        ]
    )
    bounds = {
        "place": width * block_resamples["block"][0].as_py()
        + block_resamples["first"][0].as_py()
        + np.arange(len(ratios))
    }
    for name, samples in {"ratio": ratios, "rank": ranks}.items():
        samples.sort()
        bounds |= {
            f"{name}_low": samples[:, tail_count - 1],
            f"{name}_high": samples[:, -tail_count],
        }
    return pa.table(bounds)


def _compute_win_ratios(sums: bytes) -> np.ndarray:
    counts, wins = _deserialize_ints(sums, 2).astype(float)
    return np.divide(wins, counts, out=np.zeros(len(wins)), where=counts != 0)


def _downcast_ints(numbers: np.ndarray) -> np.ndarray:
    """Cast integer values to the smallest signed dtype that can hold them."""
    return numbers.astype(
        np.min_scalar_type(-1 - int(np.abs(numbers).max())).newbyteorder("<")
    )


def _serialize_ints(numbers: np.ndarray) -> bytes:
    return bytes([numbers.itemsize]) + numbers.tobytes()


def _deserialize_ints(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data, f"<i{data[0]}", offset=1).reshape(rows, -1)
