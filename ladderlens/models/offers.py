"""Exact top-N maximum inner product search over player and deck vectors, with norm-based pruning.

Decks are sorted by descending L2 norm and split into blocks, which are scored in waves of doubling size.
A dot product is bounded by the product of the two norms, so a player is pruned once no remaining deck could enter
their top N (Teflioudi et al., 2015). Rarely played decks have small norms, so most players are pruned early.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.ranking import top_n_per_group
from ladderlens.session import register_pickle_by_value, get_parallelism
from ladderlens.sources.tables import create_literal_df
from ladderlens.storage.scratch import stage, stage_with_metrics

register_pickle_by_value(__name__)

# Scores are rounded to millionths. Smaller differences are noise, so they count as ties and the lower place wins.
_SCORE_SCALE = 1_000_000
_PLAYERS_PER_BLOCK = 2048
_OFFER_SCHEMA = "utag string, deck_id string, place bigint, points bigint"


def find_top_offers(
    players: DataFrame, decks: DataFrame, top_n: int, block_size: int = 1024
) -> DataFrame:
    """Return the ``rank``, ``deck_id`` and ``score`` of the ``top_n`` unplayed decks for each ``utag``.

    ``decks`` needs a factor vector ``traits`` and a unique ``place``; the lower place wins a tie. ``players`` needs
    a factor vector ``taste`` of the same dimension, and ``tried``, the places of the decks already played.
    """
    by_norm = prepare_ordered_scan(
        _with_l2_norm(decks, "traits"), [], [desc("length"), "place"]
    ).scan(nth=running_row_number())
    block_expr = f"(nth - 1) div {block_size} AS block"
    deck_blocks = stage(
        by_norm.rows.selectExpr("deck_id", "place", "traits", "length", block_expr)
    )
    active_players, metrics = stage_with_metrics(
        _with_l2_norm(players.select("utag", "taste", "tried"), "taste"), n="count(*)"
    )
    top_offers = create_literal_df(
        players.sparkSession, [], f"{_OFFER_SCHEMA}, rank int"
    )
    start = 0
    num_blocks = -(-deck_blocks.count() // block_size)
    while start < num_blocks and metrics["n"]:
        wave = range(start, min(2 * start + 1, num_blocks))
        candidates = _score_wave(
            active_players, metrics["n"], deck_blocks, wave, top_n
        ).unionByName(top_offers.drop("rank"))
        top_offers = stage(
            top_n_per_group(candidates, ["utag"], [desc("points"), "place"], top_n)
        )
        start = wave.stop
        if start < num_blocks:
            improvable = _filter_improvable_players(
                active_players,
                top_offers.filter(f"rank = {top_n}"),
                deck_blocks.filter(f"block >= {start}"),
            )
            active_players, metrics = stage_with_metrics(improvable, n="count(*)")
    return top_offers.selectExpr(
        "utag", "rank", "deck_id", f"points / {_SCORE_SCALE} AS score"
    )


def _with_l2_norm(rows: DataFrame, vector: str) -> DataFrame:
    return rows.withColumn(
        "length",
        expr(f"sqrt(aggregate({vector}, 0D, (sum, x) -> sum + double(x) * x))"),
    )


def _filter_improvable_players(
    seekers: DataFrame, nth_offers: DataFrame, remaining_decks: DataFrame
) -> DataFrame:
    """Keep players who have fewer than N offers, or whose Nth offer a remaining deck could still outrank."""
    max_norm, min_place = remaining_decks.selectExpr(
        "max(length)", "min(place)"
    ).first()
    upper_bound = f"struct(bigint(round({_SCORE_SCALE} * length * {max_norm}D + 1e-3)), {-min_place}L)"
    thresholds = nth_offers.selectExpr(
        "utag", "struct(points AS col1, -place AS col2) AS floor"
    )
    return (
        seekers.join(thresholds, "utag", "left")
        .filter(f"floor IS NULL OR {upper_bound} > floor")
        .drop("floor")
    )


def _score_wave(
    seekers: DataFrame, count: int, blocked: DataFrame, wave: range, top_n: int
) -> DataFrame:
    """Return the ``top_n`` offers per player for each block in ``wave``. ``count`` is the number of players."""
    num_shards = -(-count // _PLAYERS_PER_BLOCK)
    block_ids_expr = f"sequence({wave[0]}L, {wave[-1]}L)"
    player_side = seekers.selectExpr(
        "*",
        f"pmod(hash(utag), {num_shards}) AS shard",
        f"explode({block_ids_expr}) AS block",
    )
    deck_side = blocked.filter(col("block").between(wave[0], wave[-1]))
    deck_side = deck_side.selectExpr(
        "*", f"explode(sequence(0, {num_shards - 1})) AS shard"
    )
    num_partitions = min(get_parallelism(seekers.sparkSession), num_shards * len(wave))
    group_keys = ["shard", "block"]
    player_side, deck_side = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (player_side, deck_side)
    )

    def score_block(players: pa.Table, decks: pa.Table) -> pa.Table:
        return _top_n_in_block(players, decks.sort_by("place"), top_n)

    return player_side.cogroup(deck_side).applyInArrow(score_block, _OFFER_SCHEMA)


def _top_n_in_block(players: pa.Table, decks: pa.Table, top_n: int) -> pa.Table:
    """Select each player's top unplayed decks with a matrix product and a partial sort. ``decks`` must be sorted by place."""
    deck_factors = pc.list_flatten(decks["traits"]).to_numpy().reshape(len(decks), -1)
    player_factors = (
        pc.list_flatten(players["taste"]).to_numpy().reshape(-1, deck_factors.shape[1])
    )
    scores = np.rint(_SCORE_SCALE * (player_factors.astype(float) @ deck_factors.T))
    sort_keys = np.arange(len(decks)) - scores * len(decks)
    tried_idx = (
        pc.index_in(pc.list_flatten(players["tried"]), decks["place"])
        .fill_null(-1)
        .to_numpy()
    )
    sort_keys[
        pc.list_parent_indices(players["tried"]).to_numpy()[tried_idx >= 0],
        tried_idx[tried_idx >= 0],
    ] = np.inf
    top_idx = np.argpartition(sort_keys, min(top_n, len(decks)) - 1, axis=1)[:, :top_n]
    rows, cols = np.nonzero(np.take_along_axis(sort_keys, top_idx, axis=1) < np.inf)
    offers = decks.select(["deck_id", "place"]).take(top_idx[rows, cols])
    scored = offers.append_column(
        "points", pa.array(scores[rows, top_idx[rows, cols]].astype(np.int64))
    )
    return scored.add_column(0, "utag", players["utag"].take(rows))
