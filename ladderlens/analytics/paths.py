"""Level-wise sequential pattern mining of the order in which players adopt decks.

A player's history contains each deck once, so the player supports a path if and only if its decks appear at increasing
positions. Each level generates candidate paths one deck longer and counts their support by equi-joining the shorter
paths' occurrences with the histories (Zaki, 2001). Candidates are pruned unless both of their overlapping subpaths are
frequent (Srikant and Agrawal, 1996).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import prepare_ordered_scan, running_row_number
from ladderlens.operators.ranking import first_per_group
from ladderlens.plans.dataset import Dataset
from ladderlens.session import get_parallelism
from ladderlens.storage.scratch import stage, stage_with_metrics

_PLAY_ORDER = ["ts", "round", "rec_id", "side"]
_LONGEST_TO_WALK = 256


def deck_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent deck adoption sequences, excluding practice games."""
    return mine_sequential_patterns(
        Dataset(spark, data_dir).sides().filter("NOT game <=> 'practice'")
    )


def mine_sequential_patterns(
    sides: DataFrame, min_players: int = 10, support_divisor: int = 1000
) -> DataFrame:
    """Return every path of two or more decks that meets the minimum support.

    A path needs at least ``min_players`` players and at least ``1 / support_divisor`` of all players. A player
    supports a path if they first used its decks in that order, with or without other decks in between.
    Returns the ``path`` as deck ids joined by ``>``, its number of ``decks`` and ``players``, and the
    ``confidence``: the path's support divided by the support of its prefix without the last deck.
    """
    plays = sides.filter("deck_id IS NOT NULL").select("utag", "deck_id", *_PLAY_ORDER)
    first_uses, metrics = stage_with_metrics(
        first_per_group(plays, ["utag", "deck_id"], _PLAY_ORDER),
        players="count(DISTINCT utag)",
    )
    min_support = max(min_players, -(-metrics["players"] // support_divisor))
    deck_counts = stage(first_uses.groupBy("deck_id").count())
    frequent_decks = deck_counts.filter(f"count >= {min_support}")
    frequent_first_uses = join_lookup(
        first_uses, frequent_decks.select("deck_id"), ["deck_id"], "semi", deck_counts
    )
    histories = (
        prepare_ordered_scan(frequent_first_uses, ["utag"], _PLAY_ORDER)
        .scan(place=running_row_number())
        .rows
    )
    histories = stage(histories.select("utag", "deck_id", "place"))
    lengths = stage(histories.groupBy("utag").count())
    paths = frequent_decks.selectExpr("array(deck_id) AS path", "count")
    candidates = _generate_candidate_pairs(histories, lengths, min_support)

    long_history_players = lengths.filter(f"count > {_LONGEST_TO_WALK}").selectExpr(
        "utag", "true AS is_long"
    )
    histories = join_lookup(histories, long_history_players, ["utag"], "left", lengths)
    occurrences = histories.selectExpr(
        "array(deck_id) AS path", "utag", "is_long", "place"
    )
    levels = []
    while not levels or not candidates.isEmpty():
        occurrences = stage(
            _match_candidate_paths(occurrences, paths, candidates, histories)
        )
        paths = stage(
            occurrences.groupBy("path", "came")
            .count()
            .filter(f"count >= {min_support}")
        )
        candidates = stage(_generate_candidate_extensions(paths))
        levels.append(paths)
    return reduce(DataFrame.union, levels).selectExpr(
        "array_join(path, '>') AS path",
        "size(path) AS decks",
        "count AS players",
        "count / came AS confidence",
    )


def _generate_candidate_pairs(
    histories: DataFrame, lengths: DataFrame, min_support: int
) -> DataFrame:
    """Generate candidate two-deck paths, a superset of the frequent pairs.

    The longest histories would produce most of the pairs, so up to ``min_support // 2`` of them are skipped and
    provisionally assumed to support every pair. No remaining history is longer than ``2 * support_divisor`` times
    the mean.
    """
    skipped_players, max_length = 0, 0
    # Safe to collect: n distinct lengths require on the order of n^2 history rows, so the histogram is small.
    for max_length, player_count in sorted(
        lengths.groupBy(col("count").alias("length")).count().collect(), reverse=True
    ):
        if skipped_players + player_count > min_support // 2:
            break
        skipped_players += player_count
    short_histories = join_lookup(
        histories,
        lengths.filter(f"count > {max_length}").select("utag"),
        ["utag"],
        "anti",
        lengths,
    )
    by_player = short_histories.repartition(
        get_parallelism(histories.sparkSession), "utag"
    ).groupBy("utag")
    return (
        by_player.agg(
            *aliased_exprs(
                decks="sort_array(collect_list(struct(place, deck_id))).deck_id"
            )
        )
        .selectExpr("decks", "posexplode(decks) AS (place, first)")
        .selectExpr("first", "explode(slice(decks, place + 2, size(decks))) AS deck_id")
        .groupBy("first", "deck_id")
        .count()
        .filter(f"count >= {min_support - skipped_players}")
        .selectExpr("array(first) AS path", "deck_id")
    )


def _generate_candidate_extensions(paths: DataFrame) -> DataFrame:
    """Generate candidate next decks for each path by joining its suffix to the prefixes of other frequent paths."""
    prefixes = paths.selectExpr(
        "slice(path, 1, size(path) - 1) AS overlap", "element_at(path, -1) AS deck_id"
    )
    # The collected lists are bounded: each contains a frequent deck at most once.
    decks_by_prefix = prefixes.groupBy("overlap").agg(
        *aliased_exprs(decks="collect_list(deck_id)")
    )
    suffixes = paths.selectExpr("path", "slice(path, 2, size(path)) AS overlap")
    return join_lookup(suffixes, decks_by_prefix, ["overlap"]).selectExpr(
        "path", "explode(decks) AS deck_id"
    )


def _match_candidate_paths(
    occurrences: DataFrame,
    paths: DataFrame,
    candidates: DataFrame,
    histories: DataFrame,
) -> DataFrame:
    """Return candidate path occurrences, with the last deck's position (``place``) and the prefix's support (``came``).

    A frequent path has hundreds of candidates, while most players have only a few later decks. Each occurrence is
    therefore shuffled once and joined to the rest of the player's history. Only long histories are probed once per
    candidate deck instead.
    """
    extensions = candidates.groupBy("path").agg(
        *aliased_exprs(decks="collect_list(deck_id)")
    )
    extensions = extensions.join(paths.selectExpr("path", "count AS came"), "path")
    extensions = stage(extensions.withColumn("number", monotonically_increasing_id()))
    probes = join_lookup(
        occurrences, extensions.drop("came"), ["path"], counts=paths
    ).selectExpr(
        "number",
        "utag",
        "place AS reached",
        "explode(if(is_long, decks, array(''))) AS wanted",
    )
    keyed_histories = histories.selectExpr("*", "if(is_long, deck_id, '') AS wanted")
    later_decks = probes.join(keyed_histories.hint("merge"), ["utag", "wanted"]).filter(
        "place > reached"
    )
    candidate_decks = extensions.selectExpr(
        "number", "explode(decks) AS deck_id", "path", "came"
    )
    matched = join_lookup(
        later_decks,
        candidate_decks,
        ["number", "deck_id"],
        counts=candidate_decks.withColumnRenamed("came", "count"),
    )
    return matched.selectExpr(
        "array_append(path, deck_id) AS path", "utag", "is_long", "place", "came"
    )
