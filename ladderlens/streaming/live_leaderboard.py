"""Maintain a live leaderboard from the stream of clean battles, as a table and as the JSON report.

The pipeline uses two queries, because a single stream cannot both deduplicate and keep updating totals.
The first aggregates each micro-batch of clean battles by deck. The second merges those aggregates into keyed state,
expands the deck totals to subsets, and appends the changed subsets to the stored statistics. State is keyed by deck,
since there are about a hundred times as many subsets and most never reach minimum support. A batch's writes therefore
scale with its own decks, regardless of history length. It still reads all deck totals and all supported subsets.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, expr, lit

from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.rates import rounded_percent
from ladderlens.functions.times import SECONDS_PER_DAY
from ladderlens.operators.breakdowns import (
    aggregate_loadout_codes,
    with_breakdowns_from_totals,
)
from ladderlens.operators.joins import get_broadcast_limit, join_lookup
from ladderlens.operators.leaderboard import METRIC_COLUMNS, top_n_per_size, with_rates
from ladderlens.operators.ranking import first_per_group
from ladderlens.operators.sides import to_eligible_sides
from ladderlens.operators.subsets import subsets_by_position
from ladderlens.operators.support import PLAYER_BIT
from ladderlens.operators.totals import (
    SUBSET_MEASURES,
    is_supported_sql,
    roll_up,
    aggregate_sides,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import DECK_SIZE, SEASON, Settings
from ladderlens.sources.report import save_report
from ladderlens.sources.schemas import TABLE_SCHEMAS
from ladderlens.sources.tables import create_literal_df
from ladderlens.storage.revisions import RevisedTable
from ladderlens.storage.scratch import stage, stage_with_metrics
from ladderlens.storage.snapshots import SnapshotTable
from ladderlens.streaming.dedup import battles_in_time_order, set_aside
from ladderlens.streaming.feed import Feed
from ladderlens.streaming.ingest import ingest_log
from ladderlens.streaming.replay import replay
from ladderlens.streaming.sinks import foreach_batch_idempotent, stream_batch_summaries

# Rows with a non-null loadout and code hold a full deck's totals for that evolution or tower.
_KEY_COLUMNS = ["k", "id", "loadout", "code"]
_DECKS_SCHEMA = (
    "deck_id string, loadout string, code string, count bigint, win bigint, advantage_sum double, league int, "
    "ctrophy int, won bigint, players binary, player_bits bigint"
)
# Upper bound on the combined size of one deck's subset ids.
_SUBSET_BYTES_PER_DECK = 4096


def follow_leaderboard(
    feed: Feed, folder: str, settings: Settings, report_path: str | None = None
) -> DataFrame:
    """Upsert the supported subsets into ``<folder>/statistics``, and publish ``<folder>/leaderboard``.

    If ``report_path`` is set, each batch also overwrites the JSON report there. Decks are never evicted from
    state, so a subset that reaches minimum support late keeps its full history. Distinct players are tracked in the
    smallest theta sketch that is exact up to the player cap. Invalid rows are quarantined in ``<folder>/set_aside``.
    """
    if settings.player_cap is None:
        raise ValueError(
            "a live leaderboard needs a player cap, or its state would grow without bound"
        )
    sketch_bits = max(4, settings.player_cap.bit_length())
    sketch_union_sql = f"theta_union_agg(players, {sketch_bits})"

    def aggregate_by_deck(sides: DataFrame) -> DataFrame:
        player_totals = stage(
            aggregate_sides(
                sides, ["deck_id", "utag", "evo", "tower"], [*SUBSET_MEASURES, "won"]
            )
        )
        player_aggs = aliased_exprs(
            players=f"theta_sketch_agg(xxhash64(utag), {sketch_bits})",
            player_bits=f"bit_or({PLAYER_BIT})",
        )
        deck_totals = roll_up(player_totals, ["deck_id"], *player_aggs)
        loadout_totals = (
            aggregate_loadout_codes(player_totals)
            .drop("winrate")
            .withColumnRenamed("part", "loadout")
        )
        return deck_totals.unionByName(loadout_totals, allowMissingColumns=True)

    def publish_leaderboard(statistics: DataFrame, label: str) -> None:
        top_subsets = with_rates(
            top_n_per_size(statistics.filter("loadout IS NULL"), settings)
        )
        table = SnapshotTable(statistics.sparkSession, f"{folder}/leaderboard")
        table.commit(label, top_subsets.select("k", "rank", "id", *METRIC_COLUMNS))
        if report_path:
            save_report(
                _with_breakdowns(table.read(), statistics), report_path, settings.sizes
            )

    def upsert_batch(totals: DataFrame, batch_id: int) -> None:
        spark = totals.sparkSession
        totals = totals.withColumn("batch", lit(batch_id))
        updated_decks = totals.filter("loadout IS NULL")
        deck_table = RevisedTable(
            spark, f"{folder}/deck_totals", partial(_get_latest_revisions, ["deck_id"])
        )
        deck_table.revise(str(batch_id), updated_decks)
        subsets = _aggregate_changed_subsets(
            deck_table.read(), updated_decks, batch_id, settings, sketch_union_sql
        )
        loadout_totals = totals.filter("loadout IS NOT NULL").selectExpr(
            f"{DECK_SIZE} AS k",
            "deck_id AS id",
            "* EXCEPT (deck_id, players, player_bits)",
        )
        table = get_live_statistics(spark, folder)
        updates = loadout_totals.unionByName(subsets, allowMissingColumns=True)
        publish_leaderboard(table.preview(updates), str(batch_id))
        table.revise(str(batch_id), updates)

    sides = to_eligible_sides(
        battles_in_time_order(feed, settings, ["evo", "tower"]), settings
    )
    deck_summaries = stream_batch_summaries(
        sides,
        aggregate_by_deck,
        _DECKS_SCHEMA,
        f"{folder}/decks",
        set_aside(feed, folder),
    )
    player_aggs = aliased_exprs(
        players=sketch_union_sql, player_bits="bit_or(player_bits)"
    )
    running_totals = roll_up(
        deck_summaries, ["deck_id", "loadout", "code"], *player_aggs
    )
    foreach_batch_idempotent(
        running_totals, f"{folder}/statistics", upsert_batch, output_mode="update"
    )

    leaderboard = SnapshotTable(feed.spark, f"{folder}/leaderboard")
    if not leaderboard.latest():
        empty_df = create_literal_df(
            feed.spark, [], f"k int, nbplayers bigint, {_DECKS_SCHEMA}"
        )
        publish_leaderboard(empty_df.withColumnRenamed("deck_id", "id"), "nothing yet")
    return leaderboard.read()


def follow_log(
    spark: SparkSession,
    inbox: str,
    folder: str,
    report_path: str,
    settings: Settings,
    *,
    close: bool = False,
) -> None:
    """Ingest new log files from ``inbox`` and update the JSON report.

    Files are named by date and arrive in date order. A file is only complete at the end of its day, so a
    sighting is on time if that day ends at most two days after its battle. ``close`` marks the end of the log,
    which finalizes any pending battles.
    """
    ingest_log(spark, inbox, f"{folder}/sightings", dated_files=True)
    feed = Feed(
        spark,
        f"{folder}/sightings",
        TABLE_SCHEMAS["battles"],
        timely_seconds=2 * SECONDS_PER_DAY,
    )
    if close:
        feed.close()
    follow_leaderboard(feed, folder, settings, report_path)


def get_live_statistics(spark: SparkSession, folder: str) -> RevisedTable:
    """Return the table of running totals that `follow_leaderboard` maintains in ``folder``."""
    return RevisedTable(
        spark, f"{folder}/statistics", partial(_get_latest_revisions, _KEY_COLUMNS)
    )


def stream_best_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sightings in arrival order and return the last published leaderboard."""
    return replay(
        Dataset(spark, data_dir),
        partial(follow_leaderboard, settings=SEASON),
        "battles",
    )


def _get_latest_revisions(keys: list[str], revisions: DataFrame) -> DataFrame:
    return first_per_group(revisions, keys, [desc("batch")])


def _aggregate_changed_subsets(
    decks: DataFrame,
    updated_decks: DataFrame,
    batch_id: int,
    settings: Settings,
    sketch_union_sql: str,
) -> DataFrame:
    """Compute totals over all ``decks`` for the supported subsets of the latest batch's ``updated_decks``.

    A subset's distinct player count is bounded below by that of any of its decks and by the bit count of
    ``player_bits``. This bound nearly always reaches the cap, so the expensive ``sketch_union_sql`` is only
    evaluated for the few remaining subsets.
    """
    cap = settings.player_cap
    decks = stage(
        decks.withColumn(
            "nbplayers", expr(f"least(theta_sketch_estimate(players), {cap})")
        )
    )
    deck_subsets = subsets_by_position(decks.drop("players"), "deck_id", settings.sizes)
    if updated_decks.count() * _SUBSET_BYTES_PER_DECK <= get_broadcast_limit(
        decks.sparkSession
    ):
        changed_subsets = subsets_by_position(
            updated_decks.select("deck_id"), "deck_id", settings.sizes
        )
        deck_subsets = deck_subsets.join(
            broadcast(changed_subsets.select("id")), "id", "semi"
        )
    lower_bound_sql = (
        f"least(greatest(max(nbplayers), bit_count(bit_or(player_bits))), {cap})"
    )
    totals = roll_up(
        deck_subsets,
        ["k", "id"],
        *aliased_exprs(batch="max(batch)", decks="count(*)", nbplayers=lower_bound_sql),
    )
    frequent, metrics = stage_with_metrics(
        totals.filter(f"batch = {batch_id} AND count >= {settings.min_count}"),
        doubtful_sizes=f"collect_set(if(nbplayers < {cap}, k, NULL))",
    )
    if metrics["doubtful_sizes"]:
        unresolved = frequent.filter(f"nbplayers < {cap}")
        deck_counts = frequent.selectExpr("id", "decks AS count")
        candidates = subsets_by_position(
            decks.filter(f"nbplayers < {cap}"), "deck_id", metrics["doubtful_sizes"]
        )
        sketches = join_lookup(
            candidates.select("id", "deck_id", "players"),
            unresolved.select("id"),
            ["id"],
            "semi",
            deck_counts,
        )
        player_counts = sketches.groupBy("id").agg(
            *aliased_exprs(
                nbplayers=f"least(theta_sketch_estimate({sketch_union_sql}), {cap})"
            )
        )
        resolved = stage(unresolved.drop("nbplayers").join(player_counts, "id"))
        frequent = frequent.filter(f"nbplayers = {cap}").unionByName(resolved)
    return frequent.filter(is_supported_sql(settings, "nbplayers")).drop("decks")


def _with_breakdowns(leaderboard: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add evolution and tower breakdowns to the leaderboard. The broadcast is bounded by its ``top_n`` full decks."""
    top_deck_ids = broadcast(leaderboard.filter(f"k = {DECK_SIZE}").select("id"))
    loadout_totals = statistics.filter("loadout IS NOT NULL").join(
        top_deck_ids, "id", "semi"
    )
    loadout_totals = loadout_totals.withColumnsRenamed(
        {"id": "deck_id", "loadout": "part"}
    )
    return with_breakdowns_from_totals(
        leaderboard,
        loadout_totals.withColumn("winrate", rounded_percent("won", "count")),
    )
