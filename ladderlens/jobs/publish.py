"""Full-refresh jobs: each reads all of its input and overwrites its previous output."""

from __future__ import annotations

from functools import partial
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, struct, when

from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import utc_day
from ladderlens.operators.dedup import clean_sightings
from ladderlens.operators.leaderboard import build_leaderboard
from ladderlens.operators.sightings import is_dated_on_or_after, fill_null_numbers
from ladderlens.settings import Settings
from ladderlens.sources.log import MAX_LOADS, to_battle_records, quarantine, read_log
from ladderlens.sources.report import save_report
from ladderlens.sources.schemas import BATTLE_FIELDS, PLAYER_FIELDS
from ladderlens.sources.tables import read_table, overwrite_table
from ladderlens.storage.scratch import stage

_UNRANKED_FIELDS = ("game", "mode", "type", "warclan")
_UNRANKED_PLAYER_FIELDS = ("ctag", "trophies", "exp", "score")


def publish_leaderboard(
    spark: SparkSession, battles_path: str, output_path: str, settings: Settings
) -> DataFrame:
    """Rank the card subsets in a battles table, and write them partitioned by subset size ``k``."""
    leaderboard = build_leaderboard(
        read_table(spark, "battles", battles_path), settings
    )
    return overwrite_table(leaderboard, output_path, partition_by="k")


def publish_report(
    spark: SparkSession,
    log_path: str,
    report_path: str,
    settings: Settings,
    *,
    strict: bool = False,
    id_key: str | None = None,
) -> None:
    """Build a single JSON report of the top-ranked decks and card subsets from the raw log.

    Rejected lines are written to ``<report_path>.quarantine`` and fail the job if ``strict`` is set. See
    `read_log` for ``id_key``.
    """
    decoded = read_log(
        spark, log_path, id_key, narrow=partial(_prune_unranked_fields, settings)
    )
    sightings = to_battle_records(
        _quarantine_rejected_lines(decoded, report_path, strict, is_lazy=bool(id_key)),
        load=0,
    )
    save_report(build_leaderboard(sightings, settings), report_path, settings.sizes)


def publish_clean_log(
    spark: SparkSession,
    log_path: str,
    table_path: str,
    settings: Settings,
    *,
    strict: bool = False,
    id_key: str | None = None,
    load: int | None = None,
) -> DataFrame:
    """Deduplicate the raw log's recent battles, and write the full records partitioned by UTC ``day``.

    Any job can read the output as a ``battles`` table. ``collected_at`` is the source file's modification
    time. ``rec_id`` combines ``line_id`` with the ``load`` number, which defaults to a hash of the log path,
    or to 0 if the collector assigns record ids (``id_key``). Rejected lines and the other options are
    handled as in `publish_report`.
    """
    if load is None:
        load = 0 if id_key else crc32(log_path.encode()) % MAX_LOADS
    decoded = _quarantine_rejected_lines(
        read_log(spark, log_path, id_key), table_path, strict, is_lazy=bool(id_key)
    )
    battles = clean_sightings(to_battle_records(decoded, load), settings)
    records = fill_null_numbers(
        battles.select("rec_id", "line_id", "collected_at", "ts", *BATTLE_FIELDS)
    )
    return overwrite_table(
        records.withColumn("day", utc_day("ts")), table_path, partition_by="day"
    )


def _quarantine_rejected_lines(
    decoded: DataFrame, output_path: str, strict: bool, *, is_lazy: bool
) -> DataFrame:
    """Quarantine rejected lines and return all lines, materialising lazy input so the log is parsed only once."""
    decoded = stage(decoded) if is_lazy else decoded
    quarantine(decoded, f"{output_path.rstrip('/')}.quarantine", strict=strict)
    return decoded


def _prune_unranked_fields(settings: Settings, decoded: DataFrame) -> DataFrame:
    """Drop or null out fields the leaderboard does not use, and null ``date`` and ``players`` before the cutoff."""
    null_exprs = {
        name: f"cast(NULL AS {PLAYER_FIELDS[name]})" for name in _UNRANKED_PLAYER_FIELDS
    }
    players = (
        struct(
            *aliased_exprs(
                **{
                    name: null_exprs.get(name, f"get(players, {side}).{name}")
                    for name in PLAYER_FIELDS
                }
            )
        )
        for side in (0, 1)
    )
    is_recent = is_dated_on_or_after(settings.cutoff)
    return decoded.drop("ts", *_UNRANKED_FIELDS).withColumns(
        {
            "date": when(is_recent, col("date")),
            "players": when(is_recent, array(*players)),
        }
    )
