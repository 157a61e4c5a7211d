"""Deck, card and player analytics over battle logs."""

from __future__ import annotations

import inspect
from argparse import SUPPRESS, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession

from ladderlens.jobs.backfill import LeaderboardHistory
from ladderlens.jobs.battle_store import BattleStore
from ladderlens.jobs.daily_totals import DailyDeckTotals
from ladderlens.jobs.log_loads import LogBatchLoader
from ladderlens.jobs.profiles import ProfileTable
from ladderlens.jobs.publish import (
    publish_clean_log,
    publish_leaderboard,
    publish_report,
)
from ladderlens.jobs.report_changes import publish_changes
from ladderlens.jobs.sampling import sample_by_player_pair
from ladderlens.operators.eligibility import with_eligibility
from ladderlens.operators.leaderboard import rank_battles
from ladderlens.registry import discover_queries
from ladderlens.session import build_session
from ladderlens.settings import Settings
from ladderlens.sources.schemas import TABLE_SCHEMAS
from ladderlens.sources.tables import read_table, overwrite_table
from ladderlens.storage.scratch import scratch_scope
from ladderlens.streaming.adoption import follow_adoption
from ladderlens.streaming.breakthroughs import announce_breakthroughs
from ladderlens.streaming.dedup import emit_clean_battles, emit_distinct_matches
from ladderlens.streaming.feed import Feed
from ladderlens.streaming.ingest import ingest_log
from ladderlens.streaming.live_leaderboard import follow_leaderboard, follow_log
from ladderlens.streaming.windows import emit_card_windows, emit_player_sessions

Command = Callable[[SparkSession, Namespace], None]

_BATTLE_STREAMS = {
    "matches": lambda feed, folder, _: emit_distinct_matches(feed, folder),
    "battles": emit_clean_battles,
    "leaderboard": follow_leaderboard,
    "card-windows": emit_card_windows,
    "sessions": emit_player_sessions,
    "breakthroughs": announce_breakthroughs,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run one command. Any failure exits the process with an error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is None:
        for name, query in discover_queries().items():
            print(f"{name:28}{_get_docstring_summary(query)}")
        return
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(Settings)
        if field.name in args
    }
    try:
        args.settings = Settings(**overrides)
    except ValueError as error:
        parser.error(str(error))
    spark = SparkSession.getActiveSession() or build_session()
    with scratch_scope(spark):
        args.run(spark, args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Build a JSON report of the top decks and card subsets from log files."""
    publish_report(
        spark,
        args.log,
        args.report,
        args.settings,
        strict=args.strict,
        id_key=args.id_key,
    )


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Validate and diff two JSON reports, and write the entries that were added, removed or changed rank."""
    publish_changes(spark, args.old_report, args.new_report, args.table)


def _clean_log(spark: SparkSession, args: Namespace) -> None:
    """Build a table of clean battles from log files, partitioned by day."""
    options = {"strict": args.strict, "id_key": args.id_key, "load": args.load}
    publish_clean_log(spark, args.log, args.table, args.settings, **options)


def _leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Build a leaderboard table from a battles table, partitioned by subset size."""
    publish_leaderboard(spark, args.battles, args.table, args.settings)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge loads of raw battle records into a store of clean battles, skipping loads already merged."""
    store = BattleStore(spark, args.store)
    for load_path in args.loads:
        store.merge(load_path, read_table(spark, "battles", load_path), args.settings)
    if args.daily_totals:
        DailyDeckTotals(spark, args.daily_totals).refresh(store, args.settings)
    if args.leaderboard:
        battles = with_eligibility(store.battles(), args.settings)
        overwrite_table(
            rank_battles(battles, args.settings), args.leaderboard, partition_by="k"
        )


def _merge_logs(spark: SparkSession, args: Namespace) -> None:
    """Merge folders of log files, as loads numbered in the given order, into one store of clean battles."""
    loader = LogBatchLoader(spark, args.folder)
    for load_number, log_path in enumerate(args.logs, start=args.first_load):
        loader.merge(load_number, log_path, args.settings, strict=args.strict)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill full-deck leaderboards for past days, using only the data available as of each day."""
    battles = read_table(spark, "battles", args.battles)
    LeaderboardHistory(spark, args.history).backfill(battles, args.days, args.settings)


def _profiles(spark: SparkSession, args: Namespace) -> None:
    """Upsert a load of fetched player profiles into the table of latest profiles."""
    ProfileTable(spark, args.table).upsert(
        args.fetches, read_table(spark, "player_profiles", args.fetches)
    )


def _sample(spark: SparkSession, args: Namespace) -> None:
    """Write a deterministic sample of a battles table that keeps all duplicates of a match together."""
    overwrite_table(
        sample_by_player_pair(
            read_table(spark, "battles", args.battles), args.fraction, args.seed
        ),
        args.table,
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Parse the log files that have arrived in a folder since the last run."""
    ingest_log(spark, args.inbox, args.folder, dated_files=args.dated_files)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run one streaming job over the new records in a battle feed."""
    feed = _build_feed(spark, "battles", args.feed, args)
    _run_streaming_job(
        partial(_BATTLE_STREAMS[args.job], feed, args.folder, args.settings),
        [feed],
        args,
    )


def _follow_log(spark: SparkSession, args: Namespace) -> None:
    """Ingest newly arrived log files named by date, and update the JSON report."""
    follow_log(
        spark, args.inbox, args.folder, args.report, args.settings, close=args.close
    )


def _adoption(spark: SparkSession, args: Namespace) -> None:
    """Update deck lookup outcomes from the battle and deck request feeds."""
    feeds = [
        _build_feed(spark, "battles", args.battles, args),
        _build_feed(spark, "deck_requests", args.requests, args),
    ]
    _run_streaming_job(partial(follow_adoption, *feeds, args.folder), feeds, args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of input tables."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        overwrite_table(result, args.output)
    else:
        result.show(truncate=False)


def _build_feed(spark: SparkSession, table: str, path: str, args: Namespace) -> Feed:
    return Feed(
        spark,
        path,
        TABLE_SCHEMAS[table],
        args.timely_hours * 3600,
        args.files_per_batch,
    )


def _run_streaming_job(
    job: Callable[[], object], feeds: Sequence[Feed], args: Namespace
) -> None:
    """Run the job and optionally close its feeds.

    A closed feed is read in a single batch, so with ``--files-per-batch`` the backlog is drained before closing.
    """
    if args.files_per_batch or not args.close:
        job()
    if args.close:
        for feed in feeds:
            feed.close()
        job()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ladderlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Command,
        *path_args: str,
        parents: Sequence[ArgumentParser] = (),
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            parents=parents,
        )
        command.set_defaults(run=handler)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    settings_options = _build_settings_parser()
    strict_options = ArgumentParser(add_help=False)
    strict_options.add_argument(
        "--strict", action="store_true", help="fail if any line is rejected"
    )
    log_options = ArgumentParser(add_help=False, parents=[strict_options])
    log_options.add_argument(
        "--id-key", help="JSON key that numbers the records, if the collector adds one"
    )
    close_options = ArgumentParser(add_help=False)
    close_options.add_argument(
        "--close",
        action="store_true",
        help="declare the input finished for good, and settle all",
    )
    feed_options = ArgumentParser(add_help=False, parents=[close_options])
    feed_options.add_argument(
        "--timely-hours",
        type=int,
        default=24,
        help="how late a sighting may arrive and still count",
    )
    feed_options.add_argument(
        "--files-per-batch",
        type=int,
        help="take a backlog of time-ordered files in batches",
    )

    add_command(
        "report", _report, "log", "report", parents=[log_options, settings_options]
    )
    add_command("compare", _compare, "old_report", "new_report", "table")
    clean_log = add_command(
        "clean-log", _clean_log, "log", "table", parents=[log_options, settings_options]
    )
    clean_log.add_argument(
        "--load",
        type=int,
        help="number of this load (default: a hash of the log's path)",
    )
    add_command(
        "leaderboard", _leaderboard, "battles", "table", parents=[settings_options]
    )
    merge = add_command("merge", _merge, "store", parents=[settings_options])
    merge.add_argument("loads", nargs="+")
    merge.add_argument(
        "--daily-totals",
        metavar="TABLE",
        help="also refresh this table of per-day deck totals",
    )
    merge.add_argument(
        "--leaderboard",
        metavar="TABLE",
        help="also rank the stored battles into this table",
    )
    merge_logs = add_command(
        "merge-logs", _merge_logs, "folder", parents=[strict_options, settings_options]
    )
    merge_logs.add_argument("logs", nargs="+")
    merge_logs.add_argument(
        "--first-load", type=int, default=1, help="number of the first of these loads"
    )
    backfill = add_command(
        "backfill", _backfill, "battles", "history", parents=[settings_options]
    )
    backfill.add_argument("days", nargs="+", type=date.fromisoformat)
    add_command("profiles", _profiles, "fetches", "table")
    sample = add_command("sample", _sample, "battles", "table")
    sample.add_argument("--fraction", type=float, default=0.1)
    sample.add_argument("--seed", type=int, default=0)
    ingest = add_command("ingest", _ingest, "inbox", "folder")
    ingest.add_argument(
        "--dated-files",
        action="store_true",
        help="take arrival times from the days in file names",
    )
    add_command(
        "follow-log",
        _follow_log,
        "inbox",
        "folder",
        "report",
        parents=[close_options, settings_options],
    )
    stream = add_command(
        "stream", _stream, "feed", "folder", parents=[feed_options, settings_options]
    )
    stream.add_argument("--job", required=True, choices=_BATTLE_STREAMS)
    add_command(
        "adoption", _adoption, "battles", "requests", "folder", parents=[feed_options]
    )
    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output",
        metavar="TABLE",
        help="write the result here instead of showing its first rows",
    )
    subparsers.add_parser("queries", help="List the named queries.").set_defaults(
        run=None
    )
    return parser


def _build_settings_parser() -> ArgumentParser:
    """Build a parent parser with one option per `Settings` field. Omitted options use the `Settings` defaults."""
    parser = ArgumentParser(add_help=False, argument_default=SUPPRESS)
    add_option = parser.add_argument_group("settings").add_argument
    add_option(
        "--as-of", type=_parse_timestamp, help="end of the horizon (default: now)"
    )
    add_option("--weeks", type=int, help="length of the horizon")
    add_option(
        "--collection-start",
        type=_parse_timestamp,
        help="ignore battles up to this instant",
    )
    add_option(
        "--near-gap-seconds",
        type=int,
        help="largest gap between two sightings of one match",
    )
    add_option(
        "--max-strength-gap", type=float, help="largest difference in mean card level"
    )
    add_option(
        "--min-best-league", type=int, help="league that both players must have reached"
    )
    add_option(
        "--winner-is-index",
        action="store_true",
        help="read winner as the position of the winning player",
    )
    add_option(
        "--sizes",
        type=lambda text: tuple(map(int, text.split(","))),
        help="subset sizes, such as 4,6,7,8",
    )
    add_option("--min-count", type=int, help="appearances needed to be ranked")
    add_option("--min-players", type=int, help="distinct players needed to be ranked")
    add_option(
        "--player-cap",
        type=lambda text: None if text == "none" else int(text),
        help="where counts stop, or none",
    )
    add_option("--top-n", type=int, help="entries kept per size")
    return parser


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if no time zone is given."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
