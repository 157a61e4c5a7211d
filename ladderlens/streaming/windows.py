"""Event-time windows over the stream of clean battles."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, session_window, window

from ladderlens.functions.codes import distinct_codes
from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.sides import to_eligible_sides, to_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.streaming.dedup import battles_in_time_order
from ladderlens.streaming.feed import Feed
from ladderlens.streaming.replay import replay
from ladderlens.streaming.sinks import append


def emit_card_windows(
    feed: Feed, folder: str, settings: Settings, hours: int = 24, every_hours: int = 6
) -> DataFrame:
    """Append per-card usage and win counts to ``<folder>/card_windows`` as each sliding window closes."""
    windows_df = (
        to_eligible_sides(battles_in_time_order(feed, settings), settings)
        .select("cells", "win", explode(distinct_codes("deck_id")).alias("code"))
        .groupBy(window("cells", f"{hours} hours", f"{every_hours} hours"), "code")
        .agg(*aliased_exprs(count="count(*)", win="sum(win)"))
        .selectExpr("window.start AS window_start", "code", "count", "win")
    )
    return append(windows_df, f"{folder}/card_windows")


def emit_player_sessions(
    feed: Feed, folder: str, settings: Settings, pause_minutes: int = 30
) -> DataFrame:
    """Append each player session to ``<folder>/sessions`` once the inactivity gap exceeds ``pause_minutes``.

    Session windows need each side's exact timestamp as event time, but a stream cannot redefine its event time
    after an aggregation. Clean sides are therefore written to an intermediate feed, which a second query reads.
    """
    sides_df = to_sides(battles_in_time_order(feed, settings), settings).select(
        "utag", "ts", "win", "trophies"
    )
    side_feed = Feed(feed.spark, f"{folder}/sides", sides_df.schema)
    source_closed = feed.is_closed()
    append(sides_df, side_feed.rows_path)
    if source_closed:
        side_feed.close()
    sessions_df = (
        side_feed.watermarked(side_feed.rows(), "ts", delay_seconds=1)
        .groupBy(session_window("ts", f"{pause_minutes} minutes"), "utag")
        .agg(
            *aliased_exprs(
                started_at="min(ts)",
                ended_at="max(ts)",
                sides="count(*)",
                win="sum(win)",
                peak_trophies="max(trophies)",
            )
        )
        .drop("session_window")
    )
    return append(sessions_df, f"{folder}/sessions")


def stream_card_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the battles and return each card's usage and wins per 24-hour sliding event-time window."""
    return replay(
        Dataset(spark, data_dir), partial(emit_card_windows, settings=SEASON), "battles"
    )


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the battles and sessionize them by player with a 30-minute inactivity gap."""
    return replay(
        Dataset(spark, data_dir),
        partial(emit_player_sessions, settings=SEASON),
        "battles",
    )
