"""Backfill point-in-time leaderboards, using only the data available to each historical run.

Deduplicating separately for each run would shuffle the log once per run. Instead, each sighting carries
``runs``, a bitmask of the runs that still include it. Exact and near-duplicate removal both operate on all
bits at once: a sighting's bit is cleared if a higher-priority duplicate has the same bit set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    posexplode,
    unix_date,
    unix_seconds,
    when,
)

from ladderlens.operators.dedup import assign_time_buckets
from ladderlens.operators.eligibility import with_eligibility
from ladderlens.operators.ranking import (
    first_per_group,
    leaderboard_order,
    top_n_per_group,
)
from ladderlens.operators.sides import to_eligible_sides
from ladderlens.operators.sightings import (
    FINGERPRINT,
    MATCH_KEY,
    filter_valid_sightings,
)
from ladderlens.operators.totals import (
    is_supported_sql,
    aggregate_plays_by_deck,
    roll_up,
    aggregate_sides,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.storage.scratch import new_scratch_path
from ladderlens.storage.snapshots import SnapshotTable

_RUNS_PER_PASS = 63


class LeaderboardHistory:
    """A table of full-deck leaderboards, partitioned by ``as_of`` date."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, partition=col("as_of"))

    def backfill(
        self, battles: DataFrame, days: Sequence[date], settings: Settings
    ) -> None:
        """Write the leaderboards as of midnight UTC on ``days``, leaving other partitions unchanged."""
        for batch_days in batched(sorted(set(days)), _RUNS_PER_PASS):
            partitions = [day.isoformat() for day in batch_days]
            self.table.commit(
                f"{partitions[0]}..{partitions[-1]}",
                _build_leaderboards(battles, batch_days, settings),
                replace=partitions,
            )

    def with_previous_rank(self) -> DataFrame:
        """Return all stored rows with the deck's rank from a week earlier, or null if it was unranked."""
        previous_week_window = (
            Window.partitionBy("deck_id")
            .orderBy(unix_date("as_of"))
            .rangeBetween(-7, -7)
        )
        return self.table.read().withColumn(
            "previous_rank", F.max("rank").over(previous_week_window)
        )


def leaderboard_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 decks as of each of the season's nine Mondays."""
    mondays = [
        SEASON.as_of.date() - timedelta(weeks=weeks_ago)
        for weeks_ago in range(SEASON.weeks)
    ]
    history = LeaderboardHistory(spark, new_scratch_path(spark, "leaderboards"))
    history.backfill(
        Dataset(spark, data_dir).table("battles"), mondays, replace(SEASON, top_n=100)
    )
    return history.with_previous_rank()


def _build_leaderboards(
    battles: DataFrame, days: Sequence[date], settings: Settings
) -> DataFrame:
    runs = [replace(settings, as_of=datetime.combine(day, time(), UTC)) for day in days]
    clean_battles = _clean_with_run_masks(
        with_eligibility(filter_valid_sightings(battles), settings),
        runs,
        settings.near_gap_seconds,
    )
    plays = (
        aggregate_sides(
            to_eligible_sides(clean_battles, settings), ["deck_id", "utag", "runs"]
        )
        .select("*", posexplode(lit(list(days))).alias("bit", "as_of"))
        .filter("getbit(runs, bit) = 1")
    )
    decks = aggregate_plays_by_deck(
        roll_up(plays, ["as_of", "deck_id", "utag"]), ["as_of"]
    ).filter(is_supported_sql(settings))
    top_decks = top_n_per_group(
        decks, ["as_of"], leaderboard_order("deck_id"), settings.top_n
    )
    return top_decks.select("as_of", "rank", "deck_id", "count", "win")


def _clean_with_run_masks(
    sightings: DataFrame, runs: Sequence[Settings], gap_seconds: int
) -> DataFrame:
    """Return the sightings that survive deduplication in at least one run, with a bitmask of those ``runs``."""
    visibility_mask = sum(
        when(
            (col("collected_at") < run.as_of) & (col("ts") > run.cutoff),
            expr(f"{1 << bit}L"),
        ).otherwise(0)
        for bit, run in enumerate(runs)
    )
    visible_sightings = sightings.withColumn("runs", visibility_mask).filter(
        "runs <> 0"
    )
    # Among exact duplicates with the same mask, only the lowest rec_id can survive. This leaves few rows per match.
    candidates = first_per_group(
        visible_sightings, ["ts", *MATCH_KEY, "runs"], ["rec_id"]
    )

    preceding_rows = (Window.unboundedPreceding, -1)
    exact_duplicate_window = (
        Window.partitionBy("span", *MATCH_KEY)
        .orderBy("rec_id")
        .rowsBetween(*preceding_rows)
    )
    near_duplicate_windows = [
        Window.partitionBy("span", *FINGERPRINT, "second")
        .orderBy("ts", "rec_id")
        .rowsBetween(*preceding_rows)
    ]
    if gap_seconds:
        near_duplicate_windows.append(
            Window.partitionBy("span", *FINGERPRINT)
            .orderBy("second")
            .rangeBetween(-gap_seconds, -1)
        )
    return (
        assign_time_buckets(candidates, gap_seconds)
        .repartition("span", "round", "tag_low", "tag_high")
        .withColumn("second", unix_seconds("ts"))
        .withColumn("runs", _unclaimed_runs_mask([exact_duplicate_window]))
        .withColumn("runs", _unclaimed_runs_mask(near_duplicate_windows))
        .filter("NOT echo AND runs <> 0")
    )


def _unclaimed_runs_mask(windows: Sequence[WindowSpec]) -> Column:
    mask = col("runs")
    for window in windows:
        mask = mask.bitwiseAND(
            bitwise_not(coalesce(bit_or("runs").over(window), lit(0)))
        )
    return mask
