"""Daily deck totals, refreshed incrementally by overwriting only the changed partitions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ladderlens.functions.times import utc_day
from ladderlens.jobs.battle_store import BattleStore
from ladderlens.operators.eligibility import with_eligibility
from ladderlens.operators.sides import to_eligible_sides
from ladderlens.operators.totals import aggregate_plays_by_deck, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import LAST_TWO_WEEKS_START, SEASON, Settings
from ladderlens.storage.scratch import new_scratch_path
from ladderlens.storage.snapshots import SnapshotTable


class DailyDeckTotals:
    """Aggregates of the eligible sides in a `BattleStore`, with one row per UTC day and deck."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, partition=col("day"))

    def refresh(self, store: BattleStore, settings: Settings) -> None:
        """Upsert the days that changed in the store since the last refresh, and delete the days it dropped.

        Each commit is labelled with the store version it reflects, so a refresh processes exactly the
        pending changes even if earlier ones were interrupted, repeated or skipped for several loads.
        """
        history = store.table.history()
        last_refresh = self.table.latest()
        previous_folders = (
            history[int(last_refresh.label)].folders if last_refresh else {}
        )
        current_snapshot = history[-1]
        changed_days = {
            day
            for day in previous_folders | current_snapshot.folders
            if previous_folders.get(day) != current_snapshot.folders.get(day)
        }
        if last_refresh and not changed_days:
            return
        battles = with_eligibility(
            store.battles(changed_days, current_snapshot), settings
        )
        sides = to_eligible_sides(battles, settings).withColumn("day", utc_day("ts"))
        plays = aggregate_sides(
            sides,
            ["day", "deck_id", "utag"],
            ["count", "win", "advantage_sum", "league", "ctrophy"],
        )
        totals = aggregate_plays_by_deck(plays, ["day"]).select(
            "day",
            "deck_id",
            "count",
            "win",
            "advantage_sum",
            "players",
            "league",
            "ctrophy",
        )
        self.table.commit(str(current_snapshot.version), totals, replace=changed_days)


def daily_deck_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily deck totals after two incremental runs, two weeks apart.

    The second run updates the days with late-arriving sightings and expires the days before its cutoff.
    """
    sightings = Dataset(spark, data_dir).table("battles")
    store = BattleStore(spark, new_scratch_path(spark, "battles"))
    totals = DailyDeckTotals(spark, new_scratch_path(spark, "daily-totals"))
    is_first_load = col("collected_at") < lit(LAST_TWO_WEEKS_START)
    for load_filter, settings in (
        (is_first_load, replace(SEASON, as_of=LAST_TWO_WEEKS_START)),
        (~is_first_load, SEASON),
    ):
        store.merge(settings.as_of.isoformat(), sightings.filter(load_filter), settings)
        totals.refresh(store, settings)
    return totals.table.read()
