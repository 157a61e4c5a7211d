"""An incrementally maintained table of deduplicated battles that handles late-arriving sightings.

A few percent of every load arrives late and is spread across all earlier days, so overwriting the affected
partitions would rewrite the whole table each time. Instead, the table is merge-on-read: each sighting is
written once with its ``state``, later loads append small revision rows, and readers apply the latest one.

* ``kept``: a clean battle.
* ``suppressed``: a near duplicate. It is retained because later sightings may be near duplicates of it, or
  may supersede the sighting that suppressed it.
* ``deleted``: superseded by an exact duplicate with a lower id, or older than the retention cutoff.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrays_overlap,
    col,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    timestamp_seconds,
    to_date,
    unix_seconds,
)

from ladderlens.functions.columns import json_literal, aliased_exprs
from ladderlens.functions.times import SECONDS_PER_DAY, day_start, utc_day, utc_month
from ladderlens.operators.dedup import drop_exact_duplicates, mark_near_duplicates
from ladderlens.operators.joins import broadcast_if_small, join_lookup
from ladderlens.operators.sightings import (
    FINGERPRINT,
    flatten_sightings,
    filter_played_after,
    filter_valid_sightings,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings
from ladderlens.sources.schemas import BATTLE_FIELDS
from ladderlens.sources.tables import create_literal_df
from ladderlens.storage.scratch import new_scratch_path, stage
from ladderlens.storage.snapshots import Snapshot, SnapshotTable

_RECORD_COLUMNS = ("rec_id", *BATTLE_FIELDS)
_KEY_COLUMNS = ("rec_id", "ts", "date", *FINGERPRINT)
_CELL_KEYS = ("round", "tag_low", "tag_high", "cell")


class BattleStore:
    """Clean battles partitioned by UTC day. After each merge, they match a full recompute over all loads so far."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, partition=utc_day("ts"))

    def battles(
        self, days: Iterable[str] | None = None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Return the flattened clean battles, optionally limited to ``days`` or read from an earlier ``snapshot``."""
        return self._sightings(days, snapshot).filter("state = 'kept'").drop("state")

    def has_merged(self, load_name: str) -> bool:
        """Return whether a load with this name has already been merged."""
        return any(snapshot.label == load_name for snapshot in self.table.history())

    def merge(self, load_name: str, batch: DataFrame, settings: Settings) -> None:
        """Insert a load's new battles, retract those it supersedes, and expire those older than the cutoff.

        Merges are idempotent by ``load_name``, so all loads can be replayed after an interruption. Across
        loads, the near-duplicate gap must stay the same and the cutoff must not move backwards.
        """
        if _neighbour_range_seconds(settings) > SECONDS_PER_DAY:
            raise ValueError(
                "the store needs a near-duplicate gap of less than half a day"
            )
        if self.has_merged(load_name):
            return

        latest_snapshot = self.table.latest()
        stored_days, version = (
            (set(latest_snapshot.folders), latest_snapshot.version + 1)
            if latest_snapshot
            else (set(), 0)
        )
        incoming = filter_played_after(
            filter_valid_sightings(batch.select(*_RECORD_COLUMNS)), settings.cutoff
        )
        columns = dict.fromkeys([*_RECORD_COLUMNS, *_KEY_COLUMNS])
        incoming = stage(
            incoming.select(*columns, monotonically_increasing_id().alias("serial"))
        )
        # Deduplicate on the key columns only, so full records are shuffled only to their day partition.
        incoming_keys = incoming.selectExpr(
            *_KEY_COLUMNS, "serial", "string(NULL) AS old_state"
        )
        is_late = arrays_overlap(
            _neighbour_days(settings), json_literal(sorted(stored_days), "array<date>")
        )
        neighbours = (
            stage(self._neighbours(incoming_keys.filter(is_late), settings))
            if stored_days
            else None
        )
        dedup_states = stage(
            _compute_dedup_state(incoming_keys, settings, neighbours).select(
                "rec_id", "ts", "serial", "state"
            )
        )
        changes = _build_inserts(incoming, dedup_states)
        if stored_days:
            changes = changes.unionByName(
                _build_updates(neighbours, dedup_states.filter(is_late)),
                allowMissingColumns=True,
            )
        expired_days = {
            day for day in stored_days if day < settings.cutoff.date().isoformat()
        }
        self.table.commit(
            load_name, changes.withColumn("version", lit(version)), replace=expired_days
        )

    def lifetimes(self) -> DataFrame:
        """Return each unexpired battle that was ever ``kept``, with the first and last load in which it had that state."""
        load_names = [snapshot.label for snapshot in self.table.history()]
        until_expr = f"lead(version, 1, {len(load_names)}) OVER (PARTITION BY rec_id, ts ORDER BY version) - 1 AS until"
        kept_intervals = (
            self.table.read()
            .selectExpr("rec_id", "ts", "state", "version", until_expr)
            .filter("state = 'kept'")
        )
        return kept_intervals.groupBy("rec_id", "ts").agg(
            lit(load_names)[F.min("version")].alias("first_load"),
            lit(load_names)[F.max("until")].alias("last_load"),
            (F.max("until") == len(load_names) - 1).alias("live"),
        )

    def _sightings(
        self, days: Iterable[str] | None, snapshot: Snapshot | None = None
    ) -> DataFrame:
        """Return the flattened stored sightings with their latest revisions applied."""
        stored = self.table.read(days, snapshot)
        latest_revisions = (
            stored.filter("is_revision")
            .groupBy("rec_id")
            .agg(*aliased_exprs(revised="max_by(state, version)"))
        )
        with_revisions = join_lookup(
            stored.filter("NOT is_revision"), latest_revisions, ["rec_id"], "left"
        )
        return flatten_sightings(
            with_revisions.selectExpr(
                *_RECORD_COLUMNS, "coalesce(revised, state) AS state"
            )
        )

    def _neighbours(self, late_keys: DataFrame, settings: Settings) -> DataFrame:
        """Return the keys of stored sightings that are close in time to a late sighting or to the cutoff.

        Time is divided into buckets (``cell``) slightly longer than the gap. An incoming row can change rows
        with the same round and player pair in its own bucket and the next, so these are marked ``revisable``.
        Rows in the previous bucket are included only as their predecessors.
        """
        gap_seconds = settings.near_gap_seconds
        bucket_expr = f"floor(unix_seconds(ts) / {gap_seconds + 1})"
        buckets = (
            late_keys.selectExpr("*", "explode(array(-1, 0, 1)) AS offset")
            .withColumn("cell", expr(f"{bucket_expr} + offset"))
            .groupBy(*_CELL_KEYS)
            .agg(*aliased_exprs(affected="max(offset) >= 0"))
        )
        cutoff_window_end = settings.cutoff + timedelta(seconds=gap_seconds + 1)
        neighbour_days = late_keys.select(
            explode(_neighbour_days(settings)).alias("day")
        ).distinct()
        days = {row[0] for row in neighbour_days.selectExpr("string(day)").collect()}
        days |= {
            settings.cutoff.date().isoformat(),
            cutoff_window_end.date().isoformat(),
        }
        stored_keys = self._sightings(days).selectExpr(
            *_KEY_COLUMNS, "state AS old_state"
        )
        is_near_cutoff = col("ts") <= lit(cutoff_window_end)
        return (
            join_lookup(
                stored_keys.withColumn("cell", expr(bucket_expr)),
                buckets,
                _CELL_KEYS,
                "left",
            )
            .filter(col("affected").isNotNull() | is_near_cutoff)
            .select(
                *stored_keys.columns,
                (col("affected") | is_near_cutoff).alias("revisable"),
            )
        )


def _compute_dedup_state(
    incoming: DataFrame, settings: Settings, neighbours: DataFrame | None
) -> DataFrame:
    """Deduplicate incoming rows together with their stored neighbours, preferring the stored copy on redelivery."""
    if neighbours is not None:
        incoming = incoming.unionByName(
            filter_played_after(neighbours, settings.cutoff), allowMissingColumns=True
        )
    matches = drop_exact_duplicates(incoming, tiebreak=[isnull("old_state")])
    marked = mark_near_duplicates(matches, settings.near_gap_seconds)
    return marked.selectExpr("*", "if(near_duplicate, 'suppressed', 'kept') AS state")


def _build_inserts(incoming: DataFrame, dedup_states: DataFrame) -> DataFrame:
    """Return the full incoming records to insert, joining their states as two bitmaps indexed by ``serial``.

    This avoids shuffling the records as long as the bitmaps can be broadcast, which holds for tens of millions of rows.
    """
    word_expr = "serial div 64 AS word"
    bit_expr = "shiftleft(1L, int(serial % 64))"
    bitmaps = (
        dedup_states.filter("serial IS NOT NULL")
        .groupBy(expr(word_expr))
        .agg(
            *aliased_exprs(
                surviving=f"bit_or({bit_expr})",
                kept=f"bit_or(if(state = 'kept', {bit_expr}, 0L))",
            )
        )
    )
    inserts = (
        incoming.selectExpr("*", word_expr)
        .join(broadcast_if_small(bitmaps), "word")
        .filter(f"(surviving & {bit_expr}) <> 0")
    )
    state_expr = f"if((kept & {bit_expr}) <> 0, 'kept', 'suppressed') AS state"
    return inserts.selectExpr(
        *_RECORD_COLUMNS, "ts", state_expr, "false AS is_revision"
    )


def _build_updates(neighbours: DataFrame, dedup_states: DataFrame) -> DataFrame:
    """Return revision rows for the stored sightings whose state changed in this load."""
    return (
        neighbours.filter("revisable")
        .join(dedup_states.select("rec_id", "state"), "rec_id", "left")
        .fillna("deleted", ["state"])
        .filter("state <> old_state")
        .selectExpr("rec_id", "ts", "state", "true AS is_revision")
    )


def _neighbour_range_seconds(settings: Settings) -> int:
    """Return how far a sighting's adjacent time buckets can extend from it, in seconds."""
    return 2 * (settings.near_gap_seconds + 1)


def _neighbour_days(settings: Settings) -> Column:
    timestamps = (
        timestamp_seconds(
            unix_seconds("ts") + sign * _neighbour_range_seconds(settings)
        )
        for sign in (-1, 0, 1)
    )
    return array(*(utc_day(timestamp) for timestamp in timestamps))


def merge_late_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge sightings into a store in monthly loads, and return the first and last load in which each battle was live."""
    sightings = Dataset(spark, data_dir).table("battles")
    months = sorted(
        row[0]
        for row in sightings.select(utc_month("collected_at")).distinct().collect()
    )
    if not months:
        return create_literal_df(
            spark,
            [],
            "rec_id bigint, ts timestamp, first_load date, last_load date, live boolean",
        )
    store = BattleStore(spark, new_scratch_path(spark, "battles"))
    for month in months:
        start = day_start(lit(month))
        end = day_start(add_months(lit(month), 1))
        batch = sightings.filter(
            (col("collected_at") >= start) & (col("collected_at") < end)
        )
        store.merge(month.isoformat(), batch, SEASON)
    return store.lifetimes().withColumns(
        {name: to_date(name) for name in ("first_load", "last_load")}
    )
