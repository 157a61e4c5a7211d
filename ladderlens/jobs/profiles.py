"""Maintain each player's latest profile from fetches that may be duplicated or arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ladderlens.functions.columns import aliased_exprs
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import LAST_TWO_WEEKS_START
from ladderlens.storage.revisions import RevisedTable
from ladderlens.storage.scratch import new_scratch_path

_FETCH_COLUMNS = (
    "fetch_id",
    "fetched_at",
    "name",
    "region",
    "ctag",
    "trophies",
    "bestleague",
)


class ProfileTable:
    """One row per ``utag`` with its latest fetch, plus ``first_fetched_at`` and ``peak_trophies``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = RevisedTable(spark, path, _merge_latest_profiles)

    def upsert(self, load_name: str, fetches: DataFrame) -> None:
        """Upsert a load of profile fetches, writing one row per player in the load.

        Every column is aggregated by minimum or maximum, so upserts are idempotent and order-independent.
        """
        updates = fetches.filter("utag IS NOT NULL").selectExpr(
            "utag",
            *_FETCH_COLUMNS,
            "fetched_at AS first_fetched_at",
            "trophies AS peak_trophies",
        )
        self.table.revise(load_name, _merge_latest_profiles(updates))


def player_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile table after upserting the last two weeks of fetches, followed by the older backlog."""
    fetches = Dataset(spark, data_dir).table("player_profiles")
    profiles = ProfileTable(spark, new_scratch_path(spark, "profiles"))
    is_recent = col("fetched_at") >= lit(LAST_TWO_WEEKS_START)
    profiles.upsert("recent", fetches.filter(is_recent))
    profiles.upsert("backlog", fetches.filter(~is_recent))
    return profiles.table.read()


def _merge_latest_profiles(rows: DataFrame) -> DataFrame:
    merged = rows.groupBy("utag").agg(
        *aliased_exprs(
            latest=f"max_by(struct({', '.join(_FETCH_COLUMNS)}), struct(fetched_at, fetch_id))",
            first_fetched_at="min(first_fetched_at)",
            peak_trophies="max(peak_trophies)",
        )
    )
    return merged.select("utag", "latest.*", "first_fetched_at", "peak_trophies")
