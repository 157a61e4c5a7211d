"""Rank changes between two published reports: the entries that entered, left, moved up or moved down."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ladderlens.operators.leaderboard import build_leaderboard
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import LAST_TWO_WEEKS_START, SEASON
from ladderlens.sources.report import read_external_report, save_report
from ladderlens.sources.tables import overwrite_table
from ladderlens.storage.scratch import new_scratch_path

_COMPARED_COLUMNS = ("rank", "count", "win", "winrate")
_CHANGE_TYPE_SQL = """CASE
    WHEN old_rank IS NULL THEN 'entered'
    WHEN new_rank IS NULL THEN 'left'
    WHEN new_rank < old_rank THEN 'up'
    WHEN new_rank > old_rank THEN 'down'
    ELSE 'same' END AS change"""


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish report snapshots as of two weeks before season end and as of season end, then compare the two files."""
    battles = Dataset(spark, data_dir).table("battles")
    output_dir = new_scratch_path(spark, "reports")
    snapshots = {
        "old": (
            battles.filter(col("collected_at") < lit(LAST_TWO_WEEKS_START)),
            replace(SEASON, as_of=LAST_TWO_WEEKS_START),
        ),
        "new": (battles, SEASON),
    }
    for name, (snapshot_df, settings) in snapshots.items():
        save_report(
            build_leaderboard(snapshot_df, settings),
            f"{output_dir}/{name}.json",
            settings.sizes,
        )
    return publish_changes(
        spark,
        f"{output_dir}/old.json",
        f"{output_dir}/new.json",
        f"{output_dir}/changes",
    )


def publish_changes(
    spark: SparkSession, old_path: str, new_path: str, table_path: str
) -> DataFrame:
    """Compare two report files and overwrite the changes table with the result, partitioned by size ``k``.

    `read_external_report` validates both reports first, so an invalid report leaves the table unchanged.
    """
    old_df = read_external_report(spark, old_path)
    new_df = read_external_report(spark, new_path)
    return overwrite_table(
        compare_leaderboards(old_df, new_df), table_path, partition_by="k"
    )


def compare_leaderboards(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join two leaderboards on ``k`` and ``id``, returning each entry's ``change`` and old and new metrics."""
    old_df, new_df = (
        df.selectExpr(
            "k", "id", *(f"{name} AS {prefix}_{name}" for name in _COMPARED_COLUMNS)
        )
        for prefix, df in (("old", old_df), ("new", new_df))
    )
    metric_columns = (
        f"{prefix}_{name}" for name in _COMPARED_COLUMNS for prefix in ("old", "new")
    )
    return old_df.join(new_df, ["k", "id"], "full").selectExpr(
        "k", "id", _CHANGE_TYPE_SQL, *metric_columns
    )
