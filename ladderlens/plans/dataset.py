"""Access to a directory of input tables and the battle views shared by most queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ladderlens.operators.dedup import clean_sightings
from ladderlens.operators.sides import to_eligible_sides, to_sides
from ladderlens.operators.sightings import filter_valid_sightings
from ladderlens.operators.totals import aggregate_sides
from ladderlens.session import get_parallelism
from ladderlens.settings import SEASON, Settings
from ladderlens.sources.tables import read_table
from ladderlens.storage.files import HadoopPath
from ladderlens.storage.scratch import stage

_ROW_GROUP_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class Dataset:
    """Input tables stored at ``<folder>/<name>.parquet``. Views are lazy and read only the columns used."""

    spark: SparkSession
    folder: str
    settings: Settings = SEASON

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table as stored."""
        return read_table(self.spark, name, self.path(name))

    def lines(self) -> DataFrame:
        """Read the raw log lines, repartitioning small inputs for parallel parsing.

        A small Parquet file may have a single row group, which would otherwise be parsed by one task.
        """
        lines = self.table("battle_lines")
        is_small = (
            HadoopPath(self.spark, self.path("battle_lines")).size() < _ROW_GROUP_BYTES
        )
        return (
            lines.repartition(get_parallelism(self.spark), "line_id")
            if is_small
            else lines
        )

    def sightings(self) -> DataFrame:
        """Return all valid sightings, without time filtering or deduplication."""
        return filter_valid_sightings(self.table("battles"))

    def clean_battles(self) -> DataFrame:
        """Return the recent battles, deduplicated."""
        return clean_sightings(self.table("battles"), self.settings)

    def sides(self) -> DataFrame:
        """Return both sides of every clean battle."""
        return to_sides(self.clean_battles(), self.settings)

    def eligible_sides(self) -> DataFrame:
        """Return both sides of the clean battles that pass the eligibility filters."""
        return to_eligible_sides(self.clean_battles(), self.settings)

    def plays(self, measures: Sequence[str] = ("count", "win")) -> DataFrame:
        """Aggregate the eligible sides by deck and player. Unlike the other views, the result is staged."""
        return stage(
            aggregate_sides(self.eligible_sides(), ["deck_id", "utag"], measures)
        )
