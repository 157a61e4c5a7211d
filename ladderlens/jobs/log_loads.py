"""Incrementally ingest directories of raw log files into a single store of clean battles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlens.jobs.battle_store import BattleStore
from ladderlens.operators.sightings import fill_null_numbers
from ladderlens.settings import Settings
from ladderlens.sources.log import to_battle_records, quarantine, read_log
from ladderlens.sources.tables import read_table, write_if_absent


class LogBatchLoader:
    """Writes each load's ``sightings`` and ``quarantine`` under ``base_path`` and merges the sightings into ``store``."""

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.store = BattleStore(spark, f"{base_path}/store")
        self._spark = spark
        self._folder = base_path

    def merge(
        self, load_id: int, log_path: str, settings: Settings, *, strict: bool = False
    ) -> None:
        """Write the log's sightings to the partition for ``load_id``, and merge them into the store.

        Sightings are merged without prior deduplication so that near-duplicate chains can span loads.
        Completed loads are skipped, so all loads can be replayed after an interruption.
        """
        if self.store.has_merged(str(load_id)):
            return
        decoded = read_log(self._spark, log_path)
        sightings_path = f"{self._folder}/sightings/load={load_id}"
        quarantine(decoded, f"{self._folder}/quarantine/load={load_id}", strict=strict)
        write_if_absent(
            fill_null_numbers(to_battle_records(decoded, load_id)), sightings_path
        )
        self.store.merge(
            str(load_id), read_table(self._spark, "battles", sightings_path), settings
        )

    def history(self) -> DataFrame:
        """Return every battle ever stored, with its source file, its ``load`` and the ``retracted_by`` load, if any."""
        load_ids_sql = f"array({', '.join(snapshot.label for snapshot in self.store.table.history())})"
        lifetimes = self.store.lifetimes().selectExpr(
            "rec_id",
            f"get({load_ids_sql}, int(array_position({load_ids_sql}, int(last_load)))) AS retracted_by",
        )
        return self._spark.read.parquet(f"{self._folder}/sightings").join(
            lifetimes, "rec_id"
        )
