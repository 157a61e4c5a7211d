"""Queries for inspecting each step from the raw log to clean battles and their sides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from ladderlens.operators import eligibility
from ladderlens.operators.sightings import FINGERPRINT, MATCH_KEY, filter_played_after
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON
from ladderlens.sources.log import decode_lines, drop_blank_lines, quarantine
from ladderlens.storage.scratch import new_scratch_path

BATTLE_COLUMNS = ("rec_id", "ts", "round", "winner", "utag0", "utag1")


def drop_empty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank log lines."""
    return drop_blank_lines(Dataset(spark, data_dir).table("battle_lines"))


def quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine log lines that cannot be parsed as a battle, with the rejection reason."""
    decoded = decode_lines(Dataset(spark, data_dir).lines())
    return quarantine(decoded, new_scratch_path(spark, "quarantine"))


def battle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and integer epoch second of each valid sighting."""
    return (
        Dataset(spark, data_dir)
        .sightings()
        .selectExpr("rec_id", "date", "ts", "unix_seconds(ts) AS epoch_second")
    )


def recent_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sightings within the season's nine-week lookback window."""
    return filter_played_after(
        Dataset(spark, data_dir).sightings(), SEASON.horizon_start
    ).select(*BATTLE_COLUMNS)


def after_collection_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid sightings of battles played after data collection started."""
    return filter_played_after(
        Dataset(spark, data_dir).sightings(), SEASON.collection_start
    ).select(*BATTLE_COLUMNS)


def match_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact-duplicate key of each valid sighting."""
    return Dataset(spark, data_dir).sightings().select("rec_id", *MATCH_KEY)


def match_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the near-duplicate key of each valid sighting."""
    return Dataset(spark, data_dir).sightings().select("rec_id", *FINGERPRINT)


def clean_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent battles with exact and near duplicates removed."""
    return Dataset(spark, data_dir).clean_battles().select(*BATTLE_COLUMNS)


def complete_decks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean battles in which both decks are complete."""
    return _filter_clean_battles(
        Dataset(spark, data_dir), eligibility.has_complete_decks(), "deck"
    )


def balanced_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean battles between decks of similar strength."""
    return _filter_clean_battles(
        Dataset(spark, data_dir),
        eligibility.is_balanced(SEASON.max_strength_gap),
        "strength",
    )


def both_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean battles in which both players were active."""
    return _filter_clean_battles(
        Dataset(spark, data_dir), eligibility.both_active(), "touch"
    )


def min_best_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean battles in which both players have reached the minimum league."""
    return _filter_clean_battles(
        Dataset(spark, data_dir),
        eligibility.both_reached_league(SEASON.min_best_league),
        "bestleague",
    )


def player_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player per clean battle, with deck, outcome, advantage and eligibility."""
    sides = Dataset(spark, data_dir).sides()
    return sides.select(
        "rec_id",
        "side",
        "ts",
        "utag",
        "opponent",
        "deck_id",
        "win",
        "advantage",
        "league",
        "ctrophies",
        "eligible",
    )


def _filter_clean_battles(
    dataset: Dataset, condition: Column, player_field: str
) -> DataFrame:
    return (
        dataset.clean_battles()
        .filter(condition)
        .select("rec_id", f"{player_field}0", f"{player_field}1")
    )
