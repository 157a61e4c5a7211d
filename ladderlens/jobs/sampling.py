"""Deterministic sampling of the battle log for trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladderlens.operators.sightings import filter_valid_sightings
from ladderlens.plans.dataset import Dataset
from ladderlens.sources.tables import overwrite_table
from ladderlens.storage.scratch import new_scratch_path

_HASH_BUCKETS = 1 << 53


def sample_by_player_pair(battles: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample a ``fraction`` of player pairs and return all of their valid sightings, unmodified.

    Row-level sampling would separate a match from its duplicates and distort the cleaning step. Selection
    depends only on a hash of the pair and the seed, so it also needs no shuffle.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be from 0 to 1")
    predicate = f"pmod(xxhash64({seed}L, tag_low, tag_high), {_HASH_BUCKETS}) < {round(fraction * _HASH_BUCKETS)}"
    return (
        filter_valid_sightings(battles.selectExpr("*", "struct(*) AS recorded"))
        .filter(predicate)
        .select("recorded.*")
    )


def battle_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Write a log sample that keeps all duplicates of a match together, and return its record ids and player tags."""
    sample_df = sample_by_player_pair(
        Dataset(spark, data_dir).table("battles"), fraction, seed
    )
    return filter_valid_sightings(
        overwrite_table(sample_df, new_scratch_path(spark, "sample"))
    ).select("rec_id", "tag_low", "tag_high")
