"""Find the most played card subsets without keeping a counter for every infrequent one.

Implements the PCY hash filter (Park, Chen and Yu, 1995). The first pass counts into a fixed number of hash buckets.
A subset can only be frequent if its bucket is, so the second pass counts only the subsets in frequent buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from math import ceil, comb

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ladderlens.operators.subsets import held_subsets
from ladderlens.operators.totals import roll_up, stage_totals, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import DECK_SIZE, SEASON

# For any input, at most one in this many buckets can be frequent, which bounds the broadcast size.
_BUCKETS_PER_HEAVY_HITTER = 16


def heavy_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the card subsets that appear in at least 1% of sides."""
    return find_heavy_hitters(Dataset(spark, data_dir).eligible_sides(), SEASON.sizes)


def find_heavy_hitters(
    sides: DataFrame, sizes: Sequence[int], min_share: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return the subsets that appear in at least ``min_share`` of sides. The second pass makes the counts exact."""
    deck_counts, total_sides = stage_totals(
        aggregate_sides(sides, ["deck_id"], ["count"])
    )
    is_frequent = f"count >= {ceil(total_sides * min_share)}"
    num_buckets = (
        ceil(sum(comb(DECK_SIZE, size) for size in sizes) / min_share)
        * _BUCKETS_PER_HEAVY_HITTER
    )
    subsets = held_subsets(deck_counts, "deck_id", sizes).selectExpr(
        "*", f"pmod(xxhash64(id), {num_buckets}) AS bucket"
    )
    frequent_buckets = roll_up(subsets, ["bucket"]).filter(is_frequent).select("bucket")
    heavy_hitters = roll_up(
        subsets.join(broadcast(frequent_buckets), "bucket", "semi"), ["k", "id"]
    ).filter(is_frequent)
    return heavy_hitters.selectExpr(
        "k", "id", "count AS approx_count", f"{total_sides}L AS total_sides"
    )
