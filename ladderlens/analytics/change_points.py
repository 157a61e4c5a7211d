"""Change point detection on each card's daily win ratio, using penalized likelihood.

Spark aggregates the log to one row per card and day, so the length of each series is bounded by the number of days
regardless of log size. Each series is then segmented exactly by optimal partitioning (Jackson et al., 2005).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, explode, expr

from ladderlens.functions.codes import distinct_codes
from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import utc_day
from ladderlens.operators.totals import roll_up, aggregate_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Relative tolerance for treating costs as equal, to absorb floating-point rounding error.
_TIE_TOLERANCE = 1e-12


def card_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each card's daily series by shifts in win ratio, without using balance change data."""
    return find_change_points(Dataset(spark, data_dir).eligible_sides())


def find_change_points(sides: DataFrame, penalty: float = 2.0) -> DataFrame:
    """Return one row per code and 1-based ``segment``, with its ``first_day``, ``last_day``, ``count`` and ``win``.

    Days on which the card was not played are skipped. See `find_optimal_segmentation` for ``penalty`` and
    tie-breaking.
    """
    daily_decks = aggregate_sides(
        sides.withColumn("day", utc_day("ts")), ["day", "deck_id"], ["count", "won"]
    )
    daily_cards = roll_up(
        daily_decks.withColumn("code", explode(distinct_codes("deck_id"))),
        ["code", "day"],
    )
    series = daily_cards.groupBy("code").agg(
        *aliased_exprs(days="sort_array(collect_list(struct(day, count, won)))")
    )

    def assign_segments(counts: pa.Array, wins: pa.Array) -> pa.Array:
        pairs = zip(counts.to_pylist(), wins.to_pylist(), strict=True)
        return pa.array(
            [find_optimal_segmentation(*pair, penalty) for pair in pairs],
            pa.list_(pa.int32()),
        )

    return (
        series.withColumn(
            "segments",
            arrow_udf(assign_segments, "array<int>")("days.count", "days.won"),
        )
        .selectExpr("code", "inline(arrays_zip(days, segments)) AS (each, segment)")
        .groupBy("code", "segment")
        .agg(
            *aliased_exprs(
                first_day="min(each.day)",
                last_day="max(each.day)",
                count="sum(each.count)",
                win="sum(each.won)",
            )
        )
        .withColumn("win_ratio", expr("win / count"))
    )


def find_optimal_segmentation(
    counts: list[int], wins: list[int], penalty: float
) -> list[int]:
    """Return each day's 1-based segment id in the minimum-cost segmentation.

    A segment's cost is its binomial deviance plus ``penalty * log(sum(counts))``. Ties are broken by fewest
    segments, then by the earlier boundary at the first point of difference.
    """
    cum_counts = np.cumsum([0, *counts])
    cum_wins = np.cumsum([0, *wins])
    num_days = len(counts)
    # DP state for each suffix of the series: minimum cost, number of segments, and end of the first segment.
    costs = np.zeros(num_days + 1)
    num_segments = np.zeros(num_days + 1, int)
    ends = np.zeros(num_days, int)
    for start in reversed(range(num_days)):
        count, win = (
            cum_counts[start + 1 :] - cum_counts[start],
            cum_wins[start + 1 :] - cum_wins[start],
        )
        deviance = -2 * sum(
            observed * np.log(np.maximum(observed, 1) / count)
            for observed in (win, count - win)
        )
        candidate_costs = (
            deviance + penalty * np.log(cum_counts[-1]) + costs[start + 1 :]
        )
        tied_ends = (
            start
            + 1
            + np.flatnonzero(
                candidate_costs <= candidate_costs.min() * (1 + _TIE_TOLERANCE)
            )
        )
        ends[start] = end = tied_ends[num_segments[tied_ends].argmin()]
        costs[start], num_segments[start] = (
            candidate_costs[end - start - 1],
            num_segments[end] + 1,
        )
    segment_ids = []
    for segment_id in range(1, num_segments[0] + 1):
        segment_ids += [segment_id] * (ends[len(segment_ids)] - len(segment_ids))
    return segment_ids
