"""Find subsets whose win ratio is significantly above 50%, with multiple testing correction.

Testing thousands of subsets produces false positives by chance. The Benjamini-Hochberg procedure (1995) controls
the false discovery rate. It needs each p-value's rank and a running minimum over the larger p-values. Both are
computed as prefix scans, so the p-values are never collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, least

from ladderlens.functions.columns import aliased_exprs
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import (
    preceding_max,
    prepare_ordered_scan,
    running_row_number,
)
from ladderlens.operators.support import find_supported_subsets
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON


def winning_subsets(spark: SparkSession, data_dir: str, fdr: float = 0.05) -> DataFrame:
    """Test each supported subset against a 50% win ratio and flag those significant at false discovery rate ``fdr``."""
    subsets = find_supported_subsets(Dataset(spark, data_dir).plays(), SEASON).select(
        "k", "id", "count", "win"
    )
    results = with_q_values(
        subsets.withColumn("p_value", chernoff_p_value("win", "count")), ["k"], "id"
    )
    return results.select(
        *subsets.columns,
        "p_value",
        "q_value",
        (col("q_value") <= fdr).alias("is_winner"),
    )


def chernoff_p_value(wins_col: str, count_col: str) -> Column:
    """Return the Chernoff bound on the upper tail of a fair binomial, a valid p-value at any sample size.

    Assumes battles are independent. `estimates.rank_intervals` shows how much a result depends on a few players.
    """
    ratio = f"least({wins_col} / {count_col}, 1D)"
    kl_divergence = (
        f"{ratio} * ln(2 * {ratio}) + nvl((1 - {ratio}) * ln(2 - 2 * {ratio}), 0)"
    )
    return expr(
        f"if(2 * {wins_col} > {count_col}, exp(-{count_col} * ({kl_divergence})), 1D)"
    )


def with_q_values(
    tests: DataFrame, family_keys: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Add ``q_value``: the lowest false discovery rate at which each ``p_value`` is significant within its family."""
    with_family_size = join_lookup(
        tests,
        tests.groupBy(*family_keys).agg(*aliased_exprs(_tests="count(*)")),
        family_keys,
    )
    scaled_p_value = expr("p_value * _tests / (_tests - _from_last + 1)")
    ranked = prepare_ordered_scan(
        with_family_size, family_keys, [desc("p_value"), tiebreak_col]
    ).scan(_from_last=running_row_number())
    with_running_min = ranked.scan(_later=preceding_max(-scaled_p_value)).rows
    return with_running_min.select(
        *tests.columns, least(scaled_p_value, -col("_later")).alias("q_value")
    )
