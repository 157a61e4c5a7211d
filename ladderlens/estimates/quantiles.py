"""Approximate percentiles of player metrics using mergeable quantile summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from ladderlens.functions.rates import finite_or_null
from ladderlens.plans.dataset import Dataset

# The rank error of an estimate is at most the group size divided by this value.
_ACCURACY = 2000


def league_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of trophies, card strength and wasted elixir for each league."""
    return estimate_quantiles(
        Dataset(spark, data_dir).sides(), "league", ("trophies", "strength", "elixir")
    )


def estimate_quantiles(
    sides: DataFrame,
    group_col: str,
    metrics: Sequence[str],
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Return the count ``n`` and approximate, non-interpolated percentiles of finite values per group and metric."""
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _ACCURACY
    )
    return (
        sides.selectExpr(
            group_col, f"stack({len(metrics)}, {stack_args}) AS (metric, value)"
        )
        .filter(finite_or_null("value").isNotNull())
        .groupBy(group_col, "metric")
        .agg(count("*").alias("n"), estimates.alias("estimates"))
        .selectExpr(
            group_col,
            "metric",
            "n",
            *(
                f"estimates[{i}] AS p{percentile}"
                for i, percentile in enumerate(percentiles)
            ),
        )
    )
