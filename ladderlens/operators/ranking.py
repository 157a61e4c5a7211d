"""Select the top N rows per group without sorting a whole group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, expr, struct

from ladderlens.functions.columns import ColumnOrName
from ladderlens.functions.rates import exact_ratio_sort_keys
from ladderlens.session import get_parallelism

_HEATS_PER_MERGE = 32


def leaderboard_order(tiebreak: str) -> list[Column]:
    """Return the sort order: exact ``win / count`` descending, ``count`` descending, then ``tiebreak`` ascending."""
    return [
        *(key.desc_nulls_last() for key in exact_ratio_sort_keys()),
        desc("count"),
        asc(tiebreak),
    ]


def leaderboard_sort_key(tiebreak: str) -> Column:
    """Return a struct that sorts ascending in `leaderboard_order`, for selecting the top row with ``min_by``."""
    return struct(*(-key for key in exact_ratio_sort_keys()), -col("count"), tiebreak)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group sorted by ``order_by``, with a 1-based ``rank``.

    For small ``n``, Spark applies the limit map-side before the shuffle. Above its threshold it would send
    each whole group to one task, so groups are first hashed into buckets that each keep their top ``n``.
    The buckets are then merged in a tree reduction, at most a few dozen at a time.
    """
    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        num_buckets = get_parallelism(spark)
        df = df.withColumn("_heat", expr(f"pmod(xxhash64(*), {num_buckets})"))
        while num_buckets > 1:
            partial_top_n = _limit_per_group(df, [*keys, "_heat"], order_by, n).drop(
                "_place"
            )
            df = partial_top_n.withColumn(
                "_heat", expr(f"_heat div {_HEATS_PER_MERGE}")
            )
            num_buckets = -(-num_buckets // _HEATS_PER_MERGE)
        df = df.drop("_heat")
    return _limit_per_group(df, keys, order_by, n).withColumnRenamed("_place", "rank")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group sorted by ``order_by``. Each task shuffles at most one row per group."""
    return _limit_per_group(df, keys, order_by, 1).drop("_place")


def _limit_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}")
