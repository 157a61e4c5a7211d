"""Broadcast and salted joins between a large, skewed table and a smaller lookup table of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from ladderlens.session import get_parallelism
from ladderlens.storage.scratch import stage, stage_with_metrics, stage_with_size

BROADCAST_LIMIT_KEY = "spark.ladderlens.broadcastBytes"
# Raw data size. The broadcast hash table takes a few times as much memory.
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
# Salted splits are hash-partitioned, which only balances the load if each task gets several.
_SPLITS_PER_TASK = 8


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold, in bytes of raw data."""
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Stage one side of a join without hot keys, and hint a broadcast or sort-merge join based on its size."""
    lookup, size_bytes = stage_with_size(lookup)
    return (
        broadcast(lookup)
        if size_bytes <= get_broadcast_limit(lookup.sparkSession)
        else lookup.hint("merge")
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key. ``how`` is inner, left, semi or anti.

    The lookup is staged and measured. If it fits within ``spark.ladderlens.broadcastBytes``, it is broadcast
    and ``df`` is not shuffled. Otherwise both sides are shuffled, and each hot key is salted in proportion
    to its row count. ``counts`` holds the ``count`` of rows per key, or a value proportional to it.
    If it is omitted, ``df`` is staged and counted. Either way, ``df`` is computed only once.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"unsupported join type: {how}")
    keys = list(keys)
    lookup, size_bytes = stage_with_size(lookup)
    if size_bytes <= get_broadcast_limit(df.sparkSession):
        return df.join(broadcast(lookup), keys, how)
    if counts is None:
        df = stage(df)
        counts = df.groupBy(*keys).count()
    return join_salted(df, lookup, keys, how, counts)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, counts: DataFrame
) -> DataFrame:
    """Run `join_lookup` as a salted shuffle join at any lookup size. Only the `find_hot_keys` result reaches the driver."""
    hot_keys = broadcast(
        find_hot_keys(counts.select(*keys, "count")).withColumnRenamed(
            "salts", "_salts"
        )
    )
    # Rows with a null join key never match, so they can go to any partition.
    salt_expr = f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, hash(*), nvl2(_salts, pmod(hash(*), _salts), 0))"
    salted_df = df.join(hot_keys, keys, "left").withColumn("_salt", expr(salt_expr))
    replicated_lookup = lookup.join(hot_keys, keys, "left").withColumn(
        "_salt", expr("explode(sequence(0, nvl(_salts, 1) - 1))")
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_lookup.drop("_salts").hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(counts: DataFrame) -> DataFrame:
    """Return the keys whose ``count`` exceeds an eighth of the mean rows per task.

    ``salts`` is the number of splits needed to fit that limit. There are always fewer than eight hot keys per task.
    """
    counts, metrics = stage_with_metrics(counts, total="nvl(sum(count), 0)")
    rows_per_split = max(
        1, metrics["total"] / (_SPLITS_PER_TASK * get_parallelism(counts.sparkSession))
    )
    return (
        counts.filter(f"count > {rows_per_split}")
        .withColumn("salts", expr(f"int(ceil(count / {rows_per_split}D))"))
        .drop("count")
    )
