"""Spark sessions with non-default configuration for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ladderlens.graphs.propagation import EDGES_PER_SHARD_KEY
from ladderlens.operators.joins import BROADCAST_LIMIT_KEY

_LARGE_DATA_CONFIG = {
    BROADCAST_LIMIT_KEY: "0",
    EDGES_PER_SHARD_KEY: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def create_large_data_session(spark: SparkSession) -> SparkSession:
    """Create a session with broadcast joins disabled, groups spread across several tasks, and a non-UTC time zone."""
    session = spark.newSession()
    for key, value in _LARGE_DATA_CONFIG.items():
        session.conf.set(key, value)
    return session
