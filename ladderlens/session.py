"""Helpers to create a Spark session and read or override its configuration."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because streaming state for a day of battle records does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Jobs have many stages, and classes evicted from the codegen cache need recompilation and JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Stages are short in local mode, so fixed per-stage overhead is significant.
_LOCAL_DEFAULTS = {
    # AQE re-plans the query and regenerates its explain string after every stage, which is slow for wide rows.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Each sort and aggregation in each task zeroes at least one memory page, up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Job results do not depend on this tuning."""
    local_defaults = (
        _LOCAL_DEFAULTS if master and _LOCAL_MASTER.fullmatch(master) else {}
    )
    builder = SparkSession.builder.appName("ladderlens").config(
        map={**_DEFAULTS, **local_defaults, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return _LOCAL_MASTER.fullmatch(spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use when data size is a poor estimate of compute cost.

    This is the session's shuffle partition count, capped in local mode, where many tasks per core do not help.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's or package's functions by value, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


@contextmanager
def overridden(spark: SparkSession, config: Mapping[str, str]) -> Iterator[None]:
    """Override Spark config within a ``with`` block. This also affects other threads sharing the session."""
    original_config = {key: spark.conf.get(key, None) for key in config}
    try:
        for key, value in config.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
