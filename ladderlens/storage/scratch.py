"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A result used by several branches of a job is written once as Parquet. Unlike caching, this survives
executor loss, truncates the lineage and allows column pruning in each branch.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ladderlens.functions.columns import aliased_exprs
from ladderlens.session import is_local, overridden, get_parallelism
from ladderlens.storage.files import HadoopPath, OwnedDirectory

_scoped_dir: ContextVar[str | None] = ContextVar("scoped_folder", default=None)
_application_dirs: dict[str, str] = {}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    return f"{_scoped_dir.get() or _get_application_dir(spark)}/{label}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data staged in a ``with`` block on exit, so long-running processes do not accumulate scratch files."""
    with OwnedDirectory(
        spark, f"{get_checkpoint_root(spark)}/ladderlens"
    ) as scratch_dir:
        token = _scoped_dir.set(scratch_dir.path)
        try:
            yield
        finally:
            _scoped_dir.reset(token)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialize the rows to shared storage and return a DataFrame that reads them back."""
    return _written(rows, new_scratch_path(rows.sparkSession, "stage"), {})


def stage_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """`stage` the rows and also return their size in bytes, disabling compression so it reflects the raw data."""
    path = new_scratch_path(rows.sparkSession, "stage")
    staged = _written(
        rows, path, {"compression": "none", "parquet.enable.dictionary": "false"}
    )
    return staged, HadoopPath(rows.sparkSession, path).size()


def stage_with_metrics(
    rows: DataFrame, /, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """`stage` the rows and evaluate SQL aggregates over them.

    An ``Observation`` would avoid the second scan, but in Spark 4.1 it leaves the session unserializable,
    which breaks every MLlib model used in that session afterwards.
    """
    staged = stage(rows)
    (metrics,) = staged.select(*aliased_exprs(**aggregates)).collect()
    return staged, metrics.asDict()


def stage_by(rows: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Checkpoint the rows partitioned and sorted by ``keys``, so joins on those keys need no shuffle or sort.

    Plain Parquet does not preserve partitioning or sort order. A checkpoint does, but only with AQE disabled.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_application_dir(spark))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        return (
            rows.repartition(num_partitions, *keys)
            .sortWithinPartitions(*keys)
            .checkpoint()
        )


def stage_in_buckets(rows: DataFrame, key: str) -> DataFrame:
    """Stage the rows bucketed by ``key``, so joins and aggregations on it need no shuffle.

    The write does not shuffle: each task writes one file per bucket it has rows for, so it should hold few keys.
    Bucketing metadata requires a catalog table. The table is dropped once resolved, leaving its files in place.
    """
    spark = rows.sparkSession
    table_name = f"ladderlens_{uuid4().hex}"
    writer = rows.write.bucketBy(get_parallelism(spark), key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "buckets"),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _written(rows: DataFrame, path: str, options: dict[str, str]) -> DataFrame:
    rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_application_dir(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    if root not in _application_dirs:
        app_dir = OwnedDirectory(spark, f"{root}/ladderlens")
        app_dir.remove_on_exit()
        _application_dirs[root] = app_dir.path
    return _application_dirs[root]
