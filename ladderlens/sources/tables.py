"""Read and write Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderlens.sources.schemas import REQUIRED_COLUMNS, TABLE_SCHEMAS
from ladderlens.storage.files import HadoopPath, OwnedDirectory

_NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"


class MissingColumnsError(ValueError):
    """Raised when a table is missing a required column."""


def read_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet file or directory with the schema of the input table ``name``; see `require_columns`."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    require_columns(spark, path, df.columns)
    return df


def require_columns(spark: SparkSession, path: str, columns: Iterable[str]) -> None:
    """Raise if the Parquet files lack an ID or arrival time in ``columns``, which would silently be read as null."""
    if not (required_cols := REQUIRED_COLUMNS.intersection(columns)):
        return
    try:
        actual_cols = spark.read.parquet(path, recursiveFileLookup=True).columns
    except AnalysisException as error:
        if error.getCondition() == _NO_FILES_ERROR_CLASS:
            return
        raise
    if missing_cols := sorted(required_cols.difference(actual_cols)):
        raise MissingColumnsError(f"{path} lacks {' and '.join(missing_cols)}")


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back.

    Raises `FileExistsError` if the path contains anything other than such a table, to prevent accidental data loss.
    The rebalance hint writes each small partition as one file and splits large ones across tasks.
    """
    target = HadoopPath(df.sparkSession, path)
    allowed_prefixes = (
        "_SUCCESS",
        "._SUCCESS",
        "_temporary",
        "part-",
        ".part-",
        f"{partition_by}=",
    )
    if target.is_file() or not all(
        name.startswith(allowed_prefixes) for name in target.names("*")
    ):
        raise FileExistsError(f"{path} holds something other than a table to replace")
    writer = (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_if_absent(df: DataFrame, path: str) -> None:
    """Atomically write the DataFrame to ``path``, unless the path already exists from an earlier run."""
    spark = df.sparkSession
    parent_dir = path.rpartition("/")[0]
    if not (target := HadoopPath(spark, path)).exists():
        with OwnedDirectory(spark, f"{parent_dir}.draft") as temp_dir:
            df.write.parquet(temp_dir.path)
            HadoopPath(spark, parent_dir).make_folder()
            temp_dir.move_to(target, replace=False)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
