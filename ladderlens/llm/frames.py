"""Helpers for adding columns to a DataFrame of documents, regardless of its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderlens.functions.columns import ColumnOrName, as_column
from ladderlens.llm.texts import CHUNK_BYTES, TextBatch
from ladderlens.session import overridden, get_parallelism
from ladderlens.storage.scratch import stage

# Composite key that distinguishes documents even when their ids are null or duplicated.
DOC_KEYS = ["id_key", "text_key"]
DOC_KEY_SCHEMA = "id_key bigint, text_key int"
BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

TextAnnotator = Callable[[TextBatch], Mapping[str, Any]]


def wrap_rows(rows: DataFrame) -> DataFrame:
    """Nest all columns in a single ``row`` struct, so that intermediate columns cannot collide with the caller's."""
    return rows.select(struct("*").alias("row"))


def wrap_with_keys(docs: DataFrame) -> DataFrame:
    """Apply `wrap_rows` to the documents and add the `DOC_KEYS` columns."""
    id_key = "coalesce(bigint(row.doc_id), xxhash64('no id', row.text)) AS id_key"
    return wrap_rows(docs).selectExpr("row", id_key, "hash(row.text) AS text_key")


def unwrap_rows(rows: DataFrame, **new_columns: ColumnOrName) -> DataFrame:
    """Flatten the ``row`` struct from `wrap_rows`, adding ``new_columns`` or replacing columns of the same name."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, as_column(value))
    return rows.select(row.alias("row")).select("row.*")


def annotate(
    docs: DataFrame,
    annotator: TextAnnotator,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, computed by applying ``annotator`` to each batch of texts."""
    annotated_df = wrap_rows(docs).withColumn(
        "found", annotation_column("row.text", annotator, schema, chunk_bytes)
    )
    return unwrap_rows(
        annotated_df,
        **{name: f"found.{name}" for name in StructType.fromDDL(schema).names},
    )


def annotation_column(
    text_col: ColumnOrName,
    annotator: TextAnnotator,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Return a struct column with the output of ``annotator`` for each text. Only the text is sent to Python."""
    struct_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct_type)

    def annotate_texts(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(annotator(texts)), arrow_schema)
            for texts in TextBatch.chunks(values, chunk_bytes)
        ]
        release_memory()
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic, or Catalyst would inline it into every filter on its result and evaluate it twice.
    return arrow_udf(annotate_texts, struct_type).asNondeterministic()(
        as_column(text_col).cast("string").cast("binary")
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 2 MiB for the rest of the session, unless a limit is already set.

    By default a batch can reach 64 MiB. The JVM allocates those buffers off-heap and never releases them.
    """
    if spark.conf.get(BATCH_BYTES_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_KEY, "2m")


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files when a query ends, rather than on garbage collection."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def stage_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize the rows with `stage`, under `eager_shuffle_cleanup`."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return stage(rows)


def fixed_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context that fixes the shuffle partition count at `get_parallelism`, for small but compute-heavy rows."""
    partition_conf = {"spark.sql.shuffle.partitions": str(get_parallelism(spark))}
    return overridden(
        spark,
        partition_conf | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    )


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    Catalyst may inline a plain column's expression into every higher-order function that uses it.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def remove_positions_sql(items: str, positions: str) -> str:
    """Build SQL that removes the elements at ``positions`` from the array ``items``, in linear time."""
    return f"transform(array_except(transform({items}, (item, i) -> i), {positions}), i -> {items}[i])"


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by integer ``keys`` so that no group spans batches, and yield each batch with its group ids.

    This lets a task process thousands of small groups at once. The caller must bound the size of each group.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0
        )
        group_ids = np.concatenate([[0], np.cumsum(key_changed)])
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield batch[:last_group_start], group_ids[:last_group_start]
        remainder = batch[last_group_start:]
    if remainder is not None:
        yield remainder, np.zeros(len(remainder), np.int64)
