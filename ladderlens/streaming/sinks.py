"""Streaming sinks with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ladderlens.session import overridden
from ladderlens.sources.tables import write_if_absent
from ladderlens.storage.files import HadoopPath
from ladderlens.storage.scratch import scratch_scope, stage_with_metrics
from ladderlens.storage.snapshots import SnapshotTable

BatchUpdateFn = Callable[[DataFrame, int, DataFrame | None], DataFrame]

# Also merge session windows before the shuffle, so that a hot key shuffles few rows.
_STREAM_CONFIG = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def run_available_now(spark: SparkSession, *writers: DataStreamWriter) -> None:
    """Run the queries concurrently until they have processed all available input."""
    queries = []
    try:
        with overridden(spark, _STREAM_CONFIG):
            for writer in writers:
                queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def build_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends the stream to the Parquet table at ``path``."""
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{path}.checkpoint"
    )


def append(
    stream_df: DataFrame, path: str, *other_writers: DataStreamWriter
) -> DataFrame:
    """Append all available input to the table at ``path`` and return it. ``other_writers`` run concurrently."""
    run_available_now(
        stream_df.sparkSession, build_append_writer(stream_df, path), *other_writers
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(path)


def stream_batch_summaries(
    stream_df: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    schema: str,
    path: str,
    *other_writers: DataStreamWriter,
) -> DataFrame:
    """Write a summary of each available micro-batch to ``path`` and return the summaries as a stream.

    ``other_writers`` run concurrently. ``summarize`` must stage its batch: even a replayed batch has to be
    computed so that upstream operators commit their state.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(summarize(batch_df), path, batch_id)

    spark = stream_df.sparkSession
    HadoopPath(spark, path).make_folder()
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{path}.checkpoint"
    )
    run_available_now(spark, writer, *other_writers)
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def foreach_batch_idempotent(
    stream_df: DataFrame,
    path: str,
    batch_fn: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Apply each available non-empty micro-batch to the table at ``path`` exactly once.

    ``batch_fn`` takes a staged batch and its batch ID. It may write other output, as long as those writes
    are idempotent. It must commit to the table last, using the batch ID as the label, so that a replayed
    batch is never applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with scratch_scope(spark):
            # Even a skipped batch must be computed so that upstream operators commit their state.
            staged_df, metrics = stage_with_metrics(batch_df, rows="count(*)")
            latest_snapshot = SnapshotTable(spark, path).latest()
            if not metrics["rows"] or (
                latest_snapshot and int(latest_snapshot.label) >= batch_id
            ):
                return
            # Streaming queries disable adaptive query execution, but the rest is ordinary batch processing.
            with overridden(spark, {"spark.sql.adaptive.enabled": "true"}):
                batch_fn(staged_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    run_available_now(
        stream_df.sparkSession,
        writer.option("checkpointLocation", f"{path}.checkpoint"),
    )


def fold(stream_df: DataFrame, path: str, update_fn: BatchUpdateFn) -> None:
    """Use `foreach_batch_idempotent` to maintain a table that is small enough to overwrite on every batch.

    ``update_fn`` takes a batch, its batch ID and the current table (initially ``None``), and returns the new table.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = SnapshotTable(batch_df.sparkSession, path)
        table.commit(
            str(batch_id),
            update_fn(batch_df, batch_id, table.read() if table.latest() else None),
        )

    foreach_batch_idempotent(stream_df, path, commit_batch)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Atomically append one batch to a table. Replaying a batch that was already written is a no-op.

    A stream that reads the table therefore never sees a duplicate file, or one that is later deleted.
    """
    write_if_absent(df, f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches that `write_batch` has written to ``path``, or an empty DataFrame if there are none."""
    paths = [path] if HadoopPath(spark, path).exists() else []
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
