"""Continuous ingestion of raw log files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import date_add, regexp_extract

from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import day_start
from ladderlens.operators.sightings import fill_null_numbers
from ladderlens.sources import log
from ladderlens.storage.scratch import scratch_scope
from ladderlens.streaming.sinks import run_available_now, read_batches, write_batch

_COUNT_EXPRS = {
    "lines": "count(*)",
    "skipped": "count_if(verdict = 'skipped')",
    "accepted": "count_if(verdict = 'accepted')",
    "rejected": f"count_if({log.IS_REJECTED})",
}
_ACCEPTED_TS = "if(verdict = 'accepted', ts, NULL)"
_FILE_STATS_SCHEMA = (
    "file_name string, lines bigint, skipped bigint, accepted bigint, rejected bigint, "
    "first_ts timestamp, last_ts timestamp"
)


def ingest_log(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = 10_000,
    *,
    dated_files: bool = False,
) -> DataFrame:
    """Ingest new log files under ``input_dir`` and return per-file statistics for all files ingested so far.

    Accepted battles are appended to ``<output_dir>/rows``, so ``output_dir`` can be read as a `Feed`. Rejected
    lines are appended to ``<output_dir>/quarantine``. Late, old and duplicate records are not dropped. Files
    are identified by their full path, and each is parsed once for all three output tables.

    ``collected_at`` is the file's modification time. With ``dated_files`` it is the end of the first
    ``YYYY-MM-DD`` date in the file name, or null if that date is invalid. ``rec_id`` is unique and ordered
    by batch, arrival time, path and line.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            decoded_df = log.assign_line_ids(
                log.nullify_non_rejected_text(log.decode_lines(batch_df)),
                files_by=["collected_at"],
            )
            decoded_df = decoded_df.drop("file_name").withColumnRenamed(
                "file_path", "file_name"
            )
            file_stats_df = decoded_df.groupBy("file_name").agg(
                *aliased_exprs(
                    **_COUNT_EXPRS,
                    first_ts=f"min({_ACCEPTED_TS})",
                    last_ts=f"max({_ACCEPTED_TS})",
                )
            )
            write_batch(
                fill_null_numbers(log.to_battle_records(decoded_df, batch_id)).drop(
                    "line_id"
                ),
                f"{output_dir}/rows",
                batch_id,
            )
            write_batch(
                log.select_rejected_lines(decoded_df.drop("line_id")),
                f"{output_dir}/quarantine",
                batch_id,
            )
            write_batch(file_stats_df, f"{output_dir}/tally", batch_id)

    raw_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(
        input_dir, recursiveFileLookup=True
    )
    lines_df = log.with_file_metadata(raw_df)
    if dated_files:
        lines_df = lines_df.withColumn("collected_at", _day_end_from_file_name())
    run_available_now(
        spark,
        lines_df.writeStream.foreachBatch(process_batch).option(
            "checkpointLocation", f"{output_dir}/checkpoint"
        ),
    )
    return read_batches(spark, f"{output_dir}/tally", _FILE_STATS_SCHEMA)


def _day_end_from_file_name() -> Column:
    file_date = regexp_extract("file_name", r"\d{4}-\d\d-\d\d", 0).try_cast("date")
    return day_start(date_add(file_date, 1))
