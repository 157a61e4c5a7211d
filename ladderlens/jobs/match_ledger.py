"""An append-only table of all reported matches. New loads are deduplicated against it without shuffling the table.

The table is bucketed and sorted by player pair, match date and round, so even a pair that plays very often is
spread across all buckets. Only the incoming load is shuffled, into the same buckets. Unlike `battle_store`, the
ledger never updates a row: the first load to report a match takes precedence, and near duplicates are retained.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ladderlens.functions.times import utc_month
from ladderlens.operators.ranking import first_per_group
from ladderlens.operators.sightings import MATCH_KEY, filter_valid_sightings
from ladderlens.plans.dataset import Dataset
from ladderlens.session import overridden, get_parallelism
from ladderlens.storage.scratch import new_scratch_path


def first_seen_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append sightings to a ledger in monthly loads, and return each match with the month it was first reported."""
    sightings = (
        Dataset(spark, data_dir)
        .table("battles")
        .withColumn("first_load", utc_month("collected_at"))
    )
    months = sorted(
        row[0] for row in sightings.select("first_load").distinct().collect()
    )
    table_name = f"ladderlens_{uuid4().hex}"
    path = new_scratch_path(spark, "ledger")
    try:
        for month in months or [None]:
            append_new_matches(
                sightings.filter(col("first_load") == month),
                table_name,
                get_parallelism(spark),
                path,
            )
        return spark.table(table_name).select(
            "rec_id", "ts", "round", "tag_low", "tag_high", "first_load"
        )
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def append_new_matches(
    batch: DataFrame, table_name: str, buckets: int, path: str | None = None
) -> None:
    """Append the result of `find_new_matches` to a session catalog table, creating it on the first load.

    ``buckets`` and ``path`` must stay the same across loads. The append is idempotent, so an interrupted job
    can safely be rerun. Concurrent writers to the same table are not supported.
    """
    # With one task per bucket, each load is shuffled once and adds one file per bucket.
    bucket_aligned_conf = {
        "spark.sql.shuffle.partitions": str(buckets),
        "spark.sql.adaptive.enabled": "false",
    }
    with overridden(batch.sparkSession, bucket_aligned_conf):
        writer = (
            find_new_matches(batch, table_name)
            .write.bucketBy(buckets, *MATCH_KEY)
            .sortBy(*MATCH_KEY)
        )
        (writer.option("path", path) if path else writer).saveAsTable(
            table_name, "parquet", mode="append"
        )


def find_new_matches(batch: DataFrame, table_name: str) -> DataFrame:
    """Return the sighting with the lowest ``rec_id``, plus its match key, for each valid match not yet in the table."""
    spark = batch.sparkSession
    sightings = filter_valid_sightings(batch).select(
        *batch.columns, "ts", "tag_low", "tag_high"
    )
    matches = first_per_group(sightings, MATCH_KEY, ["rec_id"])
    if not spark.catalog.tableExists(table_name):
        return matches
    return matches.join(
        spark.table(table_name).select(*MATCH_KEY).hint("merge"),
        list(MATCH_KEY),
        "anti",
    )
