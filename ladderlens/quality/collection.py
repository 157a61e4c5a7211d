"""Ingestion metrics for sightings: duplicates, arrival lag and row counts after each cleaning stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, lit

from ladderlens.functions.columns import aliased_exprs
from ladderlens.functions.times import SECONDS_PER_DAY, utc_day
from ladderlens.operators import eligibility
from ladderlens.operators.dedup import (
    drop_exact_duplicates,
    mark_near_duplicates,
    get_recent_matches,
)
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import (
    prepare_ordered_scan,
    forward_fill,
    running_row_number,
    previous_value,
    running_sum,
)
from ladderlens.operators.sightings import (
    FINGERPRINT,
    IS_VALID,
    MATCH_KEY,
    flatten_sightings,
)
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON, Settings


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the exact duplicates of each match and report conflicts between them."""
    return summarize_exact_duplicates(Dataset(spark, data_dir).sightings())


def summarize_exact_duplicates(sightings: DataFrame) -> DataFrame:
    """Return one row per match key, with the retained ``rec_id`` and the number of ``sightings``.

    ``mirrored`` counts the duplicates whose player order is swapped relative to the retained row, and
    ``winner_conflict`` flags matches whose duplicates disagree on the winner.
    """
    duplicate_stats = sightings.groupBy(*MATCH_KEY).agg(
        *aliased_exprs(
            survivor="min(rec_id)",
            sightings="count(*)",
            low_first="count_if(utag0 = tag_low)",
            survivor_low_first="min_by(utag0 = tag_low, rec_id)",
            low_won="count_if(if(winner = 1, utag0, utag1) = tag_low)",
        )
    )
    return duplicate_stats.selectExpr(
        *MATCH_KEY,
        "survivor AS rec_id",
        "sightings",
        "if(survivor_low_first, sightings - low_first, low_first) AS mirrored",
        "low_won > 0 AND low_won < sightings AS winner_conflict",
    )


def dedup_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sighting dropped as a near duplicate to the battle that was retained."""
    return trace_duplicate_chains(
        get_recent_matches(Dataset(spark, data_dir).table("battles"), SEASON),
        SEASON.near_gap_seconds,
    )


def trace_duplicate_chains(matches: DataFrame, gap_seconds: int) -> DataFrame:
    """Map each near duplicate to the first row of its chain, ``kept_rec_id``. Chains may be any length.

    ``position`` is the row's position in the chain. ``gap_seconds`` and ``offset_seconds`` are the time
    elapsed since the previous row and since the first row.

    Only the duplicates are sorted: if a duplicate's predecessor is not itself a duplicate, that
    predecessor is the head of the chain.
    """
    duplicates = (
        mark_near_duplicates(matches, gap_seconds)
        .filter("near_duplicate")
        .select(*FINGERPRINT, "ts", "rec_id", "previous_id", "previous_second")
    )
    chain_head = expr(
        "if(previous_id = duplicate_before, NULL, struct(previous_id, previous_second, place))"
    )
    chains = (
        prepare_ordered_scan(duplicates, FINGERPRINT, ["ts", "rec_id"])
        .scan(place=running_row_number(), duplicate_before=previous_value("rec_id"))
        .scan(head=forward_fill(chain_head))
    )
    return chains.rows.selectExpr(
        "rec_id",
        "head.previous_id AS kept_rec_id",
        "int(place - head.place + 2) AS position",
        "unix_seconds(ts) - previous_second AS gap_seconds",
        "unix_seconds(ts) - head.previous_second AS offset_seconds",
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per arrival day, the sightings left after each cleaning stage and those failing each check."""
    return compute_cleaning_funnel(Dataset(spark, data_dir).table("battles"), SEASON)


def compute_cleaning_funnel(battles: DataFrame, settings: Settings) -> DataFrame:
    """Compute the cleaning funnel for a table of sightings. A clean battle may fail several checks.

    Old and near-duplicate rows are flagged instead of dropped, so one cleaning run counts every stage.
    """
    sightings = eligibility.with_eligibility(
        flatten_sightings(battles), settings
    ).withColumn("day", utc_day("collected_at"))
    input_counts = sightings.groupBy("day").agg(
        *aliased_exprs(sightings="count(*)", valid=f"count_if({IS_VALID})")
    )
    matches = drop_exact_duplicates(sightings.filter(IS_VALID)).withColumn(
        "recent", col("ts") > lit(settings.cutoff)
    )
    is_clean = expr("recent AND NOT near_duplicate")
    conditions = {
        "after_exact": lit(True),
        "after_time": col("recent"),
        "clean": is_clean,
        "fail_deck": is_clean & ~eligibility.has_complete_decks(),
        "fail_strength": is_clean & ~eligibility.is_balanced(settings.max_strength_gap),
        "fail_touch": is_clean & ~eligibility.both_active(),
        "fail_league": is_clean
        & ~eligibility.both_reached_league(settings.min_best_league),
        "eligible": is_clean & col("eligible"),
    }
    stage_counts = (
        mark_near_duplicates(matches, settings.near_gap_seconds, by=["recent"])
        .groupBy("day")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    return input_counts.join(stage_counts, "day", "left").fillna(0)


def collection_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag per day, to help decide how long to wait for late data before publishing."""
    return compute_lag_percentiles(Dataset(spark, data_dir).sightings())


def compute_lag_percentiles(
    sightings: DataFrame, percentiles: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Compute exact lag percentiles in seconds per arrival day, using a cumulative histogram.

    ``early`` counts the sightings with a negative lag, and ``late`` those with a lag of more than a day.
    """
    lag = expr("unix_seconds(collected_at) - unix_seconds(ts) AS lag")
    histogram = (
        sightings.select(utc_day("collected_at").alias("day"), lag)
        .groupBy("day", "lag")
        .count()
    )
    sorted_histogram = prepare_ordered_scan(histogram, ["day"], ["lag"])
    daily_totals = sorted_histogram.rows.groupBy("day").agg(
        *aliased_exprs(total="sum(count)")
    )
    return (
        join_lookup(
            sorted_histogram.scan(through=running_sum("count")).rows,
            daily_totals,
            ["day"],
        )
        .groupBy("day")
        .agg(
            *aliased_exprs(
                sightings="sum(count)",
                early="sum(if(lag < 0, count, 0))",
                late=f"sum(if(lag > {SECONDS_PER_DAY}, count, 0))",
                **{
                    f"p{pct}": f"min(if(100 * through >= {pct} * total, lag, NULL))"
                    for pct in percentiles
                },
                max_lag="max(lag)",
            )
        )
    )
