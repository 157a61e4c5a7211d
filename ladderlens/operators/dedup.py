"""Deduplicate sightings into battles. Both players report a match, often repeatedly and seconds apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, unix_seconds

from ladderlens.operators.eligibility import with_eligibility
from ladderlens.operators.ranking import first_per_group
from ladderlens.operators.sightings import (
    FINGERPRINT,
    MATCH_KEY,
    filter_played_after,
    filter_valid_sightings,
)
from ladderlens.settings import Settings

# Time bucket width as a multiple of the gap. About one in this many rows is replicated into the next bucket.
_GAPS_PER_TIME_BUCKET = 50


def clean_sightings(battles: DataFrame, settings: Settings) -> DataFrame:
    """Return recent, deduplicated battles as whole records with the `flatten_sightings` columns and ``eligible``."""
    return drop_near_duplicates(
        get_recent_matches(battles, settings), settings.near_gap_seconds
    )


def get_recent_matches(battles: DataFrame, settings: Settings) -> DataFrame:
    """Return the valid sightings played after the cutoff, with exact duplicates removed.

    Exact duplicates share their date, so old rows can be filtered out before the first shuffle. Ineligible
    rows cannot, since they must still suppress their duplicates. They are flagged here, so that the
    shuffles carry one boolean instead of the six fields it is derived from.
    """
    sightings = filter_played_after(filter_valid_sightings(battles), settings.cutoff)
    return drop_exact_duplicates(with_eligibility(sightings, settings))


def drop_exact_duplicates(
    sightings: DataFrame, tiebreak: Sequence[Column] = ()
) -> DataFrame:
    """Keep the lowest ``rec_id`` per date string, round and unordered player pair, breaking ties by ``tiebreak``.

    Duplicates are also dropped map-side, so each task shuffles at most one row per match.
    ``ts`` is derived from the date; it comes first in the key because Spark sorts on an eight-byte prefix.
    """
    return first_per_group(sightings, ["ts", *MATCH_KEY], ["rec_id", *tiebreak])


def drop_near_duplicates(sightings: DataFrame, gap_seconds: int) -> DataFrame:
    """Drop each sighting that follows one with the same fingerprint by at most ``gap_seconds``.

    The earlier sighting may itself be dropped: with a gap of 10, only the first of the sightings at
    0, 8, 16 and 24 seconds is kept. Gaps are measured in whole epoch seconds.
    """
    marked = mark_near_duplicates(sightings, gap_seconds)
    return marked.filter("NOT near_duplicate").drop(
        "near_duplicate", "previous_id", "previous_second"
    )


def mark_near_duplicates(
    sightings: DataFrame, gap_seconds: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``near_duplicate`` flag; see `drop_near_duplicates`. Rows that differ in ``by`` are never compared.

    For a near duplicate, ``previous_id`` and ``previous_second`` identify the preceding sighting.
    """
    window = Window.partitionBy("span", *FINGERPRINT, *by).orderBy("ts", "rec_id")
    lag_cols = {"previous_id": col("rec_id"), "previous_second": unix_seconds("ts")}
    return (
        assign_time_buckets(sightings, gap_seconds)
        .withColumns(
            {name: lag(value).over(window) for name, value in lag_cols.items()}
        )
        .filter("NOT echo")
        .drop("span", "echo")
        .selectExpr(
            "*",
            f"(unix_seconds(ts) - previous_second <= {gap_seconds}) IS TRUE AS near_duplicate",
        )
    )


def assign_time_buckets(sightings: DataFrame, gap_seconds: int) -> DataFrame:
    """Assign rows to time buckets (``span``) of a few minutes that can be deduplicated independently.

    Adding ``span`` to a partition key avoids skew from a heavily repeated player pair. A row within
    ``gap_seconds`` of its bucket's end is replicated into the next bucket and flagged ``echo``, so that
    every row's possible predecessors are in its own bucket.
    """
    bucket_seconds = _GAPS_PER_TIME_BUCKET * max(gap_seconds, 1)
    bucket = f"floor(unix_seconds(ts) / {bucket_seconds})"
    bucket_after_gap = f"floor((unix_seconds(ts) + {gap_seconds}) / {bucket_seconds})"
    return sightings.withColumn(
        "echo",
        expr(
            f"explode(if({bucket_after_gap} > {bucket}, array(false, true), array(false)))"
        ),
    ).withColumn("span", expr(f"{bucket} + int(echo)"))
