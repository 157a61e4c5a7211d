"""Track whether users play a deck after requesting it.

A stream-stream interval join would pair every request with every matching battle, which is quadratic for
an account that repeatedly requests and plays the same deck. Instead, both streams are unioned into one
timeline per player and deck, and each request is matched to the next play (a forward as-of join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, unix_micros, when

from ladderlens.functions.codes import canonical_deck_id
from ladderlens.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    micros_between,
)
from ladderlens.operators.joins import join_lookup
from ladderlens.operators.ordered import prepare_ordered_scan, forward_fill
from ladderlens.operators.sides import to_sides
from ladderlens.plans.dataset import Dataset
from ladderlens.settings import SEASON
from ladderlens.streaming.dedup import timely_sightings
from ladderlens.streaming.feed import Feed
from ladderlens.streaming.replay import replay
from ladderlens.streaming.sinks import fold, read_batches, write_batch

_OUTCOME_SCHEMA = "request_id bigint, utag string, deck_id string, adopted boolean, played_at timestamp"
_JOIN_KEYS = ["utag", "deck_id"]


def follow_adoption(
    battles: Feed, requests: Feed, folder: str, within_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Append the outcome of each complete-deck request to ``<folder>/outcomes`` once it is final.

    An outcome is final once the request stream has advanced past the request and the battle stream has advanced
    past the last on-time record that could match it. ``<folder>/pending`` holds only the requests and plays at or
    after that watermark. A request that arrives behind the watermark was either already processed or is too late
    to process, and is written to ``<folder>/late_requests``.
    """
    outcomes_path = f"{folder}/outcomes"

    def compute_watermark(events: DataFrame) -> int | None:
        max_arrivals = dict(
            events.groupBy("is_request").agg(F.max(unix_micros("arrived"))).collect()
        )
        delay_micros = (within_seconds + battles.timely_seconds) * MICROS_PER_SECOND
        return (
            min(max_arrivals[True], max_arrivals[False] - delay_micros)
            if len(max_arrivals) == 2
            else None
        )

    def process_batch(
        batch: DataFrame, batch_id: int, pending: DataFrame | None
    ) -> DataFrame:
        # Each feed's latest arrival is never before the watermark, so it can be recomputed from the pending rows.
        if (
            pending is not None
            and (prev_watermark := compute_watermark(pending)) is not None
        ):
            late_requests = batch.filter(
                f"is_request AND unix_micros(at) < {prev_watermark}"
            )
            write_batch(
                late_requests.selectExpr(
                    "request_id", *_JOIN_KEYS, "at AS requested_at"
                ),
                f"{folder}/late_requests",
                batch_id,
            )
            batch = batch.filter(f"unix_micros(at) >= {prev_watermark}")
        events = batch if pending is None else batch.unionByName(pending)
        if (watermark := compute_watermark(events)) is None:
            return events
        finalized = events.filter(f"is_request AND unix_micros(at) < {watermark}")
        write_batch(
            _match_next_plays(
                finalized, events.filter("NOT is_request"), within_seconds
            ),
            outcomes_path,
            batch_id,
        )
        return events.filter(f"unix_micros(at) >= {watermark}")

    deck_requests = requests.rows().withColumns(
        {
            "deck_id": canonical_deck_id("picks"),
            "at": col("requested_at"),
            "arrived": col("requested_at"),
        }
    )
    plays = to_sides(timely_sightings(battles), SEASON).selectExpr(
        *_JOIN_KEYS, "bigint(NULL) AS request_id", "ts AS at", "collected_at AS arrived"
    )
    timeline = _build_events(requests, deck_requests, is_request=True).unionByName(
        _build_events(battles, plays, is_request=False)
    )
    fold(timeline, f"{folder}/pending", process_batch)
    return read_batches(battles.spark, outcomes_path, _OUTCOME_SCHEMA)


def stream_request_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each complete-deck request, return whether and when the user played that deck within a day."""
    return replay(Dataset(spark, data_dir), follow_adoption, "battles", "deck_requests")


def _build_events(feed: Feed, df: DataFrame, *, is_request: bool) -> DataFrame:
    """Return the rows with non-null join keys as events, plus the feed's end-of-stream marker."""
    valid_events = df.dropna(subset=_JOIN_KEYS).select(
        *_JOIN_KEYS, "request_id", "at", "arrived"
    )
    end_marker = feed.ending("at").selectExpr("at", "at AS arrived")
    return end_marker.unionByName(valid_events, allowMissingColumns=True).withColumn(
        "is_request", lit(is_request)
    )


def _match_next_plays(
    deck_requests: DataFrame, plays: DataFrame, within_seconds: int
) -> DataFrame:
    candidate_plays = join_lookup(
        plays, deck_requests.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "semi"
    )
    timeline = deck_requests.unionByName(candidate_plays).drop("arrived").distinct()
    # Scan in descending time order. Requests sort first on ties, so a play at the same timestamp does not match.
    reverse_scan = prepare_ordered_scan(
        timeline, _JOIN_KEYS, [desc("at"), desc("is_request"), "request_id"]
    )
    with_next_play = reverse_scan.scan(
        next_play=forward_fill(expr("if(is_request, NULL, at)"))
    ).rows.filter("is_request")
    is_adopted = (
        micros_between("at", "next_play") <= within_seconds * MICROS_PER_SECOND
    ).eqNullSafe(True)
    played_at = when(is_adopted, col("next_play"))
    return with_next_play.select(
        "request_id",
        *_JOIN_KEYS,
        is_adopted.alias("adopted"),
        played_at.alias("played_at"),
    )
