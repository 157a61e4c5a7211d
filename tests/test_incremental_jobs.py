"""Tests for incrementally maintained tables under late-arriving, replayed and interrupted loads."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from itertools import permutations
from math import sqrt

import pytest

from ladderlens import SEASON, Dataset, clean_sightings
from ladderlens.jobs.backfill import LeaderboardHistory
from ladderlens.jobs.battle_store import BattleStore
from ladderlens.jobs.daily_totals import DailyDeckTotals
from ladderlens.jobs.profiles import ProfileTable
from ladderlens.jobs.sampling import battle_sample, sample_by_player_pair
from ladderlens.operators.joins import BROADCAST_LIMIT_KEY
from tests.builders import (
    DAY,
    DECK_A,
    DECK_B,
    HOUR,
    at,
    battle,
    make_battles_df,
    player,
    collect_sorted_rows,
    make_input_df,
)

MIDNIGHT = 12 * HOUR


@pytest.fixture
def store(spark, tmp_path):
    return BattleStore(spark, str(tmp_path / "store"))


def merge(spark, store, batch_name, *records, settings=SEASON):
    store.merge(batch_name, make_battles_df(spark, records), settings)
    return [rec_id for (rec_id,) in collect_sorted_rows(store.battles(), "rec_id")]


def test_late_record_links_two_battles_as_duplicates_across_midnight(spark, store):
    assert merge(
        spark,
        store,
        "early",
        battle(MIDNIGHT - 9),
        battle(MIDNIGHT + 7),
        battle(5 * DAY),
    ) == [1, 2, 3]
    assert merge(spark, store, "late", battle(MIDNIGHT - 1, rec_id=4)) == [1, 3]
    assert collect_sorted_rows(
        store.table.read().filter("version = 1"), "rec_id", "is_revision"
    ) == [(2, True), (4, False)]
    assert collect_sorted_rows(
        store.battles(snapshot=store.table.history()[0]), "rec_id"
    ) == [(1,), (2,), (3,)]


def test_new_record_is_deduplicated_against_previous_day(spark, store):
    merge(spark, store, "early", battle(MIDNIGHT - 3))
    assert merge(spark, store, "late", battle(MIDNIGHT + 7, rec_id=2)) == [1]


def test_superseding_a_battle_can_restore_its_suppressed_duplicate(spark, store):
    assert merge(spark, store, "early", battle(0, rec_id=5), battle(4, rec_id=6)) == [5]
    assert merge(
        spark, store, "late", battle(0, player("#A", elixir=9.0), rec_id=2)
    ) == [2, 6]


def test_merge_is_idempotent(spark, store):
    batch = battle(), battle(5), battle(60)
    assert [
        merge(spark, store, name, *batch) for name in ("load", "load", "copy of load")
    ] == [[1, 3]] * 3
    assert [snapshot.label for snapshot in store.table.history()] == [
        "load",
        "copy of load",
    ]


def test_advancing_cutoff_expires_battles_and_restores_their_duplicates(spark, store):
    assert merge(
        spark, store, "early", battle(), battle(3 * DAY - 2), battle(3 * DAY + 3)
    ) == [1, 2]
    later_settings = replace(SEASON, as_of=at(3 * DAY) + timedelta(weeks=9))
    assert merge(spark, store, "nothing new", settings=later_settings) == [3]


def test_out_of_order_merges_match_full_recompute(spark, store, folders):
    battles_df = Dataset(spark, folders["messy"]).table("battles")
    settings = replace(SEASON, near_gap_seconds=7)
    for batch_id, as_of in enumerate(
        [at(0), SEASON.as_of, SEASON.as_of + timedelta(days=7, seconds=-3)]
    ):
        settings = replace(settings, as_of=as_of)
        store.merge(
            f"load {batch_id}",
            battles_df.filter(f"pmod(hash(rec_id), 3) = {batch_id}"),
            settings,
        )
        expected_df = clean_sightings(
            battles_df.filter(f"pmod(hash(rec_id), 3) <= {batch_id}"), settings
        )
        assert collect_sorted_rows(
            store.battles(), "rec_id", "deck0"
        ) == collect_sorted_rows(expected_df, "rec_id", "deck0")


def test_daily_totals_refresh_incrementally_from_store(spark, store, tmp_path):
    totals = DailyDeckTotals(spark, str(tmp_path / "totals"))
    merge(
        spark,
        store,
        "first",
        battle(),
        battle(2 * DAY),
        battle(4 * DAY),
        battle(6 * DAY),
    )
    totals.refresh(store, SEASON)

    later_settings = replace(SEASON, as_of=at(DAY) + timedelta(weeks=9))
    merge(
        spark,
        store,
        "retracts",
        battle(2 * DAY - 5, player("#A", touch=0), rec_id=5),
        settings=later_settings,
    )
    merge(
        spark,
        store,
        "adds",
        battle(4 * DAY + 60, rec_id=6, winner=0),
        settings=later_settings,
    )
    for _ in range(2):
        totals.refresh(store, later_settings)
        daily_rows = collect_sorted_rows(
            totals.table.read().filter(f"deck_id = '{DECK_A}'"),
            "day",
            "count",
            "win",
            "players",
        )
        assert daily_rows == [
            (date(2024, 10, 5), 2, 1, 1),
            (date(2024, 10, 7), 1, 1, 1),
        ]
    before, after = totals.table.history()
    assert after.folders["2024-10-07"] == before.folders["2024-10-07"]


def test_backfill_rerun_overwrites_only_the_requested_day(spark, tmp_path):
    settings = replace(SEASON, min_count=1, min_players=1)
    first_day = date(2024, 10, 7)
    second_day = date(2024, 10, 14)
    late_correction = battle(rec_id=1, winner=0, collected_at=at(9 * DAY))
    history = LeaderboardHistory(spark, str(tmp_path / "history"))
    history.backfill(
        make_battles_df(spark, [battle(rec_id=2), late_correction]),
        [first_day, second_day],
        settings,
    )
    leaders_df = history.with_previous_rank().filter("rank = 1")
    assert collect_sorted_rows(leaders_df, "as_of", "deck_id", "previous_rank") == [
        (first_day, DECK_A, None),
        (second_day, DECK_B, 2),
    ]

    history.backfill(make_battles_df(spark, []), [first_day], settings)
    assert collect_sorted_rows(history.table.read(), "as_of", "rank") == [
        (second_day, 1),
        (second_day, 2),
    ]


def test_profile_upsert_is_independent_of_batch_order(spark, tmp_path):
    batches = [
        [
            {
                "fetch_id": 9,
                "utag": "#A",
                "fetched_at": at(0),
                "name": "old",
                "trophies": 900,
            }
        ],
        [
            {"fetch_id": n, "utag": "#A", "fetched_at": at(5), "name": name}
            for n, name in ((1, "tie"), (2, None))
        ],
    ]
    for i, ordered_batches in enumerate(permutations(batches)):
        profiles = ProfileTable(spark, str(tmp_path / f"profiles{i}"))
        for batch in (*ordered_batches, ordered_batches[0]):
            profiles.upsert("load", make_input_df(spark, "player_profiles", batch))
        columns = "fetch_id", "name", "trophies", "first_fetched_at", "peak_trophies"
        assert collect_sorted_rows(profiles.table.read(), *columns) == [
            (2, None, None, at(0), 900)
        ]


def test_small_profile_upsert_writes_only_changed_rows(spark, tmp_path):
    profiles = ProfileTable(spark, str(tmp_path))
    fetches = [
        {"fetch_id": n, "utag": f"#{n % 1000}", "fetched_at": at(n)}
        for n in range(1001)
    ]
    for batch in (fetches[:1000], fetches[1000:]):
        profiles.upsert("load", make_input_df(spark, "player_profiles", batch))
    assert (
        spark.read.parquet(str(tmp_path / "data"), recursiveFileLookup=True).count()
        == 1001
    )
    assert collect_sorted_rows(profiles.table.read(), "fetch_id") == [
        (n,) for n in range(1, 1001)
    ]


def test_sample_keeps_all_rows_for_ten_percent_of_player_pairs(spark, folders):
    all_rows = collect_sorted_rows(
        Dataset(spark, folders["sf0.01"]).sightings(), "rec_id", "tag_low", "tag_high"
    )
    sampled_rows = collect_sorted_rows(battle_sample(spark, folders["sf0.01"]))
    all_pairs, sampled_pairs = (
        {row[1:] for row in rows} for rows in (all_rows, sampled_rows)
    )
    assert (
        abs(len(sampled_pairs) - len(all_pairs) / 10) <= 1.5 * sqrt(len(all_pairs)) + 1
    )
    assert sampled_rows == [row for row in all_rows if row[1:] in sampled_pairs]
    assert sampled_rows != collect_sorted_rows(
        battle_sample(spark, folders["sf0.01"], seed=1)
    )


def test_sampling_and_cleaning_commute(spark, folders):
    battles_df = Dataset(spark, folders["messy"]).table("battles")
    sample_df = sample_by_player_pair(battles_df, 0.5, seed=3)
    assert sample_df.dtypes == battles_df.dtypes
    cleaned_first_df = sample_by_player_pair(
        clean_sightings(battles_df, SEASON).select(*battles_df.columns), 0.5, seed=3
    )
    assert collect_sorted_rows(
        clean_sightings(sample_df, SEASON), "rec_id"
    ) == collect_sorted_rows(cleaned_first_df, "rec_id")


def test_dedup_does_not_shuffle_full_records(large, traffic, tmp_path, monkeypatch):
    """Give each battle a redelivered copy, a near duplicate and an artificially long ``mode`` value."""
    large.conf.set(BROADCAST_LIMIT_KEY, 10_000)
    store = BattleStore(large, str(tmp_path / "store"))
    original_commit = store.table.commit
    mode = "m" * 10_000
    monkeypatch.setattr(
        store.table,
        "commit",
        lambda name, df, replace: original_commit(name, traffic.add(df), replace),
    )
    batch = [
        battle(60 * n + 5 * offset, rec_id=2 * n + offset, mode=mode)
        for n in range(70)
        for offset in (0, 0, 1)
    ]
    assert merge(large, store, "load", *batch) == list(range(0, 140, 2))
    assert (
        collect_sorted_rows(store.table.read(), "state", "mode")
        == [("kept", mode)] * 70 + [("suppressed", mode)] * 70
    )
    assert traffic.shuffled_bytes < len(batch) * len(mode) / 10
