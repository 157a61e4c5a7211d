"""Tests for streaming jobs across successive input batches. Each call restarts the job from its checkpoint."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from ladderlens import SEASON
from ladderlens.streaming.ingest import ingest_log
from ladderlens.streaming.live_leaderboard import follow_log
from ladderlens.streaming.sinks import append, fold
from tests.builders import (
    DAY,
    HOUR,
    as_line,
    at,
    battle,
    player,
    collect_sorted_rows,
)


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "output")


def make_watermark_battle(seconds, rec_id):
    """Build a battle between unrelated players to advance the watermark."""
    return battle(
        seconds,
        player("#Y", ""),
        player("#Z", ""),
        rec_id=rec_id,
        collected_at=at(seconds),
    )


def count_state_rows(session, checkpoint_dir):
    state_dfs = (
        session.read.format("statestore")
        .option("operatorId", operator_id)
        .load(checkpoint_dir)
        for operator_id in (0, 1)
    )
    return [state_df.count() for state_df in state_dfs]


def test_report_updates_as_log_files_arrive(session, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    report_path = tmp_path / "report.json"
    settings = replace(SEASON, sizes=(8,), min_count=1, min_players=1, top_n=1)

    def ingest_and_get_top_decks(files, close=False):
        for file_name, records in files.items():
            (input_dir / file_name).write_text("\n".join(map(as_line, records)))
        follow_log(
            session, str(input_dir), folder, str(report_path), settings, close=close
        )
        return [
            (entry["count"], entry["win"], entry["evos"])
            for entry in json.loads(report_path.read_text())["8"]["decks"]
        ]

    input_dir.mkdir()
    evo_player, midnight = player("#A", evo="01"), 12 * HOUR
    assert (
        ingest_and_get_top_decks(
            {
                "z-2024-10-01": [battle(0, evo_player)],
                "a-2024-10-02": [battle(0, winner=0)],
            }
        )
        == []
    )
    files = {
        "a-2024-10-03": [battle(midnight), battle(midnight - 60)],
        "a-2024-13-01": [battle(3 * DAY)],
    }
    assert ingest_and_get_top_decks(files, close=True) == [(2, 2, [["01", 1, 100.0]])]
    assert (
        collect_sorted_rows(session.read.parquet(f"{folder}/set_aside"), "reason")
        == [("untimely",)] * 2
    )


def test_ingest_log_processes_each_file_exactly_once(session, folder, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert not collect_sorted_rows(ingest_log(session, str(input_dir), folder))
    # The truncated last line is intentionally malformed JSON.
    (input_dir / "a.ndjson").write_text(
        f"{as_line(battle(5))}\n\n{as_line(battle(-900 * DAY))}\n{{\n"
    )
    ingest_log(session, str(input_dir), folder)
    (input_dir / "b.ndjson").write_text(as_line(battle(players=[])))
    file_stats = [
        (path.rpartition("/")[2], *stats)
        for path, *stats in collect_sorted_rows(
            ingest_log(session, str(input_dir), folder)
        )
    ]
    assert file_stats == [
        ("a.ndjson", 4, 1, 2, 1, at(-900 * DAY), at(5)),
        ("b.ndjson", 1, 0, 0, 1, None, None),
    ]
    assert session.read.parquet(f"{folder}/rows").count() == 2
    assert collect_sorted_rows(
        session.read.parquet(f"{folder}/quarantine"), "reason"
    ) == [("few_players",), ("malformed",)]
