"""Tests for running jobs through the command-line interface."""

from __future__ import annotations

import json

import pytest

from ladderlens.cli import main
from ladderlens.jobs.battle_store import BattleStore
from ladderlens.jobs.log_loads import LogBatchLoader
from ladderlens.registry import discover_queries
from ladderlens.sources.tables import MissingColumnsError
from tests.builders import (
    DECK_B,
    as_line,
    at,
    battle,
    make_battles_df,
    assign_rec_ids,
    collect_sorted_rows,
    write_dataset,
)

LENIENT_ARGS = ["--as-of", "2024-12-02", "--min-count", "1", "--min-players", "1"]


@pytest.fixture
def data(spark, tmp_path):
    write_dataset(
        tmp_path,
        battles=assign_rec_ids([battle(), battle(5)]),
        player_profiles=[{"fetch_id": 1, "utag": "#A", "fetched_at": at(0)}],
    )
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "2024-10-01.ndjson").write_text(as_line(battle()))
    return tmp_path


def run(*args):
    main([str(arg) for arg in args])


def test_report_applies_cli_options(data):
    options = [
        "--sizes",
        "8",
        "--top-n",
        "1",
        "--winner-is-index",
        "--player-cap",
        "none",
    ]
    run("report", data / "log", data / "report.json", *LENIENT_ARGS, *options)
    report = json.loads((data / "report.json").read_text())
    assert {
        size: [entry["id"] for entry in section["decks"]]
        for size, section in report.items()
    } == {"8": [DECK_B]}


def test_leaderboard_rerun_overwrites_all_partitions(data):
    for sizes in ("7,8", "2"):
        run(
            "leaderboard",
            data / "battles.parquet",
            data / "board",
            *LENIENT_ARGS,
            "--sizes",
            sizes,
        )
        assert sorted(
            partition_dir.name for partition_dir in (data / "board").glob("k=*")
        ) == [f"k={k}" for k in sizes.split(",")]


def write_logs(log_dir, *batches):
    for i, offsets in enumerate(batches):
        (log_dir / f"log{i}").write_text(
            "\n".join(as_line(battle(offset)) for offset in offsets)
        )
        yield log_dir / f"log{i}"


def test_cleaned_logs_can_be_merged(spark, tmp_path):
    for log_path in write_logs(tmp_path, [5, 100], [0, 200]):
        run("clean-log", log_path, f"{log_path}.clean", *LENIENT_ARGS)
        run("merge", tmp_path / "store", f"{log_path}.clean", *LENIENT_ARGS)
    timestamps, rec_ids = zip(
        *collect_sorted_rows(
            BattleStore(spark, str(tmp_path / "store")).battles(), "ts", "rec_id"
        ),
        strict=True,
    )
    assert (timestamps, len(set(rec_ids) - {None})) == ((at(0), at(100), at(200)), 3)


def test_merge_logs_resumes_and_chains_duplicates_through_dropped_records(
    spark, tmp_path
):
    log_paths = list(write_logs(tmp_path, [0, 8, 100], [16, 100], [95]))
    for input_paths in (log_paths[:2], log_paths):
        run("merge-logs", tmp_path / "loads", *input_paths, *LENIENT_ARGS)
    history = collect_sorted_rows(
        LogBatchLoader(spark, str(tmp_path / "loads")).history(),
        "ts",
        "file_name",
        "load",
        "retracted_by",
    )
    assert history == [
        (at(0), "log0", 1, None),
        (at(95), "log2", 3, None),
        (at(100), "log0", 1, 3),
    ]


@pytest.mark.parametrize("column", ["rec_id", "collected_at"])
def test_merge_rejects_batch_missing_required_column(spark, tmp_path, column):
    make_battles_df(spark, [battle()]).drop(column).write.parquet(
        str(tmp_path / "load")
    )
    with pytest.raises(MissingColumnsError, match=column):
        run("merge", tmp_path / "store", tmp_path / "load", *LENIENT_ARGS)


def test_queries_command_lists_all_queries(capsys):
    run("queries")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_queries()
    )


def test_invalid_settings_exit_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        run("report", "log", "report.json", "--sizes", "9")
    assert "sizes must be from 1 to 8" in capsys.readouterr().err
