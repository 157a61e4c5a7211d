"""Tests for log ingestion and table and report publishing. Malformed lines are intentional test data."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace
from itertools import batched, combinations

import pytest
from py4j.protocol import Py4JJavaError

from ladderlens import SEASON
from ladderlens.definitions import load_sql
from ladderlens.jobs.publish import publish_clean_log, publish_report
from ladderlens.plans.dataset import Dataset
from ladderlens.plans.leaderboards import stats_to_json
from ladderlens.session import overridden
from ladderlens.sources.log import (
    RejectedLinesError,
    select_accepted_battles,
    accepted_players,
    decode_lines,
    read_lines,
    read_log,
)
from ladderlens.sources.report import ENTRY_FIELDS, serialize_breakdowns, load_report
from tests.builders import (
    DAY,
    DECK_A,
    as_line,
    at,
    battle,
    swap_sides,
    player,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, run_sql

NO_THRESHOLDS = replace(SEASON, min_count=1, min_players=1)


@pytest.fixture
def log(tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    return log_dir


def write_lines(path, lines):
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def test_read_log_classifies_every_line(spark, log):
    valid_line = as_line(battle())
    cases = [
        (valid_line, "accepted"),
        (
            valid_line.replace('"date"', '"arena": {"tier": 2}, "\\u0064ate"'),
            "accepted",
        ),
        (as_line(battle(0, player("", None))), "accepted"),
        ("", "skipped"),
        (" \t", "skipped"),
        (valid_line[:-1], "malformed"),
        (f"[{valid_line}]", "malformed"),
        ("null", "malformed"),
        (as_line(battle(date="soon", round="final")), "malformed"),
        (
            as_line(
                battle(players=[player("#A"), player("#B"), player("#C", exp="high")])
            ),
            "malformed",
        ),
        (valid_line.replace('"date"', '"Date"'), "bad_date"),
        ('{"error": "throttled"}', "bad_date"),
        (as_line(battle(players=None)), "few_players"),
        (as_line(battle(players=[player(None)])), "few_players"),
        (as_line(battle(players=[player("#A"), None])), "no_tag"),
    ]
    write_lines(log / "a.ndjson", [line for line, _ in cases])
    expected = [
        (line_id, verdict) for line_id, (_, verdict) in enumerate(cases, start=1)
    ]
    assert (
        collect_sorted_rows(read_log(spark, str(log)), "line_id", "verdict") == expected
    )


def test_missing_numbers_default_to_zero_and_missing_structs_stay_null(spark, log):
    minimal_record = {
        "date": "2024-10-01T12:00:00Z",
        "players": [{"utag": "#A"}, {"utag": "#B"}, None],
    }
    write_lines(
        log / "a.ndjson",
        [json.dumps(minimal_record), json.dumps({**minimal_record, "warclan": {}})],
    )
    battles_df = select_accepted_battles(read_log(spark, str(log)))
    columns = (
        "line_id",
        "ts",
        "winner",
        "players[0].strength",
        "players[1].deck",
        "players[2].touch",
        "warclan.day",
    )
    assert collect_sorted_rows(battles_df, *columns) == [
        (1, at(0), 0, 0.0, None, None, None),
        (2, at(0), 0, 0.0, None, None, 0),
    ]


@pytest.mark.parametrize("tables", ["sf0.001", "messy"])
def test_decoded_players_match_reference_sql(spark, folders, tables):
    decoded_df = accepted_players(
        decode_lines(Dataset(spark, folders[tables]).table("battle_lines"))
    )
    assert_same_rows(
        decoded_df.toArrow(), run_sql(load_sql("accepted_players"), folders[tables])
    )


def test_line_ids_are_sequential_across_split_and_compressed_files(either, log):
    lines = [f"line {i}" * (i % 7) for i in range(3000)]
    write_lines(log / "a.ndjson", lines[:10])
    (log / "b.ndjson.gz").write_bytes(
        gzip.compress("\r\n".join(lines[10:500]).encode())
    )
    write_lines(log / "c.ndjson", lines[500:])
    with overridden(
        either,
        {
            "spark.sql.files.maxPartitionBytes": "9000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert collect_sorted_rows(
            read_lines(either, str(log)), "line_id", "line"
        ) == list(enumerate(lines, start=1))


def test_read_log_uses_id_key_as_line_id(spark, log):
    write_lines(
        log / "a.ndjson",
        [as_line(battle()).replace("{", f'{{"seq": {seq}, ', 1) for seq in (70, 5)],
    )
    assert collect_sorted_rows(read_log(spark, str(log), id_key="seq"), "line_id") == [
        (5,),
        (70,),
    ]


def test_report_is_written_as_single_json_document(spark, log, tmp_path):
    first_player = player("#A", evo='é"', tower="f0", strength=14.5)
    write_lines(
        log / "a.ndjson",
        [as_line(battle(60 * n, first_player, winner=int(n < 2))) for n in range(3)]
        + ["", "{"],
    )
    path = tmp_path / "report.json"
    publish_report(spark, str(log), str(path), NO_THRESHOLDS)
    report = json.loads(path.read_text(encoding="utf-8"))

    assert list(report) == ["4", "6", "7", "8"]
    for size, section in report.items():
        assert section["cards"] == [
            list(positions) for positions in combinations(range(8), int(size))
        ]
        sort_keys = [
            (-entry["win"] / entry["count"], -entry["count"], entry["id"])
            for entry in section["decks"]
        ]
        assert sort_keys == sorted(sort_keys)
    assert list(report["8"]["decks"][0].items()) == [
        ("id", DECK_A),
        ("evos", [['é"', 3, 66.7]]),
        ("towers", [["f0", 3, 66.7]]),
        ("count", 3),
        ("winrate", 66.6),
        ("nbplayers", 1),
        ("win", 2),
        ("strength", 0.5),
        ("league", 7),
        ("ctrophy", 1500),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{path}.quarantine")) == [
        (5, "a.ndjson", "malformed", "{")
    ]


def test_full_log_report_matches_leaderboard_reference_sql(
    spark, folders, log, tmp_path
):
    lines = run_sql(
        "SELECT line FROM battle_lines ORDER BY line_id", folders["sf0.01"]
    )["line"].to_pylist()
    for i, batch in enumerate(batched(lines * 2, 1700)):
        write_lines(log / f"{i}.ndjson", batch)
    path = str(tmp_path / "report.json")
    publish_report(spark, str(log), path, SEASON)
    expected = run_sql(load_sql("log_leaderboard"), folders["sf0.01"])
    assert_same_rows(
        serialize_breakdowns(load_report(spark, path, SEASON.sizes)).toArrow(), expected
    )


def test_rerun_overwrites_report_and_keeps_empty_sections(spark, log, tmp_path):
    write_lines(log / "a.ndjson", [as_line(battle())])
    path = tmp_path / "report.json"
    path.write_text("an earlier report")
    publish_report(spark, str(log), str(path), replace(SEASON, sizes=(8, 2)))
    report = json.loads(path.read_text())
    assert [(size, section["decks"]) for size, section in report.items()] == [
        ("8", []),
        ("2", []),
    ]
    assert not list(tmp_path.glob("*draft*"))


def test_strict_mode_raises_and_preserves_existing_report(spark, log, tmp_path):
    write_lines(log / "a.ndjson", [as_line(battle()), "{}"])
    path = tmp_path / "report.json"
    path.write_text("an earlier report")
    with pytest.raises(RejectedLinesError, match="bad_date"):
        publish_report(spark, str(log), str(path), SEASON, strict=True)
    assert path.read_text() == "an earlier report"


def test_report_write_failure_fails_job(spark, log):
    write_lines(log / "a.ndjson", [as_line(battle())])
    with pytest.raises(Py4JJavaError):
        publish_report(spark, str(log), str(log), SEASON)
    assert (log / "a.ndjson").exists()


def test_duplicate_log_file_leaves_table_unchanged(spark, log, tmp_path):
    lines = [
        as_line(record)
        for record in (battle(), swap_sides(battle(4)), battle(DAY), battle(-30 * DAY))
    ]
    table_path = tmp_path / "table"
    for filename in ("a.ndjson", "b.ndjson"):
        write_lines(log / filename, lines)
        published_df = publish_clean_log(spark, str(log), str(table_path), SEASON)
        assert collect_sorted_rows(published_df, "line_id", "players[1].elixir") == [
            (1, 4.5),
            (3, 4.5),
        ]
    assert sorted(partition_dir.name for partition_dir in table_path.glob("day=*")) == [
        "day=2024-10-01",
        "day=2024-10-02",
    ]


def test_stats_round_trip_through_json(spark, folders):
    entries = {
        key: json.loads(text)
        for key, text in collect_sorted_rows(
            stats_to_json(spark, folders["messy"]), "id", "entry"
        )
    }
    expected = (
        run_sql(load_sql("subset_stats"), folders["messy"])
        .drop_columns("k")
        .to_pylist()
    )
    assert len(entries) == len(expected)
    for record in expected:
        assert list(entries[record["id"]]) == list(ENTRY_FIELDS)
        assert entries[record["id"]] == record | {
            name: json.loads(record[name]) for name in ("evos", "towers")
        }
