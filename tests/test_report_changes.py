"""Tests for reading and comparing reports. All reports are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import json

import pytest

from ladderlens.cli import main
from ladderlens.jobs.report_changes import publish_changes
from ladderlens.sources.report import InvalidReportError, read_external_report
from tests.builders import collect_sorted_rows


def entry(name, win=50):
    stats = {
        "count": 100,
        "winrate": float(win),
        "nbplayers": 11,
        "win": win,
        "strength": -0.5,
    }
    return {
        "id": name,
        "evos": [["0a", 3, 66.7]],
        "towers": [],
        **stats,
        "league": 7,
        "ctrophy": 1500,
    }


def report(*entries, **json_options):
    return json.dumps(
        {"8": {"cards": [], "decks": []}, "1": {"cards": [[0]], "decks": entries}},
        **json_options,
    )


def write_reports(directory, **contents):
    for name, text in contents.items():
        (directory / name).write_text(text)
    return [str(directory / name) for name in contents]


def test_entries_round_trip_regardless_of_json_formatting(spark, tmp_path):
    (path,) = write_reports(
        tmp_path, old=report(entry("0a"), entry("é\n"), indent=3, sort_keys=True)
    )
    actual = read_external_report(spark, path).orderBy("rank").toArrow().to_pylist()
    evos = [{"code": "0a", "count": 3, "winrate": 66.7}]
    assert actual == [
        {"k": 1, "rank": rank, **entry(name), "evos": evos}
        for rank, name in [(1, "0a"), (2, "é\n")]
    ]


def test_publishes_all_change_types_and_overwrites_on_rerun(spark, tmp_path):
    old_report = report(*map(entry, ["0a", "0b", "0c", "0d"]))
    new_report = report(entry("0b", win=60), *map(entry, ["0a", "0c", "0D"]))
    old_path, new_path = write_reports(tmp_path, old=old_report, new=new_report)
    table_path = str(tmp_path / "changes")
    assert collect_sorted_rows(
        publish_changes(spark, old_path, new_path, table_path)
    ) == [
        (1, "0D", "entered", None, 4, None, 100, None, 50, None, 50.0),
        (1, "0a", "down", 1, 2, 100, 100, 50, 50, 50.0, 50.0),
        (1, "0b", "up", 2, 1, 100, 100, 50, 60, 50.0, 60.0),
        (1, "0c", "same", 3, 3, 100, 100, 50, 50, 50.0, 50.0),
        (1, "0d", "left", 4, None, 100, None, 50, None, 50.0, None),
    ]
    main(["compare", new_path, new_path, table_path])
    with pytest.raises(InvalidReportError):
        publish_changes(
            spark, old_path, *write_reports(tmp_path, cut=new_report[:-1]), table_path
        )
    assert (
        collect_sorted_rows(spark.read.parquet(table_path), "change") == [("same",)] * 4
    )


@pytest.mark.parametrize(
    "text",
    [
        *(
            "",
            "throttled",
            "null",
            "[]",
            "{}",
            '{"1": {}}',
            '{"best": {"decks": []}}',
            "{'1': {'decks': []}}",
        ),
        '{"1": {"decks": []}, "1": {"decks": []}}',
        report(entry("0a"), entry("0b"))[:200],
        report(entry("0a")) * 2,
        report(entry("0a")) + "]}",
        report(entry("0a"), entry("0b"), entry("0a", win=1)),
        report({"id": "0a"}),
        report(entry("0a") | {"count": "many"}),
    ],
    ids=lambda text: text[-30:],
)
def test_rejects_invalid_report(spark, tmp_path, text):
    with pytest.raises(InvalidReportError):
        read_external_report(spark, *write_reports(tmp_path, faulty=text))
